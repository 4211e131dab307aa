"""Tests for file formats, strict JSON parsing, versioned output and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chaintally.sources.files import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
)
from chaintally.sources.folders import Folder, shared_folder
from chaintally.sources.json_records import decode_arrays, decode_objects
from chaintally.sources.scratch import Scratch
from chaintally.sources.snapshots import (
    MissingSnapshotError,
    VersionedOutput,
    publish_table,
)
from tests.comparing import sorted_rows, read_stored_rows
from tests.ledgers import make_dataframe
from tests.odd_ledger import NAMES

EDGE_CASE_STRINGS = [
    *NAMES,
    "007",
    "#hash",
    "null",
    '"',
    '""',
    "\r",
    "\ufeffmark",
    " ",
    "1 " * 50_000,
]


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(spark, output):
    rows = [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS]
    folder = Folder(spark, str(output))
    write_csv(make_dataframe(spark, "a string, b string", rows), folder)
    expected_df = make_dataframe(
        spark, "a string, b string", [(a or None, b or None) for a, b in rows]
    )
    assert sorted_rows(read_csv(folder, ["a", "b"])) == sorted_rows(expected_df)


def test_json_lines_round_trip_preserves_strings_and_overwrites_files(spark, output):
    df = make_dataframe(spark, "a string", [(text,) for text in EDGE_CASE_STRINGS])
    folder = Folder(spark, str(output))
    write_json_lines(df, folder)
    write_json_lines(df, folder)
    assert sorted_rows(read_json_lines(folder, df.schema)) == sorted_rows(df)


def test_decode_objects_requires_single_well_formed_object(spark):
    # The malformed inputs are synthetic.
    non_objects = [None, "", "null", "7", '""', "[]", '[{"a":"1"}]']
    invalid_inputs = [
        *non_objects,
        '{"a":"1"',
        '{"a":"1"} x',
        "{},{}",
        "{'a':'1'}",
        '{"a":01}',
    ]
    valid_cases = {
        ' { "a" : "1" } ': "1",
        '{"a":null}': None,
        '{"A":"1","b":{"a":"2"}}': None,
        '{"a":' + "9" * 78 + "}": "9" * 78,
        '{"a":[true]}': "[true]",
        r'{"a":"é\n"}': "é\n",
    }
    json_df = make_dataframe(
        spark, "text string", [(text,) for text in [*invalid_inputs, *valid_cases]]
    )
    assert set(decode_objects(json_df, "text", ["a"]).collect()) == {
        *((text, False, None) for text in invalid_inputs),
        *((text, True, value) for text, value in valid_cases.items()),
    }


def test_decode_arrays_requires_well_formed_array_of_objects(spark):
    # The malformed inputs are synthetic.
    invalid_inputs = [
        None,
        "",
        '{"a":"1"}',
        '[{"a":"1"},2]',
        "[null]",
        "[[]]",
        "[{}",
        "[{}],[{}]",
    ]
    valid_cases = {"[]": [], '[{"a":1},{}]': [("1",), (None,)]}
    json_df = make_dataframe(
        spark, "text string", [(text,) for text in [*invalid_inputs, *valid_cases]]
    )
    entries = dict(decode_arrays(json_df, "text", ["a"]).collect())
    assert entries == dict.fromkeys(invalid_inputs) | valid_cases


def test_readers_see_only_published_versions(spark, output):
    versions = VersionedOutput(Folder(spark, str(output)))
    with pytest.raises(MissingSnapshotError):
        versions.published()

    publish_table(spark.range(1), versions.draft(), "numbers")
    (versions.draft() / "numbers").mark("part-of-a-stopped-run")
    assert read_stored_rows(Path(versions.published().path, "numbers"), "id") == [(0,)]

    publish_table(spark.range(5, 6), versions.draft(), "numbers")
    assert read_stored_rows(Path(versions.published().path, "numbers"), "id") == [(5,)]
    assert sorted(path.name for path in output.iterdir()) == ["version=1", "version=2"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of-another-job").touch()
    with pytest.raises(ZeroDivisionError), Scratch(session) as scratch:
        assert scratch.save(session.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
