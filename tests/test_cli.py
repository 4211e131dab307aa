"""Test the command-line interface."""

import pytest

from chaintally.cli import build_parser, discover_jobs, main
from tests.comparing import sorted_rows, read_stored_rows
from tests.ledgers import transaction

DIRECTORY_ARGS = ["--data", "in", "--output", "out"]


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch) -> None:
    monkeypatch.setattr("chaintally.cli.build_session", lambda name: spark)


@pytest.fixture
def data(make_data) -> str:
    return make_data(
        native_transactions=[transaction("a", "b", 5), transaction("a", "c", 2)]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["native_full_rebuild", *DIRECTORY_ARGS],
        ["native_full_rebuild", "2019-04-14", "2019-04-15", *DIRECTORY_ARGS],
        ["native_full_rebuild", "yesterday", *DIRECTORY_ARGS],
        ["native_full_rebuild", "2019-04-14", "--data", "in"],
        ["nft_daily_update", "2019-04-14", *DIRECTORY_ARGS],
        ["nft_daily_update", "2019-04-14", "2019-04-15", "2019-04-16", *DIRECTORY_ARGS],
        ["nft_daily_update", "2019-04-15", "2019-04-14", *DIRECTORY_ARGS],
        ["address_portfolio", "2019-04-15", "--data", "in"],
        ["no_such_job", *DIRECTORY_ARGS],
    ],
)
def test_rejects_missing_extra_and_malformed_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_every_job_supports_help_flag(capsys):
    parser = build_parser()
    for arguments in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0
    assert "--min-neighbours" in capsys.readouterr().out


def test_publishes_snapshot_and_replaces_catalog_table(spark, data, output):
    options = ["--data", data, "--output", str(output), "--table", "coin_balances"]
    main(["native_full_rebuild", "2019-04-14", *options])
    main(["native_daily_update", "2019-04-14", "2019-04-15", *options])
    expected = [("a", "-7"), ("b", "5"), ("c", "2")]
    assert (
        read_stored_rows(output / "native/as_of=2019-04-15/version=1/balances")
        == expected
    )
    assert sorted_rows(spark.table("coin_balances")) == expected


def test_staged_json_pipeline_matches_full_rebuild(spark, odd_data, output):
    directory_args = ["--data", odd_data, "--output", str(output)]
    main(
        [
            "native_legs_stage",
            "2019-04-14",
            *directory_args,
            "--save",
            str(output),
            "--format",
            "json",
        ]
    )
    export_dir = str(output / "native_legs_stage")
    main(["staged_json_native_balances", *directory_args, "--records-dir", export_dir])
    rebuilt_df = discover_jobs()["native_full_rebuild"](spark, odd_data, "2019-04-14")
    assert read_stored_rows(
        output / "native_from_records/version=1/snapshot"
    ) == sorted_rows(rebuilt_df)


def test_report_accepts_options_and_saves_output(data, output):
    main(
        [
            "native_rich_list",
            "2019-04-15",
            "--size",
            "1",
            "--data",
            data,
            "--save",
            str(output),
        ]
    )
    assert read_stored_rows(output / "native_rich_list", "position", "address") == [
        (1, "b")
    ]
