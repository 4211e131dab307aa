"""Tests for job-level scans, shuffles and cleanup when no table is small enough to broadcast."""

import re
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from chaintally.analytics import tokens
from chaintally.analytics.native import address_statement
from chaintally.crosscheck import build_check_sql
from chaintally.graph import patterns
from chaintally.operators import membership
from chaintally.plans import (
    fetching,
    ingest,
    portfolio,
    reorgs,
    runs,
    snapshots,
    staging,
)
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT
from chaintally.plans.repairs import recompute_state
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch, materialize
from chaintally.sources.snapshots import Origin
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    sorted_rows,
    count_plan_nodes,
)
from tests.ledgers import make_dataframe, transaction, utc


@pytest.fixture
def shared(tmp_path: Path) -> Path:
    (shared_dir := tmp_path / "shared").mkdir()
    return shared_dir


@pytest.fixture
def session(spark: SparkSession, shared: Path) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(shared))
    return session


def _capture_query_plans(session: SparkSession, job, data_dir: str) -> list[str]:
    """Run a job and return the plan of each of its queries from Spark's SQL status store."""

    def get_execution_ids() -> set[int]:
        session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        executions = status_store.executionsList(max(count - 500, 0), 500)
        return {
            executions.apply(index).executionId() for index in range(executions.size())
        }

    status_store = session._jsparkSession.sharedState().statusStore()
    last_id = max(get_execution_ids(), default=-1)
    job(session, data_dir).count()
    graphs = (
        status_store.planGraph(execution_id).allNodes()
        for execution_id in sorted(get_execution_ids())
        if execution_id > last_id
    )
    return [
        "\n".join(nodes.apply(n).desc() for n in range(nodes.size()))
        for nodes in graphs
    ]


def _count_transfer_scans(query: str) -> int:
    return len(re.findall(r"FileScan.*token_transfers\.parquet", query))


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (snapshots.fungible_full_rebuild, 3),
        (snapshots.nft_full_rebuild, 3),
        (fetching.token_full_fetch, 3),
        (portfolio.portfolio_all_addresses, 3),
        (snapshots.fungible_full_as_written, 1),
        (staging.nft_daily_batch, 0),
    ],
)
def test_publishing_job_has_expected_scan_count_and_cleans_up_scratch(
    session, shared, small_data, job, scans
):
    assert (
        sum(map(_count_transfer_scans, _capture_query_plans(session, job, small_data)))
        == scans
    )
    assert not list(shared.glob("*scratch*"))


def test_lookup_scans_transfers_once_per_asset_class_and_once_for_hot_tokens(
    session, shared, small_data
):
    assert (
        sum(
            map(
                _count_transfer_scans,
                _capture_query_plans(session, portfolio.portfolio_lookup, small_data),
            )
        )
        == 3
    )
    assert (
        len(list(shared.glob("*scratch*/*"))) == 2
    ), "only the searches and their rows stay"


def test_legacy_selection_does_not_shuffle_raw_transfers(session, small_data):
    (plan,) = filter(
        _count_transfer_scans,
        _capture_query_plans(session, snapshots.nft_full_as_written, small_data),
    )
    assert not re.search(r"hashpartitioning\((from|to)_address", plan)


def test_payment_cycles_computes_neighbour_pairs_once(session, small_data):
    plans = _capture_query_plans(session, patterns.payment_cycles, small_data)
    assert sum(len(re.findall(r"Join \[corner", plan)) for plan in plans) == 1


@pytest.mark.parametrize(
    ("job", "join"),
    [
        (ingest.transaction_ingest_upsert, "LeftAnti"),
        (patterns.address_dense_core, "LeftOuter"),
    ],
)
def test_joins_on_stored_tables_use_bucketed_scans(session, small_data, job, join):
    join_plans = [
        plan for plan in _capture_query_plans(session, job, small_data) if join in plan
    ]
    assert join_plans and all("Bucketed: true" in plan for plan in join_plans)


@pytest.mark.parametrize("asset", [FUNGIBLE, NFT], ids=lambda asset: asset.name)
def test_rebuild_shuffles_partial_aggregates_not_raw_transfers(
    session, small_data, asset
):
    plan = get_physical_plan(
        asset.from_history(Ledger(session, small_data), date(2019, 4, 14))
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "from_address" in columns for columns in exchange_inputs
    )


def test_mint_and_burn_filter_is_pushed_down(session, small_data):
    assert "Or(EqualNullSafe(from_address,0x0" in get_physical_plan(
        tokens.token_supply_daily(session, small_data)
    )


def test_failed_job_cleans_up_scratch(session, shared, small_data, monkeypatch):
    def fail_write(*_):
        assert list(shared.glob("*scratch*"))
        raise OSError("made-up failure")

    monkeypatch.setattr(runs, "write_bucketed", fail_write)
    with pytest.raises(OSError, match="made-up"):
        snapshots.fungible_full_rebuild(session, small_data)
    assert not list(shared.glob("*scratch*"))


def test_scratch_tables_are_scoped_to_innermost_context_unless_kept(session, shared):
    def count_tables() -> int:
        return len(list(shared.glob("*/step-*")))

    with Scratch(session):
        with Scratch(session) as inner:
            saved_df = inner.save(materialize(session.range(3)))
            retained_df = inner.keep(inner.replace(saved_df, saved_df.where("id > 0")))
            assert count_tables() == 3
        assert (count_tables(), retained_df.count()) == (1, 2)
    assert count_tables() == 0


def _run_with_stage_metrics(session: SparkSession, job) -> tuple[list[tuple], list]:
    """Run a job and return its sorted rows and per-stage metrics."""
    sc, group_id = session.sparkContext, uuid4().hex
    sc.setJobGroup(group_id, "measured job")
    try:
        rows = sorted_rows(job())
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Long-running sessions evict skipped stages early. They wrote nothing, so ignore them.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for info in jobs for stage_id in info.stageIds}
    )
    return rows, [*map(status_store.lastStageAttempt, stage_ids)]


def _run_with_shuffle_metrics(
    session: SparkSession, job
) -> tuple[list[tuple], int, int]:
    """Run a job and return its sorted rows, shuffle records written and shuffle bytes written."""
    rows, stages = _run_with_stage_metrics(session, job)
    shuffle_records = sum(stage.shuffleWriteRecords() for stage in stages)
    return rows, shuffle_records, sum(stage.shuffleWriteBytes() for stage in stages)


def test_statement_rescans_transactions_not_statement_lines(session, make_data):
    transactions = [transaction("exchange", f"user{n}", 1) for n in range(2000)]
    data_dir = make_data(native_transactions=transactions)
    cached_rdd_ids = set(session.sparkContext._jsc.getPersistentRDDs())
    rows, stages = _run_with_stage_metrics(
        session, lambda: address_statement(session, data_dir)
    )
    assert len(rows) == 2 * len(transactions)
    # One source scan, then four scans of its materialized copy: for the count, the sample,
    # the offsets carried between slices and the statement lines.
    assert sum(stage.inputRecords() for stage in stages) // len(transactions) == 5
    assert set(session.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_sliced_statement_handles_duplicates_nulls_and_empty_input(session, make_data):
    address_pairs = [
        ("hub", "a"),
        ("b", "hub"),
        ("hub", "hub"),
        ("hub", None),
        (None, ""),
        (None, None),
    ]
    transactions = [
        transaction(*address_pairs[n % 6], n if n % 7 else None) for n in range(900)
    ]
    redelivered = [
        row | {"value": 1, "loaded_at": utc("2019-04-20")} for row in transactions[:100]
    ]
    for rows in ([*redelivered, *transactions, *transactions[50:150]], []):
        data_dir = make_data(native_transactions=rows)
        assert_matches_sql(
            address_statement(session, data_dir),
            build_check_sql(address_statement),
            data_dir,
        )


def test_voided_transactions_are_excluded_without_shuffling_source(
    session, make_data, output
):
    transactions = [
        transaction("a", "b", 1, transaction_hash=f"hash{n}") for n in range(2000)
    ]
    native_runs = runs.SnapshotRuns.open(
        NATIVE, session, make_data(native_transactions=transactions), output
    )
    origin = Origin(
        voided=make_dataframe(
            session, "transaction_hash string", [("hash7",), ("unknown",)]
        )
    )
    state_df = recompute_state(native_runs, date(2019, 4, 15), origin)
    rows, shuffle_records, _ = _run_with_shuffle_metrics(session, lambda: state_df)
    assert rows == [("a", "-1999"), ("b", "1999")]
    assert 0 < shuffle_records < 100


def test_rollback_aggregates_history_once_for_all_dates(session, shared, make_data):
    data_dir = make_data(
        native_transactions=[
            transaction("a", "b", 5),
            transaction("a", "b", 3, "2019-04-14 10:00"),
            transaction("a", "b", 2, transaction_hash="void"),
        ],
        blocks=[
            ("root", None, 1, utc("2019-04-01"), []),
            ("head", "root", 2, utc("2019-04-01"), []),
            ("side", "root", 2, utc("2019-04-01"), ["void"]),
        ],
    )
    plan_text = "\n".join(
        _capture_query_plans(session, reorgs.chain_reorg_rollback, data_dir)
    )
    # One scan each for the full run, the daily run, finding voided rows and aggregating the rest.
    assert len(re.findall(r"FileScan.*native_transactions\.parquet", plan_text)) == 4
    # The last snapshot is read only to write its corrected version.
    assert (
        len(
            re.findall(
                r"FileScan.*native/as_of=2019-04-15/version=1/balances", plan_text
            )
        )
        == 1
    )
    assert not list(shared.glob("*scratch*"))


def test_materialized_candidates_avoid_second_scan_and_keep_false_positives(
    session, monkeypatch
):
    monkeypatch.setattr(membership, "_WORDS", 2)
    df = session.range(200).selectExpr("nullif(id % 100, 99) AS key", "id")
    excluded_keys_df = materialize(session.range(50).toDF("key"))
    for candidates_df in (
        membership.prefilter_by_keys(df, excluded_keys_df, "key"),
        df,
    ):
        result_df = membership.without_keys(
            df, excluded_keys_df, "key", ["id"], materialize(candidates_df)
        )
        assert count_plan_nodes(get_physical_plan(result_df), "Range") == 1
        assert sorted(result_df.select("id").collect()) == [
            (n,) for n in range(200) if n % 100 >= 50
        ]


def test_without_keys_keeps_false_positives_from_saturated_bloom_filter(
    session, monkeypatch
):
    monkeypatch.setattr(membership, "_WORDS", 2)
    df = session.range(200).selectExpr("nullif(id % 100, 99) AS key", "id")
    excluded_keys_df = session.range(50).toDF("key")
    result_df = membership.without_keys(
        df, excluded_keys_df, "key", spread=["id"]
    ).select("id")
    assert sorted(result_df.collect()) == [(n,) for n in range(200) if n % 100 >= 50]


def test_short_forks_are_not_rescanned_while_traversing_long_fork(session):
    blocks_df = session.range(2000).selectExpr(
        "string(id) AS block_hash",
        "CASE WHEN id = 1999 THEN '0' WHEN id < 40 THEN string(id - 1) END AS parent_hash",
        "if(id = 1999, 1, id) AS block_number",
        "array(string(id)) AS transaction_hashes",
    )
    rows, stages = _run_with_stage_metrics(
        session, lambda: reorgs.void_transactions(blocks_df)
    )
    assert rows == [("1999",)]
    assert 0 < sum(stage.inputRecords() for stage in stages) < 15 * 2000


def test_long_fork_traversal_does_not_shuffle_hashes_every_iteration(session):
    blocks_df = session.range(2000).selectExpr(
        "sha2(string(id), 256) AS block_hash",
        "sha2(string(if(id = 1999, 0, id - 1)), 256) AS parent_hash",
        "if(id = 1999, 1, id) AS block_number",
        "array(string(id)) AS transaction_hashes",
    )
    rows, _, shuffle_bytes = _run_with_shuffle_metrics(
        session, lambda: reorgs.void_transactions(blocks_df)
    )
    assert rows == [("1999",)]
    assert 0 < shuffle_bytes < 2000 * 1500
