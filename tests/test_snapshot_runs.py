"""Tests for snapshot job output and for interrupted, retried and out-of-order runs."""

import logging
from datetime import date

import pytest

from chaintally.functions.times import Period
from chaintally.plans import health, maintenance, schedule, snapshots
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT
from chaintally.plans.runs import SnapshotRuns
from chaintally.sources.snapshots import MissingSnapshotError
from tests.comparing import list_files_with_mtimes, sorted_rows, read_stored_rows
from tests.ledgers import make_contract, transaction, transfer

FIRST = "2019-04-14"
SECOND = "2019-04-15"
THIRD = "2019-04-16"
REGISTRY = [make_contract("coin", fungible=True), make_contract("art", nft=True)]


def test_full_rebuild_publishes_string_balances_logs_five_rows_and_cleans_up(
    spark, make_data, output, caplog
):
    payments = [transaction("bank", f"a{n}", 10**20) for n in range(6)]
    ignored = [
        transaction("bank", "late", 1, FIRST),
        transaction("bank", "nothing", None),
    ]
    single_address = [transaction("a0", None, 1), transaction("self", "self", 9)]
    data = make_data(native_transactions=[*payments, *ignored, *single_address])
    with caplog.at_level(logging.INFO, "chaintally"):
        snapshots.native_full_rebuild(spark, data, FIRST, output_dir=output)

    balances = dict(
        read_stored_rows(output / f"native/as_of={FIRST}/version=1/balances")
    )
    assert balances == {f"a{n}": str(10**20) for n in range(1, 6)} | {
        "a0": str(10**20 - 1),
        "bank": str(-6 * 10**20),
        "self": "0",
    }
    assert len(caplog.records) == 5
    assert not list(output.rglob("_temporary"))
    assert not spark.catalog.listTables(pattern="chaintally_*")


def test_daily_update_reads_only_its_window_and_is_idempotent(spark, make_data, output):
    initial_data = make_data(native_transactions=[transaction("a", "b", 5)])
    snapshots.native_full_rebuild(spark, initial_data, FIRST, output_dir=output)
    transactions = [transaction("a", "b", 100), transaction("b", "c", 2, FIRST)]
    data = make_data(
        native_transactions=[*transactions, transaction("c", "d", 1, SECOND)]
    )

    def run_update() -> list[tuple]:
        balances_df = snapshots.native_daily_update(
            spark, data, FIRST, SECOND, output_dir=output
        )
        return sorted_rows(balances_df)

    assert run_update() == [("a", "-5"), ("b", "3"), ("c", "2")]
    files_before = list_files_with_mtimes(output)
    assert run_update() == [("a", "-5"), ("b", "3"), ("c", "2")]
    assert list_files_with_mtimes(output) == files_before

    with pytest.raises(MissingSnapshotError, match=THIRD):
        snapshots.native_daily_update(
            spark, data, THIRD, "2019-04-17", output_dir=output
        )
    assert list_files_with_mtimes(output) == files_before


def test_interrupted_run_is_not_visible_and_does_not_block_retry(
    spark, make_data, output
):
    transactions = [transaction("a", "b", 5), transaction("a", "b", 1, FIRST)]
    data = make_data(native_transactions=transactions)
    runs = SnapshotRuns.open(NATIVE, spark, data, output)
    period = Period.between(FIRST, SECOND)
    runs.rebuild(period.start)
    draft = runs.write_update(period)
    (draft / "balances").mark("part-00000-cut-off.parquet")
    assert runs.store.dates() == [period.start]
    assert sorted_rows(runs.state(runs.store.latest_date())) == [
        ("a", "-5"),
        ("b", "5"),
    ]

    runs.update(period)
    assert runs.store.dates() == [period.start, period.end]
    assert sorted_rows(runs.state(period.end)) == [("a", "-6"), ("b", "6")]


def test_nft_counts_carry_forward_although_id_lists_omit_them(spark, make_data, output):
    transfers = [
        *[transfer("art", "mint", "a", "7 10 7")] * 2,
        transfer("art", "a", "b", "7", FIRST),
        transfer("art", "a", "b", "  ", FIRST),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    snapshots.nft_daily_update(spark, data, FIRST, SECOND, output_dir=output)
    published_dir = output / f"nft/as_of={SECOND}/version=1"
    assert read_stored_rows(published_dir / "holdings") == [
        ("a", "art", "10 7", ""),
        ("b", "art", "7", ""),
        ("mint", "art", "", "10 7"),
    ]
    assert read_stored_rows(published_dir / "quarantine", "value") == [("  ",)]


def test_nft_rebuild_can_skip_id_lists(spark, make_data, output):
    data = make_data(
        token_transfers=[transfer("art", None, "a", "7")] * 2, contracts=REGISTRY
    )
    counts_df = snapshots.nft_full_rebuild(
        spark, data, skip_lists=True, output_dir=output
    )
    assert counts_df.collect() == [("a", "art", "7", 2)]
    assert not list(output.rglob("holdings"))


def test_merge_quarantines_invalid_rows_and_seeds_daily_updates(
    spark, make_data, output
):
    transfers = [
        transfer("coin", "a", "b", "1"),
        transfer("coin", "a", "b", "1.5"),
        transfer("unregistered", "a", "b", "bad"),
        transfer("coin", "a", "b", "2", SECOND),
    ]
    opening_balances = [("a", "coin", "10"), ("a", "coin", "+5"), ("c", "coin", "ten")]
    data = make_data(
        token_transfers=transfers, contracts=REGISTRY, opening_fungible=opening_balances
    )
    for _ in range(2):
        merged_df = snapshots.fungible_snapshot_merge(spark, data, output_dir=output)
        assert sorted_rows(merged_df) == [("a", "coin", "14"), ("b", "coin", "1")]
    published_dir = output / f"fungible/as_of={SECOND}/version=2"
    assert read_stored_rows(published_dir / "quarantine", "value") == [("1.5",)]
    assert read_stored_rows(published_dir / "opening_quarantine") == [
        ("c", "coin", "ten")
    ]

    updated_df = snapshots.fungible_daily_update(
        spark, data, SECOND, THIRD, output_dir=output
    )
    assert sorted_rows(updated_df) == [("a", "coin", "12"), ("b", "coin", "3")]


def test_catch_up_resumes_from_first_incomplete_run(spark, make_data, output):
    transfers = [
        transfer("art", None, "a", "7"),
        transfer("art", "a", None, "7", SECOND),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    runs = SnapshotRuns.open(NFT, spark, data, output)
    runs.advance(Period.between(FIRST, SECOND))
    files_before = list_files_with_mtimes(output)

    changes_df = schedule.scheduled_catch_up(
        spark, data, FIRST, THIRD, id_lists=True, output_dir=output
    )
    assert sorted_rows(changes_df.select("as_of", "balance")) == [
        (date(2019, 4, 14), "1"),
        (date(2019, 4, 16), "0"),
    ]
    assert files_before <= list_files_with_mtimes(output)
    assert list(output.rglob("holdings")) == [
        output / f"nft/as_of={THIRD}/version=1/holdings"
    ]
    assert runs.deliver(date(2019, 4, 15)).collect() == [("a", "art", "7", "")]


def test_retried_upsert_returns_same_changes(spark, make_data, output):
    transfers = [
        transfer("coin", "a", "b", "5"),
        transfer("coin", "a", "a", "9", FIRST),
        transfer("coin", "b", "c", "1", FIRST),
        transfer("coin", "c", None, "1", FIRST),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    expected = [("b", "coin", "update", "5", "4"), ("c", "coin", "insert", None, "0")]

    def run_upsert() -> list[tuple]:
        return sorted_rows(
            maintenance.balance_upsert_changes(spark, data, output_dir=output)
        )

    assert run_upsert() == expected
    files_before = list_files_with_mtimes(output)
    assert run_upsert() == expected
    assert list_files_with_mtimes(output) == files_before


def test_changes_from_interrupted_upsert_are_not_treated_as_published(
    spark, make_data, output
):
    def make_transfer_data(value: str) -> str:
        transfers = [transfer("coin", None, "a", value, FIRST)]
        return make_data(token_transfers=transfers, contracts=REGISTRY)

    period = Period.between(FIRST, SECOND)
    interrupted_runs = SnapshotRuns.open(
        FUNGIBLE, spark, make_transfer_data("1"), output
    )
    interrupted_runs.rebuild(period.start)
    interrupted_runs.write_update(period, with_changes=True)
    snapshots.fungible_daily_update(spark, make_transfer_data("2"), output_dir=output)
    changes_df = maintenance.balance_upsert_changes(
        spark, make_transfer_data("2"), output_dir=output
    )
    assert changes_df.collect() == [("a", "coin", "insert", None, "2")]


def test_backfill_adds_missing_tokens_and_is_idempotent(spark, make_data, output):
    registry = [
        *REGISTRY,
        make_contract("new", fungible=True, loaded="2019-04-15 04:30:01"),
    ]
    transfers = [transfer("coin", None, "a", "5"), transfer("new", None, "a", "7")]
    data = make_data(token_transfers=transfers, contracts=registry)
    added_df = maintenance.registry_backfill(spark, data, output_dir=output)
    assert added_df.drop("registered_at").collect() == [("a", "new", "7")]

    files_before = list_files_with_mtimes(output)
    assert maintenance.registry_backfill(spark, data, output_dir=output).isEmpty()
    assert list_files_with_mtimes(output) == files_before
    state_df = SnapshotRuns.open(FUNGIBLE, spark, data, output).state(date(2019, 4, 15))
    assert sorted_rows(state_df) == [("a", "coin", "5"), ("a", "new", "7")]


def test_audit_counts_drift_after_source_data_changes(spark, make_data, output):
    unchanged = [transaction("a", "b", 5), transaction("b", "c", 1)]
    old_data = make_data(
        native_transactions=[*unchanged, transaction(None, "revoked", 1)]
    )
    new_data = make_data(native_transactions=[*unchanged, transaction("c", "late", 1)])
    SnapshotRuns.open(NATIVE, spark, old_data, output).rebuild(date(2019, 4, 14))
    drift_df = health.snapshot_drift(
        SnapshotRuns.open(NATIVE, spark, new_data, output), date(2019, 4, 14)
    )
    assert drift_df.first().asDict() == {
        "equal": 2,
        "different": 1,
        "missing": 1,
        "extra": 1,
    }
