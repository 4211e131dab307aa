"""Tests that audits and repairs respect snapshot lineage and are idempotent."""

from datetime import date

import pytest

from chaintally.plans import health, maintenance, reorgs, snapshots, staging
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT
from chaintally.plans.repairs import UnknownHistoryError
from chaintally.plans.runs import SnapshotRuns
from chaintally.sources.schemas import TABLE_SCHEMAS
from tests.comparing import list_files_with_mtimes, sorted_rows, read_stored_rows
from tests.ledgers import make_contract, make_dataframe, transaction, transfer, utc

FIRST, SECOND, THIRD = (date(2019, 4, day) for day in (14, 15, 16))
REGISTRY = [make_contract("coin", fungible=True), make_contract("art", nft=True)]


def _read_snapshot_state(asset, spark, data, output, as_of=SECOND) -> list[tuple]:
    return sorted_rows(SnapshotRuns.open(asset, spark, data, output).state(as_of))


def _make_block(
    name: str, parent: str | None, height: int, *transactions: str
) -> tuple:
    return name, parent, height, utc("2019-04-01"), list(transactions)


def test_audit_reports_no_drift_after_merge(spark, make_data, output):
    data = make_data(
        native_transactions=[
            transaction("a", "b", 1),
            transaction("a", "early", 1, "2019-02-01"),
        ],
        opening_native=[("a", "10"), ("inherited", "3")],
        opening_nft=[("a", "art", "7", None)],
    )
    snapshots.native_snapshot_merge(spark, data, output_dir=output)
    counts_df = snapshots.nft_snapshot_merge(
        spark, data, skip_lists=True, output_dir=output
    )
    assert counts_df.collect() == [("a", "art", "7", 1)]
    drift = {
        row[0]: row[1:]
        for row in health.snapshot_audit(spark, data, output_dir=output).collect()
    }
    assert drift["native"] == (3, 0, 0, 0) and drift["nft"][1:] == (0, 0, 0)


def test_audit_reports_late_rows_and_late_registered_tokens_as_drift(spark, make_data):
    data = make_data(
        native_transactions=[
            transaction("a", "b", 1),
            transaction("b", "c", 1, loaded="2019-04-20"),
        ],
        token_transfers=[transfer("new", "a", "b", "1")],
        contracts=[make_contract("new", fungible=True, loaded="2019-04-14 12:00")],
    )
    assert sorted_rows(health.snapshot_audit(spark, data)) == [
        ("fungible", 0, 0, 2, 0),
        ("native", 1, 1, 1, 0),
        ("nft", 0, 0, 0, 0),
    ]


def test_late_row_repair_is_idempotent_and_preserves_opening_balances(
    spark, make_data, output
):
    on_time = [transaction("a", "b", 1)]
    opening_balances = [("a", "100"), ("idle", "7")]
    late = [
        transaction("a", "c", 20, loaded="2019-04-20"),
        transaction("b", "b", 5, loaded="2019-04-20"),
        transaction("a", "c", 300, "2019-02-01", loaded="2019-04-20"),
        transaction("a", "c", 4000, "2019-04-15", loaded="2019-04-20"),
    ]
    initial_data = make_data(
        native_transactions=on_time, opening_native=opening_balances
    )
    snapshots.native_snapshot_merge(spark, initial_data, output_dir=output)
    data = make_data(
        native_transactions=on_time + late, opening_native=opening_balances
    )

    changes_df = maintenance.native_late_row_repair(spark, data, output_dir=output)
    assert sorted_rows(changes_df) == [("a", "99", "79"), ("c", None, "20")]
    repaired = _read_snapshot_state(NATIVE, spark, data, output)
    assert repaired == [("a", "79"), ("b", "1"), ("c", "20"), ("idle", "7")]

    files_before = list_files_with_mtimes(output)
    assert maintenance.native_late_row_repair(spark, data, output_dir=output).isEmpty()
    assert list_files_with_mtimes(output) == files_before


def test_backfill_after_merge_adds_history_and_preserves_quarantine(
    spark, make_data, output
):
    tables = {
        "token_transfers": [
            *(transfer("coin", "a", "b", "bad"), transfer("new", "a", "b", "worse")),
            *(
                transfer("new", "a", "b", "7"),
                transfer("new", "a", "b", "500", "2019-02-01"),
            ),
        ],
        "opening_fungible": [("a", "new", "10"), ("c", "coin", "ten")],
    }
    snapshots.fungible_snapshot_merge(
        spark, make_data(contracts=REGISTRY, **tables), output_dir=output
    )
    data = make_data(
        contracts=[*REGISTRY, make_contract("new", fungible=True, loaded="2019-04-16")],
        **tables,
    )

    added_df = maintenance.registry_backfill(spark, data, output_dir=output).drop(
        "registered_at"
    )
    assert sorted_rows(added_df) == [("a", "new", "-7"), ("b", "new", "7")]
    assert _read_snapshot_state(FUNGIBLE, spark, data, output) == [
        ("a", "new", "3"),
        ("b", "new", "7"),
    ]
    amended_dir = output / f"fungible/as_of={SECOND}/version=2"
    assert read_stored_rows(amended_dir / "quarantine", "value") == [
        ("bad",),
        ("worse",),
    ]
    assert read_stored_rows(amended_dir / "opening_quarantine", "balance") == [("ten",)]
    files_before = list_files_with_mtimes(output)
    assert maintenance.registry_backfill(spark, data, output_dir=output).isEmpty()
    assert list_files_with_mtimes(output) == files_before


def test_late_token_row_corrections_are_idempotent(spark, make_data, output):
    transfers = [
        transfer("coin", None, "a", "1", "2019-04-01", "2019-04-02 04:30"),
        transfer("coin", None, "a", "9" * 78, "2019-04-01", "2019-04-02 04:45"),
        transfer("coin", None, "a", "bad", "2019-04-01", "2019-04-09"),
        transfer("coin", "a", None, "9", "2019-04-15", "2019-04-19"),
        transfer("art", None, "a", "7", "2019-04-01", "2019-04-02 04:45"),
        transfer("art", "a", None, "7", "2019-04-02", "2019-04-03 05:15"),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    for _ in range(2):
        corrections_df = maintenance.fungible_late_row_corrections(
            spark, data, output_dir=output
        )
        assert sorted_rows(corrections_df) == [
            ("fungible", "a", "coin", "", date(2019, 4, 1), "9" * 78, "9" * 78),
            ("fungible", "a", "coin", "", date(2019, 4, 15), "-9", "9" * 77 + "0"),
            ("nft", "a", "art", "7", date(2019, 4, 2), "-1", "-1"),
        ]
    snapshot_dir = output / f"fungible/as_of={SECOND}"
    assert read_stored_rows(snapshot_dir / "version=1/balances", "balance") == [("1",)]
    assert read_stored_rows(snapshot_dir / "version=2/quarantine", "value") == [
        ("bad",)
    ]
    assert not (snapshot_dir / "version=3").exists()
    assert _read_snapshot_state(FUNGIBLE, spark, data, output) == [
        ("a", "coin", str(10**78))
    ]
    assert _read_snapshot_state(NFT, spark, data, output) == [("a", "art", "7", 0)]


def test_voids_only_transactions_absent_from_canonical_blocks(spark):
    blocks = [_make_block(f"main{n}", f"main{n - 1}", n, f"kept{n}") for n in range(21)]
    blocks += [
        _make_block("side3", "main2", 3, "void", "kept9"),
        _make_block("side4", "side3", 4, "void too"),
    ]
    blocks += [
        _make_block("x", None, 3),
        _make_block("z", "x", 4, "tie lost"),
        _make_block("y", "x", 4, "tie won"),
    ]
    void_df = reorgs.void_transactions(
        make_dataframe(spark, TABLE_SCHEMAS["blocks"], blocks)
    )
    assert sorted_rows(void_df) == [("tie lost",), ("void",), ("void too",)]


def test_fork_with_parent_cycle_has_single_head(spark):
    blocks = [
        _make_block(f"ring{n}", f"ring{(n + 1) % 3}", n, f"kept{n}") for n in range(3)
    ]
    blocks += [
        _make_block("head", "ring1", 9, "kept"),
        _make_block("side", "ring2", 8, "void"),
    ]
    void_df = reorgs.void_transactions(
        make_dataframe(spark, TABLE_SCHEMAS["blocks"], blocks)
    )
    assert sorted_rows(void_df) == [("void",)]


def test_resolves_edge_case_forks_when_converged_blocks_are_pruned(large_spark):
    blocks = [_make_block(f"alone{n}", None, n, f"alone{n}") for n in range(100)]
    blocks += [_make_block(f"main{n}", f"main{n - 1}", n, f"main{n}") for n in range(9)]
    blocks += [
        _make_block(f"ring{n}", f"ring{(n + 1) % 3}", n, f"ring{n}") for n in range(3)
    ]
    blocks += [
        _make_block("main4", "main3", 4, "main4"),
        *[_make_block("side", "main0", 1, "void", None, "alone7")] * 2,
        _make_block("off the ring", "ring0", 1, "void too"),
        _make_block(None, "main8", 9, "no hash"),
    ]
    void_df = reorgs.void_transactions(
        make_dataframe(large_spark, TABLE_SCHEMAS["blocks"], blocks)
    )
    assert sorted_rows(void_df) == [("no hash",), ("void",), ("void too",)]
    assert reorgs.void_transactions(
        make_dataframe(large_spark, TABLE_SCHEMAS["blocks"], [])
    ).isEmpty()


def test_rollback_corrects_both_dates_once_and_persists_in_later_runs(
    spark, make_data, output
):
    data = make_data(
        native_transactions=[
            transaction("a", "b", 5),
            transaction("a", "ghost", 2, transaction_hash="void"),
            transaction(
                "b", None, 1, "2019-04-14 10:00", transaction_hash="void later"
            ),
        ],
        token_transfers=[transfer("art", None, "a", "7", transaction_hash="void")],
        contracts=REGISTRY,
        blocks=[
            _make_block("root", None, 1),
            _make_block("a", "root", 2),
            _make_block("b", "root", 2, "void", "void later"),
        ],
    )
    for _ in range(2):
        rows = sorted_rows(reorgs.chain_reorg_rollback(spark, data, output_dir=output))
        assert [(row[0], row[2], *row[4:]) for row in rows] == [
            *(
                (FIRST, "a", "", "-7", "-5"),
                (FIRST, "ghost", "", "2", None),
                (FIRST, "a", "7", "1", None),
            ),
            *((SECOND, "a", "", "-7", "-5"), (SECOND, "b", "", "4", "5")),
            *((SECOND, "ghost", "", "2", None), (SECOND, "a", "7", "1", None)),
        ]
    assert not list(output.glob("*/as_of=*/version=3"))
    assert _read_snapshot_state(NATIVE, spark, data, output, FIRST) == [
        ("a", "-5"),
        ("b", "5"),
    ]
    assert _read_snapshot_state(NFT, spark, data, output) == []

    snapshots.native_daily_update(spark, data, SECOND, THIRD, output_dir=output)
    drift_df = health.snapshot_drift(
        SnapshotRuns.open(NATIVE, spark, data, output), THIRD
    )
    assert drift_df.collect() == [(2, 0, 0, 0)]


def _make_forked_chain(*transactions: str | None) -> list[tuple]:
    return [
        _make_block("root", None, 1),
        _make_block("a", "root", 2),
        _make_block("b", "root", 2, *transactions),
    ]


def test_rollback_counts_duplicates_and_skips_transactions_after_snapshot_date(
    spark, make_data, output
):
    transactions = [
        *[transaction("a", None, 2, transaction_hash="void")] * 2,
        transaction("a", "unpaid", None, transaction_hash="void"),
        transaction("a", "undated", 9, transaction_hash="void", block_timestamp=None),
        transaction("a", "early", 9, "2019-02-01", transaction_hash="void"),
        transaction("a", "b", 5, transaction_hash=None),
        transaction(None, "b", 1, "2019-04-14 00:00", transaction_hash="void later"),
    ]
    tables = {
        "opening_native": [("a", "100")],
        "blocks": _make_forked_chain("void", None, "void later"),
    }
    initial_data = make_data(native_transactions=transactions, **tables)
    snapshots.native_snapshot_merge(
        spark, initial_data, end_date=FIRST, output_dir=output
    )
    data = make_data(
        native_transactions=[*transactions, transaction(None, "b", 30)], **tables
    )

    rows = sorted_rows(reorgs.chain_reorg_rollback(spark, data, output_dir=output))
    assert [(row[0], row[2], *row[5:]) for row in rows] == [
        (FIRST, "a", "91", "95"),
        (SECOND, "a", "91", "95"),
        (SECOND, "b", "36", "35"),
    ]
    assert _read_snapshot_state(NATIVE, spark, data, output, FIRST) == [
        ("a", "95"),
        ("b", "5"),
    ]
    assert _read_snapshot_state(NATIVE, spark, data, output) == [
        ("a", "95"),
        ("b", "35"),
    ]


@pytest.mark.parametrize(
    "earlier_from, first_balance", [(FIRST, "100"), (SECOND, "101")]
)
def test_each_snapshot_retains_exclusions_from_its_previous_rollbacks(
    spark, make_data, output, earlier_from, first_balance
):
    values = {"old void": 1, "new void": 10, "kept": 100}
    transactions = [
        transaction(None, "a", value, transaction_hash=tx_hash)
        for tx_hash, value in values.items()
    ]
    data = make_data(
        native_transactions=transactions, blocks=_make_forked_chain("old void")
    )
    reorgs.chain_reorg_rollback(spark, data, earlier_from, output_dir=output)

    data = make_data(
        native_transactions=transactions, blocks=_make_forked_chain("new void")
    )
    changes_df = reorgs.chain_reorg_rollback(spark, data, output_dir=output)
    expected = [(FIRST, first_balance), (SECOND, "100")]
    assert sorted_rows(changes_df.select("as_of", "new_balance")) == expected


def test_drift_check_rejects_snapshot_built_from_staged_records(
    spark, make_data, output
):
    data = make_data(staged_records=[(1, "native", '{"address": "a", "balance": "1"}')])
    staging.native_daily_batch(spark, data, FIRST, SECOND, output_dir=output)
    with pytest.raises(UnknownHistoryError):
        health.snapshot_drift(SnapshotRuns.open(NATIVE, spark, data, output), SECOND)
