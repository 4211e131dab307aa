"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from chaintally.analytics import addresses, tokens
from chaintally.functions.times import Period, utc_date
from chaintally.learning import returning
from chaintally.operators.deliveries import deduplicate_transactions
from chaintally.operators.sizing import source_bytes
from chaintally.plans.assets import ASSET_CLASSES, FUNGIBLE, NATIVE
from chaintally.plans.portfolio import address_portfolio
from chaintally.plans.runs import SnapshotRuns
from chaintally.sources.ledger import Ledger
from tests.comparing import get_physical_plan, sorted_rows, count_plan_nodes

DAY = Period.between("2019-04-14", "2019-04-15")


@pytest.mark.parametrize("asset", ASSET_CLASSES, ids=lambda asset: asset.name)
def test_rebuild_uses_one_column_pruned_scan_and_one_preaggregated_shuffle(
    spark, small_data, asset
):
    plan = get_physical_plan(asset.from_history(Ledger(spark, small_data), DAY.start))
    assert plan.count("LessThan(block_timestamp") == 1
    assert "transaction_hash" not in plan
    assert count_plan_nodes(plan, "Exchange") == 1
    assert count_plan_nodes(plan, "HashAggregate") == 2
    assert "Python" not in plan


def test_daily_run_does_not_shuffle_stored_balances(large_spark, small_data, output):
    runs = SnapshotRuns.open(NATIVE, large_spark, small_data, output)
    runs.advance(DAY)
    changes_df = NATIVE.changes_of(NATIVE.select(runs.ledger, DAY))
    assert (
        count_plan_nodes(
            get_physical_plan(NATIVE.apply(runs.state(DAY.start), changes_df)),
            "Exchange",
        )
        == 1
    )
    assert count_plan_nodes(get_physical_plan(runs.changes(DAY)), "Exchange") == 0


def test_daily_run_codegen_stays_within_jit_method_size_limit(
    spark, small_data, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ledger = Ledger(session, small_data)
    changes_df = FUNGIBLE.changes_of(FUNGIBLE.select(ledger, DAY))
    FUNGIBLE.apply(FUNGIBLE.from_history(ledger, DAY.start), changes_df).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_date_partitioned_source_uses_partition_pruning(spark, odd_data, tmp_path):
    unpartitioned_ledger = Ledger(spark, odd_data)
    dated_df = unpartitioned_ledger.transactions.withColumn("block_date", utc_date())
    dated_df.write.partitionBy("block_date").parquet(
        str(tmp_path / "native_transactions.parquet")
    )
    state_df = NATIVE.from_history(Ledger(spark, tmp_path), date(2019, 3, 1))
    assert (
        "< 2019-03-01)"
        in get_physical_plan(state_df).split("PartitionFilters: ")[1].splitlines()[0]
    )
    assert sorted_rows(state_df) == sorted_rows(
        NATIVE.from_history(unpartitioned_ledger, date(2019, 3, 1))
    )


def test_address_filter_is_pushed_down_to_every_log_scan(spark, small_data):
    plan = get_physical_plan(address_portfolio(spark, small_data, address="0xAB"))
    assert plan.count("Or(EqualTo(from_address,0xab),EqualTo(to_address,0xab))") == 3


def test_window_group_limits_are_applied_before_shuffle(spark, small_data):
    limited_dfs = [
        deduplicate_transactions(Ledger(spark, small_data).transactions),
        addresses.top_counterparties(spark, small_data),
        tokens.token_top_holders(spark, small_data),
    ]
    for df in limited_dfs:
        assert count_plan_nodes(get_physical_plan(df), "WindowGroupLimit") == 2


def test_sender_features_are_not_shuffled_per_cutoff(spark, small_data):
    transactions_df = Ledger(spark, small_data).transactions
    plan = get_physical_plan(
        returning.build_sender_features(
            transactions_df, [date(2019, 4, 7), date(2019, 4, 14)]
        )
    )
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffles and not any("cut_off" in keys for keys in shuffles)


@pytest.mark.parametrize("count", [1, 3])
def test_sender_feature_partitions_scale_with_input_size_and_cutoff_count(
    spark, small_data, monkeypatch, count
):
    transactions_df = Ledger(spark, small_data).transactions
    monkeypatch.setattr(returning, "_TASK_BYTES", source_bytes(transactions_df) // 5)
    cutoffs = [date(2019, 4, 1 + 7 * week) for week in range(count)]
    assert (
        returning.build_sender_features(transactions_df, cutoffs).rdd.getNumPartitions()
        == 5 * count
    )
