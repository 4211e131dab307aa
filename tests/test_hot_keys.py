"""Skew-aware joins and windows must match plain Spark and keep partitions balanced on a hot key."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, spark_partition_id

from chaintally.operators.holdings import build_id_lists
from chaintally.operators.membership import KeyBloomFilter, prefilter_by_keys
from chaintally.operators.ordered import (
    Lead,
    GroupSum,
    Lag,
    RowNumber,
    RunningMax,
    RunningSum,
    with_window_measures,
    with_global_row_number,
    top_per_group,
    with_median_flag,
    with_slices,
)
from chaintally.operators.skew import ReusedRows, skew_join, two_way_skew_join
from tests.comparing import get_physical_plan, sorted_rows, count_plan_nodes

ROWS = 20_000


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame where key 0 has half the rows and the null key a sixth.

    Its session uses 12 shuffle partitions, with AQE and automatic broadcast joins disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(ROWS).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 997 END AS key",
        f"id * 7919 % {ROWS} AS time",
        "id % 11 - 5 AS change",
        "nullif(id % 7, 0) * id AS note",
    )


def _collect_with_task_row_counts(df: DataFrame) -> tuple[list[tuple], list[int]]:
    table = df.withColumn("task", spark_partition_id()).toArrow()
    task_row_counts = Counter(table["task"].to_pylist()).values()
    return sorted_rows(table.drop_columns("task")), list(task_row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, how):
    right_df = rows.sparkSession.range(600).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS other"
    )
    actual, task_row_counts = _collect_with_task_row_counts(
        skew_join(rows, right_df, "key", how)
    )
    assert actual == sorted_rows(rows.join(right_df, "key", how))
    assert max(task_row_counts) < len(actual) / 6


def test_two_way_skew_join_spreads_duplicate_rows_across_partitions(rows):
    session = rows.sparkSession
    left_df = session.range(0, ROWS, 1, 40).selectExpr(
        "if(id % 2 = 0, 1, id) AS key", "0 AS a"
    )
    right_df = session.range(0, ROWS, 1, 40).selectExpr(
        "if(id % 2 = 0, 3, id) AS key", "0 AS b"
    )
    actual, task_row_counts = _collect_with_task_row_counts(
        two_way_skew_join(left_df, right_df, "key")
    )
    assert actual == sorted_rows(left_df.join(right_df, "key"))
    assert max(task_row_counts) < len(actual) / 5


def test_reused_rows_are_not_reshuffled(rows):
    right_df = rows.sparkSession.range(600).withColumnRenamed("id", "key")
    with ReusedRows(rows, ["key"]) as reused:
        joined_df = reused.join(right_df)
        assert sorted_rows(joined_df) == sorted_rows(rows.join(right_df, "key"))
        assert (
            "Exchange"
            not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="'full'"):
        skew_join(rows, rows, "key", "full")


def test_skew_join_broadcasts_only_within_threshold(spark):
    log_df = spark.range(10**7)
    small_df = spark.range(10)
    large_df = spark.range(10**7)
    assert (
        count_plan_nodes(
            get_physical_plan(skew_join(log_df, small_df, "id")), "BroadcastExchange"
        )
        == 1
    )
    assert (
        count_plan_nodes(
            get_physical_plan(skew_join(log_df, large_df, "id")), "BroadcastExchange"
        )
        == 0
    )
    assert prefilter_by_keys(log_df, small_df, "id").count() == 10


def test_bloom_filter_stays_bounded_and_selective_for_key_set_too_large_to_broadcast(
    spark,
):
    log_df = spark.range(0, 10**7, 3)
    keys_df = spark.range(3 * 10**6)
    assert KeyBloomFilter(keys_df, "id").words.count() <= 2**20
    counts_df = (
        prefilter_by_keys(log_df, keys_df, "id").groupBy(col("id") < 3 * 10**6).count()
    )
    (_, false_positives), (_, true_positives) = sorted(counts_df.collect())
    assert true_positives == 10**6 and false_positives < 10**4


def test_sliced_windows_match_plain_windows(rows):
    sliced_df = with_window_measures(
        rows,
        ["key"],
        ["time"],
        line=RowNumber(),
        balance=RunningSum("change"),
        total=GroupSum("change"),
        peak=RunningMax("note"),
        before=Lag("note"),
        after=Lead("note"),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time")
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("change").over(ordered_window),
        F.sum("change").over(key_window),
        F.max("note").over(ordered_window),
        lag("note").over(ordered_window),
        lead("note").over(ordered_window),
    )
    actual, task_row_counts = _collect_with_task_row_counts(sliced_df)
    assert actual == sorted_rows(expected_df)
    assert max(task_row_counts) < ROWS / 4


def test_global_row_number_avoids_single_partition(rows):
    actual, task_row_counts = _collect_with_task_row_counts(
        with_global_row_number(rows.select("time"), ["time"], "rank")
    )
    assert set(actual) == {(time, time + 1) for time in range(ROWS)}
    assert max(task_row_counts) < ROWS / 3


def test_median_flag_marks_lower_median(rows):
    counts_df = rows.groupBy("key", (col("time") % 5003).alias("price")).count()
    medians_df = with_median_flag(counts_df, ["key"], "price", "count").where(
        "is_median"
    )
    exact_median = expr(
        "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY time % 5003))"
    )
    assert sorted_rows(medians_df.select("key", "price")) == sorted_rows(
        rows.groupBy("key").agg(exact_median)
    )


def test_sequential_token_ids_are_sorted_across_many_slices(rows):
    token_ids = range(1_000_000, 1_100_000)
    positions_df = rows.sparkSession.range(token_ids.start, token_ids.stop).selectExpr(
        "'minter' AS address",
        "'art' AS token_address",
        "string(id) AS token_id",
        "1 AS net",
    )
    sliced_df = with_slices(positions_df, ["address"], ["token_id"], "section")
    assert (
        max(count for _, count in sliced_df.groupBy("section").count().collect())
        < len(token_ids) / 10
    )
    assert build_id_lists(positions_df).collect() == [
        ("minter", "art", " ".join(map(str, token_ids)), "")
    ]


def test_top_per_group_applies_large_limit_per_partition_first(rows):
    top_df = top_per_group(rows, ["key"], ["time"], 1500)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time"))
    assert sorted_rows(top_df) == sorted_rows(
        rows.withColumn("at", row_number).where("at <= 1500")
    )
    assert count_plan_nodes(get_physical_plan(top_df), "Window") == 2
