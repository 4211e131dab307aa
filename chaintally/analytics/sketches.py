"""Approximate aggregations using mergeable sketches whose size doesn't grow with address count."""

import math
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from chaintally.analytics.tokens import get_fungible_transfers
from chaintally.defaults import DAILY_RUN_DATE, OPENING_DATE
from chaintally.functions.times import DAY, Period, daily_periods, utc_date
from chaintally.operators.balances import holder_balances
from chaintally.operators.legs import explode_non_null_sides
from chaintally.operators.sizing import shuffle_partitions
from chaintally.sources.files import read_table
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import LOG_TABLES, Ledger
from chaintally.sources.snapshots import VersionedOutput, publish_table

# 2^15 registers: at most 32 KiB per day, for a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15
# The quantile rank error is at most 0.1% of the holder count.
_QUANTILE_ACCURACY = 1000
# The frequency error is less than 3.5 / 8192 of the total count.
_TRACKED_ADDRESSES = 8192

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def extract_address_occurrences(*logs: DataFrame) -> DataFrame:
    """Return ``address`` and ``block_date`` for each non-null sender and recipient in the logs."""
    occurrences = (
        explode_non_null_sides(log).select("address", utc_date().alias("block_date"))
        for log in logs
    )
    return reduce(DataFrame.unionByName, occurrences)


def build_daily_sketches(ledger: Ledger) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the active addresses per ``block_date``.

    A column named after each log holds its watermark: the latest ``loaded_at`` covered by the
    sketch, in microseconds.
    """
    native_occurrences, token_occurrences = (
        explode_non_null_sides(ledger.table(log)).select(
            "address",
            utc_date().alias("block_date"),
            unix_micros("loaded_at").alias(log),
        )
        for log in LOG_TABLES
    )
    occurrences = native_occurrences.unionByName(
        token_occurrences, allowMissingColumns=True
    )
    return _aggregate_by_day(occurrences, hll_sketch_agg("address", _HLL_REGISTER_BITS))


def _aggregate_by_day(df: DataFrame, sketch_agg: Column) -> DataFrame:
    watermark_aggs = (F.max(log).alias(log) for log in LOG_TABLES)
    return df.groupBy("block_date").agg(sketch_agg.alias("sketch"), *watermark_aggs)


def estimate_active_in_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Return one row with the estimated number of ``active`` addresses in the given period."""
    return sketches.where(period.contains_date()).select(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active")
    )


def estimate_rolling_active(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate daily and trailing ``days``-day active addresses for each date with a sketch."""
    exploded = sketches.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
    daily_estimate = when(col("offset") == 0, hll_sketch_estimate("sketch"))
    return (
        exploded.groupBy(date_add("block_date", "offset").alias("block_date"))
        .agg(
            F.max(daily_estimate).alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"active_{days}d"),
        )
        .where("active_1d IS NOT NULL")
    )


def _get_sketch_versions(
    spark: SparkSession, output_dir: str | None
) -> VersionedOutput:
    return VersionedOutput(output_folder(spark, output_dir) / "active_addresses")


def _publish_sketches(
    ledger: Ledger, versions: VersionedOutput, *existing: DataFrame
) -> DataFrame:
    """Build daily sketches from the logs, merge in any existing ones and publish the result."""
    sketches = reduce(DataFrame.unionByName, existing, build_daily_sketches(ledger))
    if existing:
        sketches = _aggregate_by_day(sketches, hll_union_agg("sketch"))
    return publish_table(sketches, versions.draft(), "summaries")


def _refresh_sketches(
    ledger: Ledger, versions: VersionedOutput, period: Period
) -> DataFrame:
    """Incrementally update the stored sketches and return them.

    Adds rows loaded after their log's watermark and backfills dates in the period that have no
    sketch. Parquet statistics let the scans skip the other rows.
    """
    stored_sketches = read_table(
        versions.published() / "summaries", build_daily_sketches(ledger).schema
    )
    stored_dates, *watermarks = stored_sketches.agg(
        collect_set("block_date"), *map(F.max, LOG_TABLES)
    ).collect()[0]
    missing_dates = {
        day.start for day in daily_periods(period.start, period.end)
    } - set(stored_dates)
    needs_backfill = lit(False)
    if missing_dates:
        needs_backfill = Period(
            min(missing_dates), max(missing_dates) + DAY
        ).contains() & utc_date().isin(*missing_dates)
    for log, watermark in zip(LOG_TABLES, watermarks):
        if watermark is not None:
            ledger = ledger.where(
                needs_backfill | (col("loaded_at") > timestamp_micros(lit(watermark))),
                log,
            )
    if all(explode_non_null_sides(ledger.table(log)).isEmpty() for log in LOG_TABLES):
        return stored_sketches
    return _publish_sketches(ledger, versions, stored_sketches)


def approx_active_addresses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate daily and 30-day active addresses."""
    sketches = _publish_sketches(
        Ledger(spark, data_dir), _get_sketch_versions(spark, output_dir)
    )
    return estimate_rolling_active(sketches, 30)


def approx_active_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the number of active addresses in the given period from the stored daily sketches.

    Only log rows that the sketches don't cover yet are read and merged into them.
    """
    period = Period.between(start_date, end_date)
    versions = _get_sketch_versions(spark, output_dir)
    ledger = Ledger(spark, data_dir)
    if versions.has_published():
        return estimate_active_in_period(
            _refresh_sketches(ledger, versions, period), period
        )
    return estimate_active_in_period(_publish_sketches(ledger, versions), period)


def estimate_balance_quantiles(transfers: DataFrame) -> DataFrame:
    """Return the exact holder count and approximate balance quantiles per token."""
    balance = col("balance").cast("double")
    estimates = percentile_approx(balance, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    holders = holder_balances(transfers)
    return holders.groupBy("token_address").agg(
        count("*").alias("holders"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of holder balances for every fungible token."""
    return estimate_balance_quantiles(get_fungible_transfers(Ledger(spark, data_dir)))


def find_heavy_hitters(occurrences: DataFrame, share: float) -> DataFrame:
    """Find addresses whose estimated ``occurrences`` are at least ``share`` of the exact ``total``.

    Each task builds one frequent-items sketch. The sketches are merged in two stages, so that no
    single task has to merge them all.
    """
    merge_group = spark_partition_id() % shuffle_partitions(occurrences.sparkSession)
    grouped = occurrences.withColumn("group", merge_group).groupBy("group")
    partial_sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(address, {_TRACKED_ADDRESSES})").alias("sketch"),
        count("*").alias("total"),
    )
    # Spark can't combine zero sketches. Group by a constant so empty logs return no rows instead.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ADDRESSES})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {2 * math.ceil(1 / share)})")
    counts = merged.select(inline(top_k).alias("address", "occurrences"), "total")
    return counts.where(col("occurrences") >= share * col("total"))


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, *, share: float = 0.0045
) -> DataFrame:
    """Find the most frequent addresses in the logs (heavy hitters) using bounded memory.

    With the default share, no address at or above 0.5% is missed and none below 0.4% is reported.
    """
    ledger = Ledger(spark, data_dir)
    return find_heavy_hitters(
        extract_address_occurrences(ledger.transactions, ledger.transfers), share
    )
