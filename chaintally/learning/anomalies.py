"""Detect days on which an address's flows were far above its baseline."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnull,
    lit,
    rint,
    sqrt,
    when,
)

from chaintally.functions import amounts
from chaintally.functions.times import utc_date
from chaintally.learning.store import get_model_versions, publish_with_report
from chaintally.operators.legs import CREDIT, explode_non_null_sides
from chaintally.operators.ordered import with_global_row_number
from chaintally.sources.files import read_table, replace_table
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize

MODEL = "address_anomalies"

# Token flows are transfer counts, because amounts of different tokens can't be summed.
FLOWS = ("coins_in", "coins_out", "transactions", "tokens_in", "tokens_out")

# Active days an address needs before its own baseline has the same weight as the global one.
_PRIOR_DAYS_FOR_MEAN = 1
_PRIOR_DAYS_FOR_VARIANCE = 4
# Prevents a tiny change in a zero-variance flow from producing an unbounded score.
_MIN_VARIANCE = 0.05


def compute_daily_flows(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Aggregate the ``FLOWS`` per address and active day."""
    is_incoming = col("sign") == CREDIT
    block_date = utc_date().alias("block_date")
    coin_sides = explode_non_null_sides(transactions).select(
        "address",
        block_date,
        when(is_incoming, col("value")).alias("value_in"),
        when(~is_incoming, col("value")).alias("value_out"),
    )
    token_sides = explode_non_null_sides(transfers).select(
        "address", block_date, is_incoming.alias("token_in")
    )
    sides = coin_sides.unionByName(token_sides, allowMissingColumns=True)
    return sides.groupBy("address", "block_date").agg(
        amounts.to_coins(amounts.sum_decimal("value_in")).alias("coins_in"),
        amounts.to_coins(amounts.sum_decimal("value_out")).alias("coins_out"),
        count_if(isnull("token_in")).alias("transactions"),
        count_if("token_in").alias("tokens_in"),
        count_if(~col("token_in")).alias("tokens_out"),
    )


def _level(flow: str) -> str:
    return f"log1p(abs({flow}))"


def fit_baselines(flows: DataFrame) -> DataFrame:
    """Compute each address's active ``days`` and the sum and sum of squares of each log flow."""
    return flows.groupBy("address").agg(
        count("*").alias("days"),
        *(expr(f"sum({_level(flow)}) AS {flow}_sum") for flow in FLOWS),
        *(expr(f"sum(pow({_level(flow)}, 2)) AS {flow}_squares") for flow in FLOWS),
    )


def compute_global_baseline(baselines: DataFrame) -> DataFrame:
    """Return one row with the mean and variance of each log flow over all addresses and days."""
    means = {flow: f"sum({flow}_sum) / sum(days)" for flow in FLOWS}
    return baselines.selectExpr(
        *(f"zeroifnull({mean}) AS {flow}_mean" for flow, mean in means.items()),
        *(
            f"zeroifnull(sum({flow}_squares) / sum(days) - pow({mean}, 2)) AS {flow}_variance"
            for flow, mean in means.items()
        ),
    )


def _exclude_day_from_baseline(flows_with_baselines: DataFrame) -> DataFrame:
    sums = {f"{flow}_sum": expr(f"{flow}_sum - {_level(flow)}") for flow in FLOWS}
    squares = {
        f"{flow}_squares": expr(f"{flow}_squares - pow({_level(flow)}, 2)")
        for flow in FLOWS
    }
    return flows_with_baselines.withColumns(
        {"days": col("days") - 1, **sums, **squares}
    )


def _excess(flow: str, common: dict[str, float]) -> Column:
    """Return the day's z-score against the address's baseline, clipped below at zero.

    The baseline is smoothed toward the global statistics in ``common``.
    """
    mean_prior = _PRIOR_DAYS_FOR_MEAN * common[f"{flow}_mean"]
    variance_prior = _PRIOR_DAYS_FOR_VARIANCE * common[f"{flow}_variance"]
    mean = f"({flow}_sum + {mean_prior:e}) / (days + {_PRIOR_DAYS_FOR_MEAN})"
    squared_deviations = f"{flow}_squares - pow({flow}_sum, 2) / greatest(days, 1)"
    variance = f"({squared_deviations} + {variance_prior:e}) / (days + {_PRIOR_DAYS_FOR_VARIANCE})"
    return expr(
        f"greatest(0D, {_level(flow)} - {mean}) / sqrt({variance} + {_MIN_VARIANCE}D)"
    )


def score_days(
    flows: DataFrame, baselines: DataFrame, *, learned_from: bool
) -> DataFrame:
    """Add an anomaly ``score`` and the flow that contributes most to it.

    Set ``learned_from`` if the baselines were fitted on these flows. Each day is then excluded from
    its own baseline, so a spike can't mask itself. Unseen addresses use the global baseline.
    """
    joined = flows.join(baselines, "address", "left").fillna(0, baselines.columns[1:])
    joined = _exclude_day_from_baseline(joined) if learned_from else joined
    global_baseline = compute_global_baseline(baselines).first().asDict()
    z_scores = {f"{flow}_excess": _excess(flow, global_baseline) for flow in FLOWS}
    score = sqrt(reduce(add, (F.pow(name, 2) for name in z_scores)))
    z_score_array = array(*z_scores)
    max_position = array_position(z_score_array, array_max(z_score_array)).cast("int")
    return joined.withColumns(z_scores).select(
        *flows.columns,
        col("days").alias("other_days"),
        (rint(score * 1e6) / 1e6).alias("score"),
        when(score > 0, element_at(lit(list(FLOWS)), max_position)).alias(
            "unusual_flow"
        ),
    )


def address_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    reuse_model: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a baseline of daily flows for each address and rank all its days by anomaly score."""
    ledger = Ledger(spark, data_dir)
    flows = materialize(compute_daily_flows(ledger.transactions, ledger.transfers))
    versions = get_model_versions(spark, output_dir, MODEL)
    if reuse_model:
        baselines = read_table(
            versions.published() / "habits", fit_baselines(flows).schema
        )
    else:
        draft = versions.draft()
        baselines = replace_table(fit_baselines(flows), draft / "habits")
        publish_with_report(draft, compute_global_baseline(baselines))
    scored = score_days(flows, baselines, learned_from=not reuse_model)
    scored = scored.withColumn("normality", -col("score"))
    return with_global_row_number(
        scored, ["normality", "address", "block_date"], "position"
    ).drop("normality")
