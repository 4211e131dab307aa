"""Token recommendations for the portfolio page.

Implicit ALS factorises the full address-token interaction matrix. Its latent factors (the ``taste``
column) are non-negative, so each represents a group of tokens received by the same addresses. An
address is assigned the factor for which its tokens have the highest total affinity (the ``leaning``
column), so new addresses need no retraining.

Each factor ranks all tokens by recipient count and affinity. An address is recommended the
top-ranked tokens of its factor that it hasn't received. These are derived from the gaps between the
ranks of its own tokens, which avoids a cross join of addresses and tokens. The model has one row
per token and factor.
"""

from datetime import date
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chaintally.defaults import FULL_RUN_DATE
from chaintally.functions.times import Period
from chaintally.learning.store import get_model_versions, publish_with_report
from chaintally.operators.ordered import (
    Lead,
    RowNumber,
    with_window_measures,
    with_global_row_number,
)
from chaintally.operators.sizing import (
    is_broadcastable,
    choose_partition_count,
    materialize_if_large,
)
from chaintally.operators.skew import SkewedRows, skew_join
from chaintally.sources.files import empty_table, read_table, replace_table
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch, materialize

MODEL = "token_recommendations"

# Cold-start factor for addresses with none of the model's tokens. It ranks by popularity alone.
_NO_FACTOR = -1
# Relative boost to the recipient count of a token with full affinity for a factor.
_MAX_AFFINITY = 1.0
_RANKINGS_SCHEMA = "token_address string, taste int, leaning decimal(7,6), rank bigint"


def get_first_receipts(transfers: DataFrame) -> DataFrame:
    """Return the time at which each ``address`` first received each token."""
    return (
        transfers.where("to_address IS NOT NULL")
        .groupBy(col("to_address").alias("address"), "token_address")
        .agg(F.min("block_timestamp").alias("block_timestamp"))
    )


def _assign_integer_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the 32-bit integer IDs that ALS requires, failing on overflow."""
    return materialize(
        with_global_row_number(df, [key], name).withColumn(name, col(name).cast("int"))
    )


def fit_token_rankings(interactions: DataFrame, tastes: int) -> DataFrame:
    """Fit ALS and return each token's affinity (``leaning``, 0 to 1) and ``rank`` per factor."""
    if interactions.isEmpty():
        return empty_table(
            interactions.sparkSession, StructType.fromDDL(_RANKINGS_SCHEMA)
        )
    tokens = _assign_integer_ids(
        interactions.groupBy("token_address").count(), "token_address", "item"
    )
    addresses = _assign_integer_ids(
        interactions.select("address").distinct(), "address", "user"
    )
    pairs = SkewedRows(
        skew_join(interactions, tokens, "token_address"), ["address"], like=interactions
    )
    num_blocks = (
        1 if is_broadcastable(interactions) else choose_partition_count(interactions)
    )
    als = ALS(rank=tastes, implicitPrefs=True, nonnegative=True, seed=0).setNumBlocks(
        num_blocks
    )
    ratings = pairs.join(addresses).withColumn("rating", lit(1.0))
    item_factors = als.fit(ratings).itemFactors.toDF("item", "factors")

    total = aggregate("factors", lit(0.0), lambda acc, factor: acc + factor)
    shares = transform("factors", lambda factor: zeroifnull(try_divide(factor, total)))
    affinities = tokens.join(item_factors, "item").select(
        "*", posexplode(array_prepend(shares, 0.0)).alias("place", "share")
    )
    scored = affinities.select(
        "token_address",
        (col("place") + _NO_FACTOR).alias("taste"),
        # Decimal sums are order-independent, so ties break deterministically.
        col("share").cast("decimal(7,6)").alias("leaning"),
        (-col("count") * (1 + _MAX_AFFINITY * col("share"))).alias("weakness"),
    )
    return with_window_measures(
        scored, ["taste"], ["weakness", "token_address"], rank=RowNumber()
    ).drop("weakness")


def _assign_default_factor(interactions: DataFrame) -> DataFrame:
    return (
        interactions.select("address").distinct().withColumn("taste", lit(_NO_FACTOR))
    )


def assign_factors(interactions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Assign a factor (``taste``) to every ``address``, even if the model has none of its tokens."""
    affinities = skew_join(
        interactions, rankings.where("leaning > 0"), "token_address", "left"
    )
    affinity_totals = affinities.groupBy("address", "taste").agg(
        F.sum("leaning").alias("leaning")
    )
    top_factor = F.max(struct("leaning", "taste"))["taste"]
    return affinity_totals.groupBy("address").agg(
        coalesce(top_factor, lit(_NO_FACTOR)).alias("taste")
    )


def recommend_unseen_tokens(
    interactions: DataFrame, tastes: DataFrame, rankings: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` unseen tokens for each address from the ranking of its factor."""
    tastes = materialize(tastes)
    seen_tokens = SkewedRows(
        materialize_if_large(skew_join(interactions, tastes, "address")),
        ["taste", "token_address"],
    )
    seen_ranks = seen_tokens.join(rankings).select("address", "taste", "rank")
    seen_ranks = seen_ranks.unionByName(tastes.withColumn("rank", lit(0)))
    rank_gaps = with_window_measures(
        seen_ranks, ["address"], ["rank"], place=RowNumber(), following=Lead("rank")
    )
    seen_count = col("place") - 1
    unseen_ranks = (
        rank_gaps.withColumn("last", least(col("following") - 1, seen_count + size))
        .where("last > rank")
        .withColumn("rank", explode(sequence(col("rank") + 1, "last")))
        .select(
            "address",
            (col("rank") - seen_count).cast("int").alias("position"),
            "taste",
            "rank",
        )
    )
    recommendations = SkewedRows(
        materialize_if_large(unseen_ranks), ["taste", "rank"]
    ).join(rankings)
    return recommendations.select("address", "position", "token_address")


def count_hits(holdout: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Count, per method, the addresses that received a recommended token in ``holdout``."""
    method_dfs = (
        df.withColumn("method", lit(name)) for name, df in recommendations.items()
    )
    hits = reduce(DataFrame.unionByName, method_dfs).join(
        holdout, ["address", "token_address"], "semi"
    )
    counts = (count_if(col("method") == name).alias(name) for name in recommendations)
    return hits.select("address", "method").distinct().agg(*counts)


def token_recommendations(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    size: int = 5,
    tastes: int = 8,
    reuse_model: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend tokens to every address based on what it received before the run date.

    A new model is published with a report that counts the addresses that later received a
    recommended token, for both the model and a popularity baseline.
    """
    training_period = Period.before(run_date)
    versions = get_model_versions(spark, output_dir, MODEL)
    with Scratch(spark) as scratch:
        receipts = scratch.save(get_first_receipts(Ledger(spark, data_dir).transfers))
        interactions = training_period.of(receipts).drop("block_timestamp")
        if reuse_model:
            rankings = read_table(versions.published() / "rankings", _RANKINGS_SCHEMA)
        else:
            rankings = replace_table(
                fit_token_rankings(interactions, tastes), versions.draft() / "rankings"
            )
        recommendations = scratch.keep(
            recommend_unseen_tokens(
                interactions, assign_factors(interactions, rankings), rankings, size
            )
        )
        if not reuse_model:
            baseline = recommend_unseen_tokens(
                interactions, _assign_default_factor(interactions), rankings, size
            )
            report = count_hits(
                receipts.where(~training_period.contains()),
                hits=recommendations,
                baseline_hits=baseline,
            )
            publish_with_report(versions.draft(), report)
        return recommendations
