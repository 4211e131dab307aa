"""Behavioural segmentation of addresses."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log1p, when

from chaintally.functions import amounts
from chaintally.learning.store import (
    load_pipeline,
    get_model_versions,
    publish_pipeline,
)
from chaintally.operators.legs import DEBIT, explode_sides, filter_payments
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize

MODEL = "address_segments"
FEATURE_COLUMNS = ("sent", "received", "coins_sent", "coins_received")


def build_payment_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate the count and total amount of payments sent and received by each address."""
    is_outgoing = col("sign") == DEBIT
    value = col("value")
    sides = explode_sides(filter_payments(transactions))
    return sides.groupBy("address").agg(
        count_if(is_outgoing).alias("sent"),
        count_if(~is_outgoing).alias("received"),
        amounts.to_coins(amounts.sum_decimal(when(is_outgoing, value))).alias(
            "coins_sent"
        ),
        amounts.to_coins(amounts.sum_decimal(when(~is_outgoing, value))).alias(
            "coins_received"
        ),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add the feature vector, using ln(1 + x) because the values span many orders of magnitude."""
    return profiles.withColumn(
        "features", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )


def train_segments(profiles: DataFrame, segments: int) -> PipelineModel:
    """Fit k-means on the output of ``build_payment_profiles``."""
    k_means = KMeans(k=segments, predictionCol="segment", maxIter=40, tol=0.02, seed=1)
    return Pipeline(stages=[k_means]).fit(_with_features(profiles))


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add the ID of the nearest cluster as ``segment``."""
    return model.transform(_with_features(profiles)).drop("features")


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Compute each segment's ``size`` and the means of its log-scaled features."""
    means = (avg(log1p(name)).alias(f"mean_log_{name}") for name in FEATURE_COLUMNS)
    return assignments.groupBy("segment").agg(count("*").alias("size"), *means)


def address_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 8,
    reuse_model: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster addresses by payment behaviour and report each segment's size and feature means."""
    profiles = build_payment_profiles(Ledger(spark, data_dir).transactions)
    versions = get_model_versions(spark, output_dir, MODEL)
    if reuse_model:
        return assign_segments(load_pipeline(versions), profiles)

    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    model = train_segments(profiles, segments)
    assignments = assign_segments(model, profiles)
    publish_pipeline(versions, model, summarize_segments(assignments))
    return assignments
