"""Predict which senders will be active again within a week."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    var_pop,
    when,
)

from chaintally.defaults import FULL_RUN_DATE
from chaintally.functions.times import WEEK, Period, as_date, utc_date
from chaintally.learning.store import (
    fit_to_convergence,
    load_pipeline,
    get_model_versions,
    publish_pipeline,
)
from chaintally.operators.legs import DEBIT, explode_non_null_sides
from chaintally.operators.sizing import choose_partition_count, source_bytes
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize

MODEL = "address_return"

# Target input size per history aggregation task, counting each byte once per cut-off.
_TASK_BYTES = 64 << 20


def _build_history_aggregates() -> dict[str, Column]:
    """Build aggregates over an address's daily activity, using only days before the cut-off."""
    age = col("age")
    sent = col("sent")
    received = col("received")
    is_sending_day = (age > 0) & (sent > 0)
    aggregates = {
        "days_since_last": F.min(when(is_sending_day, age)),
        "days_since_first": F.max(when(is_sending_day, age)),
        "active_days": count_if(is_sending_day),
        "sent": F.sum(when(age > 0, sent)),
        "received": F.sum(when(age > 0, received)),
    }
    for days in (7, 21):
        is_recent = age.between(1, days)
        aggregates[f"active_days_{days}"] = count_if(is_recent & (sent > 0))
        aggregates[f"received_{days}"] = F.sum(when(is_recent, received).otherwise(0))
    return aggregates


def build_sender_features(
    transactions: DataFrame, cut_offs: Sequence[date]
) -> DataFrame:
    """Build history features and a one-week ``returned`` label per ``cut_off`` and prior sender.

    Daily rows are repartitioned by address before being exploded by cut-off. The exploded rows are
    therefore aggregated without another shuffle, and the partition count scales with the size of
    the aggregation state.
    """
    is_outgoing = col("sign") == DEBIT
    min_partitions = source_bytes(transactions) * len(cut_offs) // _TASK_BYTES
    daily_activity = (
        explode_non_null_sides(Period.before(max(cut_offs) + WEEK).of(transactions))
        .groupBy("address", utc_date().alias("day"))
        .agg(
            count_if(is_outgoing).alias("sent"),
            count_if(~is_outgoing).alias("received"),
        )
        .repartition(
            max(min_partitions, choose_partition_count(transactions)), "address"
        )
        .withColumn("cut_off", explode(lit(list(cut_offs))))
        .withColumn("age", datediff("cut_off", "day"))
    )
    returned = bool_or(col("age").between(1 - WEEK.days, 0) & (col("sent") > 0))
    history_cols = (
        log1p(agg).alias(name) for name, agg in _build_history_aggregates().items()
    )
    features = daily_activity.groupBy("address", "cut_off").agg(
        returned.alias("returned"), *history_cols
    )
    return features.where("active_days > 0")


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "features", array_to_vector(array(*_build_history_aggregates()))
    )


def train_return_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of ``build_sender_features``."""
    # Add-one smoothing: with one all-zero example per class, a log without history predicts 0.5.
    prior = features.sparkSession.range(0, 2, 1, 1).selectExpr("id = 1 AS returned")
    examples = features.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    labelled = _with_feature_vector(examples).withColumn(
        "label", col("returned").cast("double")
    )
    regression = LogisticRegression(probabilityCol="chances", regParam=0.002)
    return fit_to_convergence([regression], labelled)


def predict_returns(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each sender's ``probability`` of returning, alongside the actual outcome."""
    probability = vector_to_array(col("chances"))[1].alias("probability")
    return model.transform(_with_feature_vector(features)).select(
        "address", "returned", probability
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and the mean squared error of the model and the best constant predictor."""
    labelled = predictions.withColumn("label", col("returned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        lit(auc).alias("area_under_roc"),
        avg(F.pow(col("probability") - col("label"), 2)).alias("squared_error"),
        var_pop("label").alias("squared_error_of_constant"),
    )


def address_return_prediction(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    reuse_model: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which senders will send again in the week starting on the run date.

    The model is trained on every earlier week of the log, using weekly cut-offs counted back from
    the run date.
    """
    as_of = as_date(run_date)
    transactions = Ledger(spark, data_dir).transactions
    versions = get_model_versions(spark, output_dir, MODEL)
    if reuse_model:
        return predict_returns(
            load_pipeline(versions), build_sender_features(transactions, [as_of])
        )

    first_day = transactions.agg(least(F.min(utc_date()), lit(as_of))).collect()[0][0]
    cut_offs = [
        as_of - weeks * WEEK for weeks in range((as_of - first_day) // WEEK + 1)
    ]
    features = materialize(build_sender_features(transactions, cut_offs))
    model = train_return_model(features.where(col("cut_off") < as_of))
    predictions = predict_returns(model, features.where(col("cut_off") == as_of))
    publish_pipeline(versions, model, evaluate_predictions(predictions))
    return predictions
