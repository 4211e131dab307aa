"""Classify the token standard of unlabelled contracts."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    length,
    lit,
    substring,
    trim,
    when,
)

from chaintally.functions.addresses import is_zero_address
from chaintally.learning.store import (
    fit_to_convergence,
    load_pipeline,
    get_model_versions,
    publish_pipeline,
)
from chaintally.operators.registry import FUNGIBLE_FLAG, NFT_FLAG
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize

MODEL = "token_standards"
LABELS = ["other", "fungible", "nft"]

# Feature hashing dimension. Hashing bounds the model size without dropping any features.
_NUM_FEATURES = 1 << 15


def _label() -> Column:
    """Aggregate an address's registry entries into a label, or null if all its flags are null."""
    return (
        when(bool_or(NFT_FLAG), "nft")
        .when(bool_or(FUNGIBLE_FLAG), "fungible")
        .when(count(coalesce(NFT_FLAG, FUNGIBLE_FLAG)) > 0, "other")
    )


def _aggregate_usage_features() -> Column:
    """Aggregate a token's transfers into feature terms for the patterns some or most of them match.

    Usage separates the classes where the code doesn't, as with proxies: amounts are long and end
    in zeros, whereas IDs are short and come in lists.
    """
    value = trim("value")
    patterns = {
        "lists": value.contains(" "),
        "round": value.endswith("000"),
        "long": length(value) > 10,
        "short": length(value) < 6,
        "mints": is_zero_address("from_address"),
    }
    any_terms = (
        when(bool_or(condition), f"some {name}") for name, condition in patterns.items()
    )
    majority_terms = (
        when(2 * count_if(condition) > count("*"), f"mostly {name}")
        for name, condition in patterns.items()
    )
    return array(lit("transferred"), *any_terms, *majority_terms)


def build_contract_features(contracts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each address's registry ``label``, if any, and code and usage features (``traits``).

    Code features are the function selectors from all of the address's registry entries.
    """
    code_features = (
        contracts.withColumn("selector", explode_outer("function_sighashes"))
        .groupBy("address")
        .agg(_label().alias("label"), collect_set("selector").alias("selectors"))
    )
    usage_features = transfers.groupBy(col("token_address").alias("address")).agg(
        _aggregate_usage_features().alias("usage")
    )
    terms = array_compact(concat("selectors", coalesce("usage", array())))
    return code_features.join(usage_features, "address", "left").select(
        "address", "label", terms.alias("traits")
    )


def train_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression on labelled rows from ``build_contract_features``."""
    # Add-one smoothing: a class not yet in the registry gets a small, non-zero probability.
    prior = labelled.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(LABELS)).alias("label"), lit(["prior"]).alias("traits")
    )
    examples = labelled.select(*prior.columns).unionByName(prior)
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            labelCol="target",
            family="multinomial",
            regParam=0.001,
            standardization=False,
        ),
    ]
    label_index = array_position(lit(LABELS), col("label")) - 1
    return fit_to_convergence(stages, examples.withColumn("target", label_index))


def classify(model: PipelineModel, contracts: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and drop the ``traits`` column."""
    predicted = get(lit(LABELS), col("prediction").cast("int")).alias("predicted")
    return (
        model.transform(contracts).select(*contracts.columns, predicted).drop("traits")
    )


def token_standard_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    reuse_model: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on flagged contracts and classify each contract as 'fungible', 'nft' or 'other'.

    Addresses that end in 0 to 3 are held out of training, and the holdout error is reported.
    """
    ledger = Ledger(spark, data_dir)
    is_holdout = substring("address", -1, 1).isin("0", "1", "2", "3")
    contracts = build_contract_features(ledger.contracts, ledger.transfers).withColumn(
        "held_out", is_holdout
    )
    versions = get_model_versions(spark, output_dir, MODEL)
    if reuse_model:
        return classify(load_pipeline(versions), contracts)

    contracts = materialize(contracts)
    model = train_classifier(contracts.where("label IS NOT NULL AND NOT held_out"))
    predictions = classify(model, contracts)
    holdout = predictions.where("label IS NOT NULL AND held_out")
    report = holdout.selectExpr(
        "count(*) AS held_out", "avg(int(label != predicted)) AS error"
    )
    publish_pipeline(versions, model, report)
    return predictions
