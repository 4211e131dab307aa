"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return up to ``limit`` distinct ``text`` values, each with a ``label`` of 0 or 1.

    Documents are sampled by a hash of their id. A label is ignored if it or its id is null, if its
    document is missing, or if it conflicts with another label for the same id or text. If an id has
    several texts, the minimum is used. Texts are deduplicated so that each has equal weight.
    """
    label = col(label_col).cast("int")
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    sampled_labels = (
        labels.select("doc_id", label.alias("label"))
        .groupBy("doc_id")
        .agg(unanimous_label)
        .where("label IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(unanimous_label)
        .where("label IS NOT NULL")
    )
