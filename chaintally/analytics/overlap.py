"""Set similarity between tokens by their recipients, and between addresses by tokens received."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.similarity import find_similar_sets
from chaintally.sources.ledger import Ledger


def _load_token_receipts(
    spark: SparkSession, data_dir: str, owner: str, element: str
) -> DataFrame:
    receipts = Ledger(spark, data_dir).transfers.where("to_address IS NOT NULL")
    return receipts.selectExpr(f"{owner} AS owner", f"{element} AS element")


def token_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = Fraction(1, 5),
    min_shared: int = 5,
) -> DataFrame:
    """Find all token pairs whose recipient sets meet the similarity threshold."""
    audiences = _load_token_receipts(spark, data_dir, "token_address", "to_address")
    pairs = find_similar_sets(audiences, threshold, min_shared=min_shared)
    return pairs.withColumnsRenamed({"owner_a": "token_a", "owner_b": "token_b"})


def approx_similar_portfolios(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = Fraction(4, 5),
    min_tokens: int = 5,
) -> DataFrame:
    """Find address pairs that received nearly the same tokens, which may indicate a common owner.

    The high threshold makes an exact search cheap, so there are no false negatives.
    """
    portfolios = _load_token_receipts(spark, data_dir, "to_address", "token_address")
    pairs = find_similar_sets(portfolios, threshold, min_size=min_tokens)
    return pairs.selectExpr(
        "owner_a AS address_a", "owner_b AS address_b", "similarity"
    )
