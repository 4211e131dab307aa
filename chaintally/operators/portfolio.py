"""The portfolio view: all three asset classes in one table, with metadata and in display units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from chaintally.functions import amounts
from chaintally.operators.skew import SkewedRows
from chaintally.sources.json_records import decode_arrays
from chaintally.sources.schemas import PORTFOLIO_ENTRY_FIELDS

COIN_CODE = "COIN"
COIN_NAME = "Native coin"


def build_portfolio_entries(
    native: DataFrame,
    fungible: DataFrame,
    nft: DataFrame,
    metadata: DataFrame,
    *,
    tokens_like: DataFrame | None = None,
) -> DataFrame:
    """Union the three snapshot tables and add each asset's ``code``, ``name`` and ``decimals``.

    ``balance_or_id`` is the balance or the list of ids held, unchanged. If the snapshots aren't
    materialized, pass a cheaper table as ``tokens_like`` to use for hot key detection.
    """

    def to_entries(
        snapshot: DataFrame, asset_class: str, holding_col: str
    ) -> DataFrame:
        return snapshot.select(
            "address",
            lit(asset_class).alias("asset_class"),
            "token_address",
            col(holding_col).alias("balance_or_id"),
        )

    token_entries = to_entries(fungible, "fungible", "balance").unionByName(
        to_entries(nft, "nft", "deposit")
    )
    enriched = SkewedRows(token_entries, ["token_address"], like=tokens_like).join(
        metadata, "left"
    )
    native_entries = to_entries(
        native.withColumn("token_address", lit("")), "native", "balance"
    )
    native_entries = native_entries.withColumns(
        {"code": lit(COIN_CODE), "name": lit(COIN_NAME)}
    )
    return enriched.unionByName(native_entries, allowMissingColumns=True)


def _to_display_units(
    entries: DataFrame, decimals_col: str, is_valid: Column
) -> DataFrame:
    asset_class = col("asset_class")
    scale = when(asset_class == "native", amounts.COIN_DIGITS).when(
        asset_class == "fungible", amounts.parse_fraction_digits(decimals_col)
    )
    display_value = when(isnull("places"), col("balance_or_id")).when(
        is_valid, amounts.to_scaled_text("balance_or_id", "places")
    )
    return entries.withColumn("places", scale).withColumn(
        "balance_or_id", display_value
    )


def format_portfolio(entries: DataFrame) -> DataFrame:
    """Format ``build_portfolio_entries`` output for the address page; assumes valid snapshots."""
    return _to_display_units(entries, "decimals", lit(True)).select(
        "address", "asset_class", "token_address", "code", "name", "balance_or_id"
    )


def encode_documents(entries: DataFrame) -> DataFrame:
    """Serialize entries to one JSON array per address and asset class, sorted by token and holding.

    Entries are split into sections by token address prefix, so large documents sort in parallel.
    """
    decimal = when(col("asset_class") == "fungible", col("decimals")).alias("decimal")
    entry_struct = struct("code", "name", "balance_or_id", decimal)
    entry_json = to_json(entry_struct, {"ignoreNullFields": "true"})

    def concat_sorted(text: Column, *order: str) -> Column:
        ordered = sort_array(collect_list(struct(*order, text.alias("text"))))
        return array_join(ordered["text"], ",")

    sections = (
        entries.where("balance_or_id IS NOT NULL")
        .groupBy(
            "address", "asset_class", substring("token_address", 1, 4).alias("section")
        )
        .agg(
            count("*").alias("entries"),
            concat_sorted(entry_json, "token_address", "balance_or_id").alias(
                "objects"
            ),
        )
    )
    return sections.groupBy("address", "asset_class").agg(
        F.sum("entries").alias("entries"),
        concat(lit("["), concat_sorted(col("objects"), "section"), lit("]")).alias(
            "payload"
        ),
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose payload isn't a complete JSON array of objects."""
    decoded = decode_arrays(documents, "payload", PORTFOLIO_ENTRY_FIELDS)
    return decoded.where("entries IS NULL").drop("entries")


def decode_documents(documents: DataFrame) -> DataFrame:
    """Explode parseable documents into entries in display units; invalid amounts become null."""
    decoded = decode_arrays(documents, "payload", PORTFOLIO_ENTRY_FIELDS)
    entries = decoded.select("*", posexplode("entries").alias("index", "entry")).select(
        "document_id",
        (col("index") + 1).alias("position"),
        "address",
        "asset_class",
        "entry.*",
    )
    formatted = _to_display_units(
        entries, "decimal", amounts.is_amount("balance_or_id")
    )
    return formatted.drop("decimal", "places")
