"""Helpers for passing input columns through an operator without column name collisions."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    translate,
)
from pyspark.sql.types import ArrayType, StructType

from chaintally.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so their names can't collide with added columns."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def pack_with_unique_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Pack the rows and add a unique ``key`` that is stable across reads.

    Uses ``id_column`` if it has no nulls or duplicates. Otherwise generates a surrogate key and
    materializes the result.
    """
    n_rows, n_distinct_ids = df.agg(count("*"), count_distinct(id_column)).collect()[0]
    if n_rows == n_distinct_ids:
        return pack_rows(df).withColumn("key", col("row")[id_column].cast("long"))
    return materialize(pack_rows(df).withColumn("key", monotonically_increasing_id()))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small config table. Unlike ``createDataFrame``, reads start no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def row_text() -> Column:
    """Return the text of a packed row, with null replaced by an empty string."""
    return coalesce(col("row.text"), lit(""))


def evaluate_once(value: Column) -> Column:
    """Wrap a column so it is evaluated once per row. Use only at the top level of a ``select``.

    The optimizer inlines a plain column's expression into downstream filters and lambdas, where it
    is re-evaluated (once per element in a lambda). A generator acts as an optimization barrier.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so ``body`` can reuse it without re-evaluating or duplicating the expression."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into words, by default runs of characters other than ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)
