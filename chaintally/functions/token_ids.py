"""Helpers for NFT id lists, stored as space-separated strings in the logs and snapshots."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    collect_list,
    lit,
    sort_array,
    split,
    trim,
)


def split_ids(ids_col: str | Column) -> Column:
    """Split into distinct ids, preserving null. Ids are strings, so '7' and '07' differ."""
    return array_distinct(array_remove(split(ids_col, " "), ""))


def has_ids(ids_col: str | Column) -> Column:
    """Check whether the string contains a non-space character. Returns false for null."""
    return coalesce(trim(ids_col) != "", lit(False))


def join_ids(token_id_col: str | Column) -> Column:
    """Aggregate non-null ids into a space-separated string, sorted by code point."""
    return array_join(sort_array(collect_list(token_id_col)), " ")
