"""Column expressions for ledger addresses."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, translate

# The sender of every mint and the recipient of every burn.
ZERO_ADDRESS = "0x" + "0" * 40

_TRIM_CHARS = " \t\r\n"


def is_zero_address(address_col: str) -> Column:
    """Check whether the address is the zero address. Returns false for null."""
    return col(address_col).eqNullSafe(ZERO_ADDRESS)


def normalize_address(address_col: str | Column) -> Column:
    """Normalize a user-entered address by trimming whitespace and lowercasing ASCII letters."""
    trimmed = btrim(address_col, lit(_TRIM_CHARS))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
