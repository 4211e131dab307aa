"""Exact arithmetic on amounts that overflow ``decimal(38,0)``.

A token amount has up to 78 digits and is stored as a *wide integer*: a struct of three decimal
limbs in base 10^26. Limbs may differ in sign and exceed the base. Twelve digits of headroom let
Spark's built-in ``sum`` add 4 * 10^11 maximum-size amounts per key, limb by limb and with partial
aggregation. Carries are propagated afterwards, once per result row.

The functions take column names because they reference the same column many times. Keep their
expressions small: the JVM does not JIT-compile generated methods larger than 8000 bytes.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,78}\z"
DECIMAL = "decimal(38,0)"
COIN_DIGITS = 18
LIMBS = ("high", "middle", "low")

_LIMB_DIGITS = 26
_BASE = 10**_LIMB_DIGITS
# Half of a limb's headroom, in units of the next higher limb.
_BORROW_OFFSET = 5 * 10**11


def _build_wide_struct(high: str, middle: str, low: str) -> str:
    limbs = zip(LIMBS, (high, middle, low))
    fields = ", ".join(f"'{name}', cast({value} AS {DECIMAL})" for name, value in limbs)
    return f"named_struct({fields})"


def is_amount(text_col: str) -> Column:
    """Check whether a string is an optional sign and 1 to 78 ASCII digits. Returns false for null."""
    return col(text_col).isNotNull() & col(text_col).rlike(AMOUNT_PATTERN)


def from_text(text_col: str) -> Column:
    """Parse a valid integer string into a wide integer, treating null as zero."""
    digits = f"trim(LEADING '+-' FROM {text_col})"
    signed_zero = f"if(startswith({text_col}, '-'), '-0', '0')"
    high = (
        f"concat({signed_zero}, left({digits}, length({digits}) - {2 * _LIMB_DIGITS}))"
    )
    middle = f"concat({signed_zero}, substring({digits}, -{2 * _LIMB_DIGITS}, {_LIMB_DIGITS}))"
    low = f"concat({signed_zero}, right({digits}, {_LIMB_DIGITS}))"
    single_limb = _build_wide_struct("0", "0", f"coalesce({text_col}, '0')")
    return expr(
        f"if(octet_length({text_col}) > {_LIMB_DIGITS}, {_build_wide_struct(high, middle, low)}, {single_limb})"
    )


def from_decimal(decimal_col: str) -> Column:
    """Convert a ``decimal(38,0)`` to a wide integer for use with ``total``.

    The upper limbs are plain integers, which are faster to add and suffice for sums below 10^44.
    """
    fits_one_limb = f"{decimal_col} < {_BASE}BD AND {decimal_col} > -{_BASE}BD"
    middle = f"if({fits_one_limb}, 0, {decimal_col} div {_BASE}BD)"
    low = f"if({fits_one_limb}, {decimal_col}, {decimal_col} % {_BASE}BD)"
    return expr(f"named_struct('high', 0, 'middle', {middle}, 'low', {low})")


def apply_sign(wide_col: str, sign_col: str) -> Column:
    """Negate a wide integer where ``sign_col`` is negative."""
    negated = _build_wide_struct(*(f"0 - {wide_col}.{limb}" for limb in LIMBS))
    return expr(f"if({sign_col} < 0, {negated}, {wide_col})")


def weighted_sum(**weights: int) -> Column:
    """Return a weighted sum of wide integer columns: ``weighted_sum(a=2, b=-1)`` is 2a - b."""
    limbs = (
        " + ".join(
            f"{wide_col}.{limb}" if weight == 1 else f"{wide_col}.{limb} * {weight}"
            for wide_col, weight in weights.items()
        )
        for limb in LIMBS
    )
    return expr(_build_wide_struct(*limbs))


def total(wide_col: str, where: str | None = None) -> Column:
    """Sum a wide integer column, optionally filtered by the SQL predicate ``where``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(
        _build_wide_struct(
            *(f"coalesce(sum({wide_col}.{limb}){filter_clause}, 0)" for limb in LIMBS)
        )
    )


def sum_over_window(wide_col: str, window: WindowSpec) -> Column:
    """Sum a wide integer column over a window frame."""
    return struct(
        *(F.sum(f"{wide_col}.{limb}").over(window).alias(limb) for limb in LIMBS)
    )


def _fits_low_limb(wide_col: str) -> str:
    """Build the fast-path predicate: most values use only the low limb and need no carries."""
    return f"{wide_col}.high = 0 AND {wide_col}.middle = 0"


def _propagate_carries(wide_col: str, addend: int = 0) -> tuple[str, str, str]:
    """Return SQL expressions for the limbs after adding ``addend`` and propagating carries.

    The high limb holds the sign; only the trailing digits of the other two belong to the result.
    Each lower limb first borrows enough from the next to be positive, so ``div`` floors its carry.
    """
    low = f"({wide_col}.low + {_BORROW_OFFSET * _BASE + addend}BD)"
    middle = f"({wide_col}.middle + {_BORROW_OFFSET * _BASE - _BORROW_OFFSET}BD + {low} div {_BASE}BD)"
    high = f"({wide_col}.high + ({middle} div {_BASE}BD - {_BORROW_OFFSET}))"
    return high, middle, low


def _is_below(wide_col: str, bound: int) -> Column:
    high, _, _ = _propagate_carries(wide_col, -bound)
    # A limb that is too large overflows on its own; one that is too negative needs an explicit check.
    in_range = (
        f"least({wide_col}.low, {wide_col}.middle) > -{(_BORROW_OFFSET - 2) * _BASE}BD"
    )
    below_bound = f"if(NOT {in_range}, raise_error('too many amounts for one exact sum'), {high} < 0)"
    return expr(
        f"if({_fits_low_limb(wide_col)}, {wide_col}.low < {bound}, {below_bound})"
    )


def is_positive(wide_col: str) -> Column:
    """Check whether a wide integer is greater than zero."""
    return ~_is_below(wide_col, 1)


def is_negative(wide_col: str) -> Column:
    """Check whether a wide integer is less than zero."""
    return _is_below(wide_col, 0)


def to_unsigned_text(wide_col: str) -> Column:
    """Format a non-negative wide integer as a string without leading zeros."""
    high, middle, low = (f"string({limb})" for limb in _propagate_carries(wide_col))
    digits = (
        f"concat({high}, right({middle}, {_LIMB_DIGITS}), right({low}, {_LIMB_DIGITS}))"
    )
    trimmed = f"regexp_replace({digits}, '^0+(?=.)', '')"
    return expr(f"if({_fits_low_limb(wide_col)}, string({wide_col}.low), {trimmed})")


def as_text(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given wide integer columns to strings without a plus sign or leading zeros."""
    for wide_col in columns:
        sign_prefix = when(col("_sign") < 0, "-").otherwise("")
        df = (
            df.withColumn("_sign", when(is_negative(wide_col), -1).otherwise(1))
            .withColumn(wide_col, apply_sign(wide_col, "_sign"))
            .withColumn(wide_col, concat(sign_prefix, to_unsigned_text(wide_col)))
        )
    return df.drop("_sign")


def _significant_digits(text_col: str) -> str:
    return f"trim(LEADING '+-0' FROM {text_col})"


def to_signed_text(text_col: str, sign_col: str) -> Column:
    """Strip an integer string's plus sign and leading zeros; negate it where ``sign_col`` < 0."""
    digits = _significant_digits(text_col)
    sign_prefix = f"if(startswith({text_col}, '-') != ({sign_col} < 0), '-', '')"
    return expr(f"if({digits} = '', '0', concat({sign_prefix}, {digits}))")


def parse_fraction_digits(decimals_col: str) -> Column:
    """Parse a token's declared decimals, defaulting to 0 unless it is one to three ASCII digits."""
    decimals = col(decimals_col)
    return when(decimals.rlike(r"\A[0-9]{1,3}\z"), decimals.cast("int")).otherwise(0)


def to_scaled_text(text_col: str, scale_col: str) -> Column:
    """Divide an integer string by 10^``scale_col``, keeping exactly that many decimal places.

    Inserting the decimal point into the string is lossless: ``'-50'`` at scale 3 is ``'-0.050'``.
    """
    digits = _significant_digits(text_col)
    sign_prefix = f"if(startswith({text_col}, '-') AND {digits} != '', '-', '')"
    integer_part = f"if(length({digits}) > {scale_col}, left({digits}, length({digits}) - {scale_col}), '0')"
    fraction_part = f"if({scale_col} > 0, concat('.', lpad(right({digits}, {scale_col}), {scale_col}, '0')), '')"
    return expr(f"concat({sign_prefix}, {integer_part}, {fraction_part})")


def to_signed_decimal(decimal_col: str, sign_col: str) -> Column:
    """Negate a decimal where ``sign_col`` is negative. Unary minus would keep only 34 digits."""
    return expr(
        f"cast(if({sign_col} < 0, 0 - {decimal_col}, {decimal_col}) AS {DECIMAL})"
    )


def sum_decimal(decimal_col: str | Column) -> Column:
    """Sum a column as ``decimal(38,0)``, returning zero for empty or all-null input."""
    return coalesce(F.sum(decimal_col), lit(0)).cast(DECIMAL)


def divide_decimal(decimal_col: str, divisor: int) -> Column:
    """Divide a ``decimal(38,0)`` by a small positive integer, truncating toward zero.

    Uses two-step long division because ``div`` yields only 18 digits and ``/`` only 32.
    """
    scale_factor = 10**20
    scaled_divisor = f"{divisor * scale_factor}BD"
    remainder = f"({decimal_col} % {scaled_divisor} - {decimal_col} % {divisor})"
    return expr(
        f"cast(({decimal_col} div {scaled_divisor}) * {scale_factor}BD + cast({remainder} / {divisor} AS {DECIMAL})"
        f" AS {DECIMAL})"
    )


def to_coins(base_units: str | Column) -> Column:
    """Convert native base units to coins as a double."""
    units = col(base_units) if isinstance(base_units, str) else base_units
    return units.cast("double") / 10.0**COIN_DIGITS
