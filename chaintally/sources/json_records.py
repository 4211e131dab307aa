"""Strict parsing of JSON string columns.

``from_json`` stops after the first value and ignores trailing content. To accept only complete
documents, each input is wrapped in an array and followed by a sentinel derived from its hash. The
sentinel is parsed as the second element only if the input is exactly one well-formed value.

The parser also converts unquoted floating-point numbers to doubles, which changes their formatting.
To preserve them, such numbers are quoted and wrapped in markers before parsing, and the markers are
stripped afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from chaintally.sources.files import text_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_EXPONENT = r"[eE][+-]?\d++"
_LOSSY_NUMBER = (
    rf"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT})?|{_EXPONENT})|-0)(?=\s*+[,}}\]])"
)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Each match resumes after the previous one and skips whole strings, so their contents never match.
_NEXT_LOSSY_NUMBER = rf'\G((?:[^":,\[]++|{_STRING}|[:,\[](?!\s*+{_LOSSY_NUMBER}))*+[:,\[]\s*+)({_LOSSY_NUMBER})'


def _concat_with_marker(*parts: str) -> Column:
    """Concatenate the parts using the row's marker as the separator."""
    return call_function("concat_ws", col("_mark"), *map(lit, parts))


def _extract_field(decoded: Column, name: str) -> Column:
    """Extract a field, restoring the original formatting of its numbers, including nested ones."""
    restored = decoded[name]
    for marker_parts in (('"<', "<"), (">", '>"'), ("<", "<"), (">", ">")):
        restored = replace(restored, _concat_with_marker(*marker_parts))
    return when(col("_is_fragile"), restored).otherwise(decoded[name]).alias(name)


def _with_decoded(
    df: DataFrame, json_col: str, fields: Sequence[str], *, array: bool
) -> DataFrame:
    """Add ``_decoded``: the parsed object or object array, or null unless it is the whole input."""
    object_type = text_schema([*fields, "_end"])
    value_type = ArrayType(object_type) if array else object_type
    suffix = (
        _concat_with_marker(',[{"_end":"', '"}]]')
        if array
        else _concat_with_marker(',{"_end":"', '"}]')
    )
    has_lossy_number = col(json_col).rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER}")
    marked_df = df.withColumns(
        {"_mark": xxhash64(json_col).cast("string"), "_is_fragile": has_lossy_number}
    )
    quoted = regexp_replace(
        json_col, lit(_NEXT_LOSSY_NUMBER), _concat_with_marker('$1"<', "<$2>", '>"')
    )
    wrapped = concat(
        lit("["), when(col("_is_fragile"), quoted).otherwise(col(json_col)), suffix
    )
    parsed_df = marked_df.withColumn(
        "_parsed", from_json(wrapped, ArrayType(value_type), _STRICT_JSON_OPTIONS)
    )

    sentinel = get(get("_parsed", 1), 0) if array else get("_parsed", 1)
    decoded = when(sentinel["_end"] == col("_mark"), get("_parsed", 0))
    # The generator blocks predicate pushdown, which would repeat the parsing in downstream filters.
    return parsed_df.withColumn("_decoded", explode(F.array(decoded)))


def decode_objects(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Parse JSON objects into a ``readable`` flag and one string column per field.

    ``readable`` is true if the input is exactly one complete JSON object; otherwise all fields are
    null. Missing and null fields are null. Non-string values are returned as JSON text.
    """
    decoded = col("_decoded")
    return _with_decoded(df, json_col, fields, array=False).select(
        *df.columns,
        decoded.isNotNull().alias("readable"),
        *(_extract_field(decoded, name) for name in fields),
    )


def decode_arrays(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Add ``entries``: the parsed objects, or null unless the input is a complete object array."""
    objects = transform(
        "_decoded", lambda entry: struct(*(_extract_field(entry, n) for n in fields))
    )
    entries = when(~exists("_decoded", isnull), objects).alias("entries")
    return _with_decoded(df, json_col, fields, array=True).select(*df.columns, entries)
