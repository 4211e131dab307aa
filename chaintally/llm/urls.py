"""Match URLs against allowlists and blocklists of any size.

Each URL is expanded into *lookup expressions*: every host suffix combined with the path prefixes
whose lengths occur in the rules for that suffix, so rules for other hosts add no work. Expressions
are equi-joined to the rules on a four-byte SHA-256 prefix. The few candidate matches are verified
against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from chaintally.llm.rows import (
    ascii_lower,
    pack_with_unique_key,
    create_literal_table,
    evaluate_once,
    unpack_rows,
)
from chaintally.operators.membership import prefilter_by_keys
from chaintally.operators.skew import SkewedRows
from chaintally.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for ``apply_url_rules`` from (verdict, host, path) tuples."""
    return create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("row.url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.withColumns(
        {"host": coalesce(ascii_lower(host), lit("")), "path": coalesce(path, lit(""))}
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host can't contain "?", so it is an unambiguous delimiter between host and path.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compute each rule's digest, lookup fields and a ``decision`` that sorts by rising precedence."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict_error = raise_error(lit(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'"))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    return rules.where(col("host") != "").select(
        _digest(host, path).alias("rule_digest"),
        xxhash64(host).alias("host_hash"),
        _count_host_labels(host).alias("labels"),
        length(path).alias("path_length"),
        struct(
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
            (verdict == BLOCK).alias("blocks"),
            concat(host, path).alias("rule"),
        ).alias("decision"),
    )


def _build_lookup_expressions(
    pages: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``digest`` of every page expression whose host and path length match a rule's."""
    # Keep one entry per distinct path length for each host, regardless of how many rules it has.
    hosts = rules.groupBy("host_hash", "labels").agg(
        collect_set("path_length").alias("lengths")
    )
    hosts, (max_labels, max_path_length) = scratch.save_measuring(
        hosts, struct(F.max("labels"), F.max(array_max("lengths")))
    )
    url = struct("host", left("path", lit(max_path_length or 0)).alias("path"))
    depths = sequence(
        lit(1), least(_count_host_labels(col("url.host")), lit(max_labels or 1))
    )
    suffixes = (
        _with_host_and_path(pages)
        .select("key", evaluate_once(url).alias("url"))
        .withColumn("depth", explode(depths))
        .selectExpr(
            "key", "substring_index(url.host, '.', -depth) AS suffix", "url.path"
        )
        .withColumn("host_hash", xxhash64("suffix"))
    )
    candidates = prefilter_by_keys(suffixes, hosts, "host_hash")
    digest = _digest(col("suffix"), left("path", "length"))
    return (
        SkewedRows(candidates, ["host_hash"], spread=["key"])
        .join(hosts)
        .withColumn("length", explode("lengths"))
        .where(col("length") <= length("path"))
        .select("key", evaluate_once(digest).alias("digest"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``pages`` requires ``page_id`` and ``url``; ``rules`` has ``verdict``, ``host`` and ``path``. A
    rule matches its host and all subdomains, ignoring ASCII case, if its path is a prefix of the
    URL's. An empty or null rule path therefore matches all URLs on the host, and ``/`` matches those
    that have a path. A rule without a host matches nothing. The longest rule takes precedence; ties
    go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows with null or duplicate ids
    are evaluated independently, empty input gives empty output, and existing columns with the four
    output names are overwritten.
    """
    pages = pack_with_unique_key(pages, "page_id")
    with Scratch(pages.sparkSession) as scratch:
        compiled_rules = scratch.save(_compile_rules(rules))
        rules_by_prefix = compiled_rules.withColumn(
            "prefix", substring("rule_digest", 1, prefix_bytes)
        )
        expressions = _build_lookup_expressions(pages, compiled_rules, scratch)
        expressions = expressions.withColumn(
            "prefix", substring("digest", 1, prefix_bytes)
        )
        candidates = SkewedRows(expressions, ["prefix"], spread=["key"]).join(
            rules_by_prefix
        )
        matches = candidates.where(col("digest") == col("rule_digest"))
        decisions = scratch.keep(
            matches.groupBy("key").agg(F.max("decision").alias("decision"))
        )

    verdict = when(col("decision.blocks"), BLOCK).when(~col("decision.blocks"), ALLOW)
    classified = _with_host_and_path(pages.join(decisions, "key", "left")).withColumns(
        {"rule": col("decision.rule"), "verdict": verdict.otherwise(default)}
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict")
