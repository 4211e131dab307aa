"""Test URL rule matching against hand-computed results and a brute-force reference."""

import pytest

from chaintally.llm.rows import pack_with_unique_key
from chaintally.llm.settings import URL_RULES
from chaintally.llm.urls import (
    ALLOW,
    BLOCK,
    _compile_rules,
    _build_lookup_expressions,
    apply_url_rules,
    create_rule_table,
)
from chaintally.sources.scratch import Scratch
from tests.ledgers import make_dataframe


def _get_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = make_dataframe(spark, "page_id long, url string", list(enumerate(urls)))
    return [
        row[2:]
        for row in sorted(
            apply_url_rules(
                pages_df, create_rule_table(spark, rules), **options
            ).collect()
        )
    ]


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?y=/z#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://É.net?next=http://org/fr/": ("É.net", "", None, ALLOW),
        "x://net/": ("net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert _get_url_verdicts(spark, list(cases), URL_RULES) == list(cases.values())


def test_hash_prefix_collisions_are_resolved_by_full_digest(large_spark):
    bit_strings = [f"{number:b}" for number in range(1, 32)]
    hosts = [".".join(bits) for bits in bit_strings[:15]]
    paths = ["", *("/" + bits.replace("0", "/") for bits in bit_strings)]
    host_path_pairs = [(host, path) for host in hosts for path in paths]
    rules = [(BLOCK, *pair) for pair in host_path_pairs[5::7]] + [
        (ALLOW, *pair) for pair in host_path_pairs[5::11]
    ]

    def match_by_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=(BLOCK, None))
        return host, path, rule, verdict

    urls = [f"http://{host}{path}" for host, path in host_path_pairs]
    actual = _get_url_verdicts(large_spark, urls, rules, default=BLOCK, prefix_bytes=1)
    assert actual == [match_by_brute_force(*pair) for pair in host_path_pairs]


def test_rules_for_other_hosts_add_no_lookup_expressions(large_spark):
    host_rules = [(BLOCK, "org", ""), (ALLOW, "a.org", "/x"), (BLOCK, "a.org", "/y")]
    unrelated_rules = [
        (BLOCK, "b." * (1 + length % 3) + "org", "/" * length) for length in range(100)
    ]
    pages_df = make_dataframe(
        large_spark, "page_id long, url string", [(1, "x://w.w.a.org/" + "x" * 100)]
    )
    with Scratch(large_spark) as scratch:
        rules = _compile_rules(
            create_rule_table(large_spark, host_rules + unrelated_rules)
        )
        assert (
            _build_lookup_expressions(
                pack_with_unique_key(pages_df, "page_id"), rules, scratch
            ).count()
            == 2
        )


def test_host_skew_does_not_affect_verdicts(large_spark):
    urls = [
        f"x://{'hot' if page_id % 2 else page_id}.org/{page_id % 3}"
        for page_id in range(6000)
    ]
    actual = _get_url_verdicts(
        large_spark, urls, [(BLOCK, "hot.org", "/"), (ALLOW, "hot.org", "/0")]
    )
    blocked_ids = [page_id for page_id, row in enumerate(actual) if row[-1] == BLOCK]
    assert len(actual) == 6000 and blocked_ids == [
        n for n in range(6000) if n % 2 and n % 3
    ]


def test_rule_edge_cases(spark):
    rules = [
        (BLOCK, "A.org", None),
        (BLOCK, "a.org", None),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
    ]
    actual = _get_url_verdicts(spark, ["x://a.org", "x://b/", None], rules)
    assert [row[2:] for row in actual] == [
        ("a.org", BLOCK),
        (None, ALLOW),
        (None, ALLOW),
    ]
    assert _get_url_verdicts(spark, ["x://a/"], []) == [("a", "/", None, ALLOW)]
    with pytest.raises(Exception, match="verdict must be"):
        _get_url_verdicts(spark, ["x://a/"], [("deny", "a", "/")])


def test_page_edge_cases(spark):
    url = "http://a.net/" + "x" * 100_000
    schema = "page_id long, url string, verdict int, key int"
    pages_df = make_dataframe(
        spark, schema, [(1, url, 5, 6), (1, url, 5, 6), (None, None, None, None)]
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert result_df.columns == [
        "page_id",
        "url",
        "key",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert (
        sorted((row.verdict, row.key) for row in result_df.collect())[1:]
        == [(BLOCK, 6)] * 2
    )
    assert apply_url_rules(
        make_dataframe(spark, schema, []), create_rule_table(spark, URL_RULES)
    ).isEmpty()
