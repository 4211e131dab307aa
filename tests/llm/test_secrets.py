"""Tests for secret scanning against reference regexes. All credentials are dummy values."""

import hashlib
import re
import string
import zlib

from chaintally.llm.queries import secret_findings
from chaintally.llm.secrets import find_secrets, is_bech32
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    collect_in_id_order,
    write_tables,
)

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_REFERENCE_RULES = (
    ("assign", _ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def _find_secrets_brute_force(text: str) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def _encode_number(number: int, alphabet: str) -> str:
    quotient, digit = divmod(number, len(alphabet))
    return (_encode_number(quotient, alphabet) if quotient else "") + alphabet[digit]


def test_prefilter_has_no_false_negatives(spark):
    parts = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "toKen",
        "ſecret",
        "AKIA",
    ]
    parts += [
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "x",
        "abc",
        "0123456789ab",
        "ABCDEF012345",
    ]
    generator = TextGenerator(1)
    texts = [
        "".join(generator.choices(parts + parts[-2:] * 2, k=40)) for _ in range(1500)
    ]
    texts += [
        "token=token: abcdefgh",
        "secretoken=abcdef",
        "a" * 23,
        "a" * 24,
        "f" * 50_000,
    ]
    expected = list(map(_find_secrets_brute_force, texts))
    assert (
        collect_in_id_order(find_secrets(make_documents(spark, texts)), "secrets")
        == expected
    )
    assert {secret[0] for findings in expected for secret in findings} == {
        "assign",
        "access",
        "hex",
    }


def test_checksummed_formats_require_valid_checksum(spark):
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForThisTestOnlyZZZZZZZZZ"
    token = body + _encode_number(zlib.crc32(body.encode()), base62).zfill(6)
    payload = (
        bytes.fromhex("0488ade4") + bytes(9) + b"made up for this test".ljust(65, b".")
    )
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet_key = _encode_number(int.from_bytes(payload), re.sub("[0IOl]", "", base62))
    valid = [f"ghp_{token}", f"npm_{token}", wallet_key]
    corrupted = [text[:20] + "yz"[text[20] == "y"] + text[21:] for text in valid]
    actual = collect_in_id_order(
        find_secrets(make_documents(spark, valid + corrupted)), "secrets"
    )
    assert actual[:3] == [
        [("github_token", 0, 40)],
        [("npm_token", 0, 40)],
        [("wallet_key", 0, 111)],
    ]
    assert actual[3:] == [[], [], []]


def test_bech32_accepts_spec_vectors_and_rejects_typo():
    example = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    candidates = ["A12UEL5L", example, example.replace("zry", "zyr")]
    assert [is_bech32(re.match(".+", candidate)) for candidate in candidates] == [
        True,
        True,
        False,
    ]


def test_report_lists_spans_as_code_point_offsets(spark, tmp_path):
    docs = make_documents(spark, [f"😀 token='{'a1' * 12}' AKIA{'X' * 16}", None])
    report_df = secret_findings(spark, write_tables(tmp_path, documents=docs))
    spans = "assign:2:33,hex:9:33,access:35:55"
    assert collect_in_id_order(report_df, *report_df.columns[1:]) == [
        (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
