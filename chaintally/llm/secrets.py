"""Scan text for credentials.

A single Aho-Corasick pass finds the keywords for all secret kinds. Each kind's regex is then
applied only at positions where one of its keywords starts. For formats that embed a checksum, a
match is reported only if the checksum is valid.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from chaintally.llm.rows import pack_rows, row_text, unpack_rows

# Encoding alphabets, ordered by digit value, and the Bech32 checksum generator constants.
_BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_KEYWORD_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32_suffix(match: re.Match) -> bool:
    """Return whether group 2 is the base62-encoded CRC-32 of group 1."""
    return zlib.crc32(match[1].encode()) == _decode_base_n(match[2], _BASE62_ALPHABET)


def is_base58check(match: re.Match) -> bool:
    """Return whether the match has a valid Base58Check (truncated double SHA-256) checksum."""
    value = _decode_base_n(match[0], _BASE58_ALPHABET)
    data = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(match: re.Match) -> bool:
    """Return whether the match, including its prefix, has a valid Bech32 checksum."""
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(_BECH32_ALPHABET.index, data)):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, constant in enumerate(_BECH32_GENERATOR):
            remainder ^= constant * (overflow >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class SecretKind:
    """A secret format. Every match of ``pattern`` must start with one of the ``keywords``.

    Keyword matching is case-insensitive and treats all hex digits as equivalent, so a keyword can
    also match an arbitrary run of hex digits.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretKind("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretKind("hex", ("0" * 24,), "[0-9a-f]{24,}"),
)
CHECKSUMMED_KINDS = (
    SecretKind(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})",
        has_crc32_suffix,
    ),
    SecretKind(
        "npm_token",
        ("npm_",),
        "npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})",
        has_crc32_suffix,
    ),
    SecretKind(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{_BASE58_ALPHABET}]{{107}}",
        is_base58check,
    ),
    SecretKind(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{_BECH32_ALPHABET.upper()}]{{58}}",
        is_bech32,
    ),
)


def _normalize_for_keywords(text: str) -> str:
    """Normalize text for keyword matching, preserving code point offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_KEYWORD_NORMALIZATION_TABLE)
        .decode("ascii")
    )


class _SecretScanner:
    def __init__(self, kinds: Sequence[SecretKind]) -> None:
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        kinds_by_keyword = defaultdict(set)
        for kind_index, kind in enumerate(kinds):
            for keyword in kind.keywords:
                kinds_by_keyword[_normalize_for_keywords(keyword)].add(kind_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, kind_indices in kinds_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword) - 1, kind_indices))
        self._keywords.make_automaton()

    def _hits(self, text: str) -> dict[int, list[int]]:
        starts_by_kind = defaultdict(list)
        for end_index, (offset, kind_indices) in self._keywords.iter(
            _normalize_for_keywords(text)
        ):
            for kind_index in kind_indices:
                starts_by_kind[kind_index].append(end_index - offset)
        return starts_by_kind

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        findings = []
        for kind_index, starts in self._hits(text).items():
            last_match_end = 0
            for start in sorted(starts):
                if start >= last_match_end and (
                    match := self._patterns[kind_index].match(text, start)
                ):
                    last_match_end = match.end()
                    if self._kinds[kind_index].is_valid(match):
                        findings.append((start, kind_index, last_match_end))
        return [
            (self._kinds[kind_index].name, start, end)
            for start, kind_index, end in sorted(findings)
        ]


def find_secrets(
    documents: DataFrame,
    kinds: Sequence[SecretKind] = GENERIC_KINDS + CHECKSUMMED_KINDS,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in a document's ``text``.

    Positions are zero-based code point offsets with an exclusive end. Secrets are sorted by start,
    with ties broken by the order of ``kinds``. Matches of the same kind are leftmost and
    non-overlapping, including those that fail validation; different kinds may overlap. No shuffle
    is required.

    Null or empty text yields an empty array. Long text is not truncated. Duplicate rows get
    identical results, and empty input produces empty output. An existing ``secrets`` column is
    overwritten.
    """
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(kinds)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    secrets = scan(make_valid_utf8(row_text()))
    return unpack_rows(pack_rows(documents).withColumn("secrets", secrets), "secrets")
