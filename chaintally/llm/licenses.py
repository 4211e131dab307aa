"""Detect license notices in documents using only built-in Spark expressions.

Documents are scanned with sliding windows of word shingles. Templates are split into chunks small
enough that any occurrence fits in one window, and MinHash LSH matches windows to candidate chunks.
Each candidate is then verified exactly: first the chunk's shingles against the window, then the
whole template's against the aligned region of text. Only regions around candidates are shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chaintally.llm.license_notices import NOTICES
from chaintally.llm.rows import (
    pack_with_unique_key,
    create_literal_table,
    evaluate_once,
    row_text,
    unpack_rows,
    extract_words,
)
from chaintally.sources.scratch import Scratch

_SHINGLE_WORDS = 2
# Window size, stride and chunk size are measured in shingles.
_WINDOW, _STRIDE = 8, 4
_CHUNK_SIZE = _WINDOW - _STRIDE + 1
# Templates are broadcast in blocks of this many characters, about 10 MB with their bands.
_BLOCK_CHARACTERS = 60_000

Template = tuple[str, str]


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: the number of rows per band and the number of bands."""

    rows: int
    bands: int

    @classmethod
    def reaching(
        cls, recall: float, similarity: float, rows_per_band: int
    ) -> "Banding":
        """Return the banding with the fewest bands that achieves ``recall`` at ``similarity``."""
        return cls(
            rows_per_band,
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band))),
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def with_signatures(
        self, df: DataFrame, hash_shingle: Callable[[int], Column]
    ) -> DataFrame:
        """Explode to one row per band with its ``signature``, given a hash for each window index."""
        hashes = array(*map(hash_shingle, range(_WINDOW)))
        minhashes = (
            least(
                *(xxhash64(col("hashes")[i], col("seed") + row) for i in range(_WINDOW))
            )
            for row in range(self.rows)
        )
        return (
            df.select("*", evaluate_once(hashes).alias("hashes"))
            .withColumn(
                "seed", explode(lit(list(range(0, self.bands * self.rows, self.rows))))
            )
            .withColumn("signature", xxhash64(*minhashes))
            .drop("hashes", "seed")
        )


def _tokenize(text: Column) -> Column:
    return extract_words(lower(text), r"[\p{L}\p{N}]+")


def _get_shingle_words(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(_SHINGLE_WORDS)]


def _build_shingle(words: Column, start: Column) -> Column:
    return concat_ws(" ", *_get_shingle_words(words, start))


def _build_shingles(words: Column) -> Column:
    start_words = F.slice(
        words, 1, greatest(F.size(words) - _SHINGLE_WORDS + 1, lit(0))
    )
    return transform(start_words, lambda _, start: _build_shingle(words, start))


def _chunk_templates(templates: DataFrame, min_containment: float) -> DataFrame:
    """Split templates into near-equal chunks. ``needed`` is a chunk's minimum shingle overlap."""
    num_chunks = ceil(F.size("shingles") / _CHUNK_SIZE)
    begin, end = (
        ((col("part") + i) * F.size("shingles") / num_chunks).cast("int")
        for i in (0, 1)
    )
    return (
        templates.withColumn("part", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            "template",
            F.size("words").alias("length"),
            begin.alias("offset"),
            F.slice("shingles", begin + 1, end - begin).alias("chunk"),
        )
        .withColumn("distinct", F.size(array_distinct("chunk")))
        .withColumn("needed", ceil(F.round(col("distinct") * min_containment, 6)))
    )


def _find_candidates(
    texts: DataFrame, chunks: DataFrame, banding: Banding, slack: float
) -> DataFrame:
    """Return the ``template``, its implied ``start`` and the text ``region`` for each chunk match.

    These steps avoid higher-order functions, so Spark generates a single loop per document and
    doesn't copy the word array for each window and band.
    """
    words, window_start = col("words"), col("at")

    def hash_chunk_shingle(index: int) -> Column:
        shingle_words = split(col("chunk")[index % F.size("chunk")], " ")
        return xxhash64(*_get_shingle_words(shingle_words, lit(0)))

    starts = sequence(
        lit(0), greatest(F.size(words) - _CHUNK_SIZE, lit(0)), lit(_STRIDE)
    )
    tokenized = texts.select(
        "key", evaluate_once(_tokenize(col("text"))).alias("words")
    )
    bands = banding.with_signatures(
        tokenized.withColumn("at", explode(starts)),
        lambda index: xxhash64(*_get_shingle_words(words, window_start + index)),
    )
    window = array(
        *(_build_shingle(words, window_start + index) for index in range(_WINDOW))
    )
    shared = array_intersect("chunk", window)
    shift = array_position(window, get(shared, 0)) - array_position(
        "chunk", get(shared, 0)
    )
    margin = ceil(col("length") * slack)
    region_start = greatest(col("start") - margin, lit(0))
    region_length = col("start") + col("length") + margin - region_start
    return (
        bands.join(
            broadcast(banding.with_signatures(chunks, hash_chunk_shingle)), "signature"
        )
        .where(F.size(shared) >= col("needed"))
        .withColumn("start", window_start + shift - col("offset"))
        .select(
            "key",
            "template",
            "start",
            F.slice(words, region_start + 1, region_length).alias("region"),
        )
        .distinct()
    )


def _blocks(templates: Sequence[Template]) -> Iterator[list[tuple[int, str, str]]]:
    block, size = [], 0
    for template_id, (name, text) in enumerate(templates):
        if block and size + len(text) > _BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((template_id, name, text))
        size += len(text)
    yield block


def _find_verified_matches(
    texts: DataFrame,
    templates: DataFrame,
    min_containment: float,
    recall: float,
    rows_per_band: int,
) -> DataFrame:
    """Find text regions that contain at least ``min_containment`` of a template's shingles."""
    chunks = _chunk_templates(templates, min_containment)
    similarity = col("needed") / (_WINDOW + col("distinct") - col("needed"))
    min_similarity = chunks.agg(F.min(similarity)).collect()[0][0]
    banding = Banding.reaching(recall, min_similarity, rows_per_band)
    template_size = F.size(array_distinct("shingles"))
    overlap = F.size(array_intersect("shingles", _build_shingles(col("region"))))
    return (
        _find_candidates(texts, chunks, banding, 1 - min_containment)
        .join(broadcast(templates), "template")
        .select(
            *("key", "license", "start"),
            F.size("words").alias("length"),
            (overlap / template_size).alias("containment"),
            (overlap - (template_size - overlap)).alias("fit"),
        )
        .where(col("containment") >= min_containment)
    )


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best of any matches whose middle halves overlap, e.g. two versions of a license."""
    begin, end = (col("start") + col("length") * fraction for fraction in (0.25, 0.75))
    doc_window = Window.partitionBy("key").orderBy(begin, end)
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best = F.max(struct("containment", "fit", "license", "start"))
    notice = struct(
        greatest(best["start"], lit(0)).alias("first_word"),
        best["license"].alias("license"),
        best["containment"].alias("containment"),
    )
    return (
        matches.withColumn(
            "opens", when(prev_max_end.isNull() | (begin >= prev_max_end), begin)
        )
        .withColumn("place", F.max("opens").over(doc_window))
        .groupBy("key", "place")
        .agg(notice.alias("notice"))
        .groupBy("key")
        .agg(sort_array(collect_list("notice")).alias("notices"))
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = NOTICES,
    *,
    min_containment: float = 0.8,
    recall: float = 0.999,
    rows_per_band: int = 1,
) -> DataFrame:
    """Add ``notices``: the ``first_word`` (0-based), ``license`` and ``containment`` of each match.

    A template is a license name and a text of at least two words. Matching ignores case,
    punctuation and line breaks. A notice must contain at least ``min_containment`` of the
    template's word bigrams. The number of bands is chosen so that a window containing that fraction
    of any chunk retrieves it with probability at least ``recall``. Raising ``rows_per_band`` leaves
    fewer false positives to verify but needs many more bands, so it only helps if no template is
    short.

    Null or empty text gives an empty array, and long text is scanned in full. Ties between
    templates at the same location go to the license name that sorts last. Rows with null or
    duplicate ids are scanned independently. Empty input gives empty output. An existing ``notices``
    column is overwritten.
    """
    spark = documents.sparkSession
    documents = pack_with_unique_key(documents)
    texts = documents.select("key", row_text().alias("text"))
    matches = []
    with Scratch(spark) as scratch:
        for block in _blocks(templates):
            templates_df = create_literal_table(
                spark, block, "template int, license string, text string"
            )
            tokenized = templates_df.select(
                "template",
                "license",
                evaluate_once(_tokenize(templates_df.text)).alias("words"),
            )
            shingled, min_shingle_count = scratch.save_measuring(
                tokenized.withColumn("shingles", _build_shingles(col("words"))),
                F.min(F.size("shingles")),
            )
            if not min_shingle_count:
                raise ValueError(
                    f"templates are needed, each of {_SHINGLE_WORDS} words or more"
                )
            matches.append(
                _find_verified_matches(
                    texts, shingled, min_containment, recall, rows_per_band
                )
            )
        notices = scratch.keep(
            _deduplicate_overlapping_matches(reduce(DataFrame.union, matches))
        )
    with_notices = documents.join(notices, "key", "left")
    return unpack_rows(
        with_notices.withColumn("notices", coalesce("notices", array())), "notices"
    )
