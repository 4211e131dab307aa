"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus. Documents with too few shared shingles cannot have a match.
2. Collapse documents with the same size and the same shared shingles, such as exact duplicates,
   into an equivalence *class*: a document that matches one member matches all of them.
3. Apply prefix filtering: matching sets must share one of their rarest shingles. Classes connected
   through these prefix shingles form a *block*, and links never cross blocks.
4. Pack small blocks into *cells* and split large blocks into tiles. The cell for a pair of tiles
   holds the classes of each that share a prefix shingle with the other. Each cell runs the
   heavy-light join and emits link counts and a spanning forest, so pairs never leave the task.
5. Compute the connected components of those forests to get the clusters.

A large cluster of near duplicates would still take quadratic work, so the *core* of a large block,
the classes close to its most typical class (the pivot), skips pairwise comparison. Jaccard distance
is a metric, so all classes within half the allowed distance of the pivot match each other. When
link counts aren't needed, the core can extend to the full allowed distance.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chaintally.llm.components import connected_components, find_component_min_nodes
from chaintally.llm.heavy_light import SetSimilarityJoin
from chaintally.llm.rows import pack_with_unique_key, row_text, unpack_rows
from chaintally.llm.shingles import frequency_class, shared_shingles
from chaintally.operators.skew import SkewedRows
from chaintally.sources.scratch import Scratch

THRESHOLD = Fraction(3, 4)
SHINGLE_WORDS = 5

_TILE_LOAD = 1 << 18
# A set's load is its shingle count. This lower bound limits the number of sets per tile.
_MIN_LOAD = 256
_SET_COLUMNS = ("id", "copies", "size", "shingles")


def _are_similar(shared: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return shared * threshold.denominator >= (size_sum - shared) * threshold.numerator


def _explode_prefix_shingles(threshold: Fraction) -> Column:
    """Explode a set's prefix: its rarest shingles, of which any matching set must contain one."""
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )
    return explode(F.slice("shingles", 1, F.size("shingles") - min_overlap + 1)).alias(
        "shingle"
    )


def _blocks(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``block`` to each class ``id`` that shares a prefix shingle with another class."""
    postings = classes.select("id", _explode_prefix_shingles(threshold))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("id").alias("first"), count("*").alias("sets")
    )
    shared_postings = SkewedRows(postings, ["shingle"], spread=["id"]).join(
        shingle_stats.where("sets > 1")
    )
    edges = shared_postings.where("id != first").select("first", "id")
    return connected_components(edges).toDF("id", "block")


def _group_by_block(classes: DataFrame) -> SkewedRows:
    return SkewedRows(classes, ["block"], spread=["id"])


def _with_core_flag(large_blocks: DataFrame, core_threshold: Fraction) -> DataFrame:
    """Flag classes as ``in_core`` if their similarity to the pivot meets ``core_threshold``."""
    unshared_count = col("size") - F.size("shingles")
    pivot_score = struct(frequency_class(col("shingles")[0]), -unshared_count, "id")
    pivot = max_by(struct("size", "shingles"), pivot_score)
    pivots = large_blocks.groupBy("block").agg(pivot.alias("pivot"))
    shared = F.size(array_intersect("shingles", "pivot.shingles")).cast("long")
    in_core = _are_similar(shared, col("size") + col("pivot.size"), core_threshold)
    return (
        _group_by_block(large_blocks)
        .join(pivots)
        .withColumn("in_core", in_core)
        .drop("pivot")
    )


def _with_tiles(large_blocks: DataFrame, tile_load: int) -> DataFrame:
    """Hash each block's classes into tiles numbered from 1, with separate tiles for the core."""

    def count_tiles(in_core: bool) -> Column:
        return ceil(
            F.sum(col("load") * (col("in_core") == in_core).cast("long")) / tile_load
        )

    tile_counts = large_blocks.groupBy("block").agg(
        count_tiles(False).alias("rim"), count_tiles(True).alias("core")
    )
    tile = expr(
        "if(in_core, rim + pmod(xxhash64(id), core), pmod(xxhash64(id), rim)) + 1"
    )
    return (
        _group_by_block(large_blocks)
        .join(tile_counts)
        .select(*large_blocks.columns, tile.alias("tile"))
    )


def _build_tile_cells(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each class once per tile with which it shares a prefix shingle.

    Core tiles are never paired with each other.
    """
    postings = tiled.select(
        "id", "tile", "in_core", _explode_prefix_shingles(threshold)
    )
    allowed_core_flags = when(col("in_core"), lit([False])).otherwise(
        lit([False, True])
    )
    tile_lookup = postings.select(
        "shingle", postings.tile.alias("facing"), explode(allowed_core_flags)
    )
    tile_lookup = tile_lookup.toDF("shingle", "facing", "in_core").distinct()
    candidate_tiles = SkewedRows(postings, ["shingle", "in_core"], spread=["id"]).join(
        tile_lookup
    )
    return tiled.join(
        candidate_tiles.select("id", "facing").distinct(), "id"
    ).selectExpr(
        "block",
        "least(tile, facing) AS low",
        "greatest(tile, facing) AS high",
        "int(tile > facing) AS side",
        *_SET_COLUMNS,
    )


def _build_core_links(core: DataFrame) -> DataFrame:
    """Derive the similarity join's output for each core, assuming all its classes match."""
    totals = core.groupBy("block").agg(
        F.min("id").alias("root"), F.sum("copies").alias("all")
    )
    return (
        _group_by_block(core)
        .join(totals)
        .selectExpr("id", "root", "`all` - copies AS links")
    )


def _join_within_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched class's ``root`` and ``links`` to other classes' documents, per cell."""

    def join_cell(cell: pa.Table) -> pa.Table:
        (sets,) = cell.sort_by("size").combine_chunks().to_batches()
        ids, copies, sizes = (
            sets[name].to_numpy() for name in ("id", "copies", "size")
        )
        sides = None if sets["low"][0] == sets["high"][0] else sets["side"].to_numpy()
        shingles = sets["shingles"].values.to_numpy()
        offsets = sets["shingles"].offsets.to_numpy()
        join = SetSimilarityJoin(shingles, offsets, sizes, threshold, sides)
        left, right = join.pairs(join.boundary())

        link_counts = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(ids)
        )
        roots = find_component_min_nodes(ids, left, right)
        result = pa.table(
            {"id": ids, "root": roots, "links": link_counts.astype(np.int64)}
        )
        return result.filter(link_counts > 0)

    by_cell = cells.groupBy("block", "low", "high")
    return by_cell.applyInArrow(join_cell, "id long, root long, links long")


def _find_class_links(
    classes: DataFrame,
    threshold: Fraction,
    core_threshold: Fraction,
    tile_load: int,
    scratch: Scratch,
) -> DataFrame:
    """Return rows of a class ``id``, a ``root`` in its component, and a partial ``links`` count."""
    members = scratch.save(
        classes.join(_blocks(classes, threshold), "id").select(
            "block", "load", *_SET_COLUMNS
        )
    )
    block_loads = members.groupBy("block").agg(F.sum("load").alias("block_load"))
    block_loads, (total_load, max_load) = scratch.save_measuring(
        block_loads, struct(F.sum("block_load"), F.max("block_load"))
    )
    is_large = col("block_load") > tile_load
    bucket = pmod(xxhash64("block"), lit(math.ceil((total_load or 1) / tile_load)))
    small_blocks = _group_by_block(members).join(block_loads.where(is_large), "anti")
    cells = small_blocks.select(bucket.alias("block"), *_SET_COLUMNS)
    cells = cells.withColumns({name: lit(0) for name in ("low", "high", "side")})
    if (max_load or 0) <= tile_load:
        return _join_within_cells(cells, threshold)
    large_blocks = scratch.save(
        _group_by_block(members).join(block_loads.where(is_large), "semi")
    )
    large_blocks = scratch.replace(
        large_blocks, _with_core_flag(large_blocks, core_threshold)
    )
    large_blocks = scratch.replace(large_blocks, _with_tiles(large_blocks, tile_load))
    cells = cells.unionByName(_build_tile_cells(large_blocks, threshold))
    return _join_within_cells(cells, threshold).unionByName(
        _build_core_links(large_blocks.where("in_core"))
    )


def _resolve_class_components(
    classes: DataFrame, class_links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``n_links`` and the component's ``leader`` for each ``class`` that has links."""
    labels = connected_components(class_links.where("id != root").select("root", "id"))
    linked = scratch.save(
        classes.join(
            class_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(labels.toDF("id", "label"), "id", "left")
        .selectExpr(
            "class",
            "first",
            "coalesce(label, id) AS label",
            "twins + zeroifnull(links) AS n_links",
        )
        .where("n_links > 0")
    )
    leaders = linked.groupBy("label").agg(F.min("first").alias("leader"))
    with_leader = SkewedRows(linked, ["label"], spread=["class"]).join(leaders)
    return with_leader.select("class", "n_links", "leader")


def _with_class(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``class``, setting it and ``shingles`` to null for sets with too few shared shingles."""
    shared = F.size("shingles").cast("long")
    size = col("size")
    can_link = (size > 0) & _are_similar(shared, size + shared, threshold)
    class_key = struct(
        "size", xxhash64("shingles").alias("a"), F.hash("shingles").alias("b")
    )
    columns = {"class": class_key, "shingles": col("shingles")}
    return sets.withColumns(
        {name: when(can_link, value) for name, value in columns.items()}
    )


def _aggregate_classes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Aggregate to one row per class. ``twins`` counts each document's links within its class."""
    classes = members.groupBy("class", "size").agg(
        F.min("key").alias("id"),
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    shared = F.size("shingles").cast("long")
    intra_class_links = when(
        _are_similar(shared, 2 * col("size"), threshold), col("copies") - 1
    )
    load = greatest(shared, lit(_MIN_LOAD))
    return classes.withColumns({"twins": intra_class_links.otherwise(0), "load": load})


def _cluster_documents(
    documents: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    tile_load: int,
    count_links: bool,
) -> DataFrame:
    threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    documents = pack_with_unique_key(documents)
    doc_id = col("row.doc_id")
    sort_key = struct(doc_id.isNull().alias("is_last"), doc_id.alias("doc_id"), "key")
    with Scratch(documents.sparkSession) as scratch:
        sets = shared_shingles(
            documents.select("key", row_text().alias("text")), shingle_words
        )
        sort_keys = documents.select("key", sort_key.alias("place"))
        sets = scratch.save(_with_class(sets, threshold).join(sort_keys, "key"))
        members = sets.where(col("class").isNotNull())
        classes = scratch.save(_aggregate_classes(members, threshold))
        core_threshold = (1 + threshold) / 2 if count_links else threshold
        class_links = scratch.save(
            _find_class_links(classes, threshold, core_threshold, tile_load, scratch)
        )
        linked = SkewedRows(
            members.select("key", "class"), ["class"], spread=["key"]
        ).join(_resolve_class_components(classes, class_links, scratch))
        results = scratch.keep(
            sets.select("key", "size").join(linked.drop("class"), "key", "left")
        )

    is_singleton = col("leader").isNull()
    return documents.join(results, "key").withColumns(
        {
            "n_shingles": col("size"),
            "component_id": when(is_singleton, doc_id).otherwise(col("leader.doc_id")),
            "n_links": zeroifnull("n_links"),
            "is_first": is_singleton | (col("leader.key") == col("key")),
        }
    )


def find_near_duplicates(
    documents: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    tile_load: int = _TILE_LOAD,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` to each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    by its set of distinct shingles; a text shorter than ``shingle_words`` forms a single shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` is true
    for exactly one row per component, which has that id. Each task joins about ``tile_load``
    shingles per side.

    Text that is null or has no words matches nothing. Duplicate rows are linked like any other
    identical texts. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null. Empty input gives empty output. Existing columns with any of the four output
    names are overwritten.
    """
    clustered = _cluster_documents(
        documents, threshold, shingle_words, tile_load, count_links=True
    )
    return unpack_rows(clustered, "n_shingles", "component_id", "n_links", "is_first")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` component, with its columns unchanged."""
    clustered = _cluster_documents(
        documents, threshold, shingle_words, _TILE_LOAD, count_links=False
    )
    return unpack_rows(clustered.where("is_first"))
