"""Mix data sources using weights that vary over the course of training.

A source's *schedule* gives its weight at evenly spaced points from the start of training to the
end, with linear interpolation between them. The schedule's integral sets the source's share of all
words, and its cumulative integral gives the number of words scheduled by any point. Each source's
documents are shuffled, and inverting that integral at a document's cumulative word offset gives the
training progress at which it is sampled. Its position is the number of words scheduled from all
sources by that point. A range sort by position then merges all sources' samples into one stream.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chaintally.llm.rows import (
    WORD_PATTERN,
    pack_with_unique_key,
    create_literal_table,
    pack_rows,
    row_text,
    unpack_rows,
)
from chaintally.operators.ordered import (
    GroupSum,
    RunningSum,
    with_window_measures,
    with_global_row_number,
)
from chaintally.operators.skew import SkewedRows
from chaintally.sources.scratch import Scratch, materialize

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source over the course of training.

    ``schedules`` are assigned round-robin to the sources, sorted by code point with null last, and
    ``named`` overrides them by source name. ``budget`` is the mix's word count as a multiple of the
    corpus's. No document is sampled more than ``max_epochs`` times; a source's shortfall is
    redistributed to the other sources by weight.
    """

    schedules: Sequence[Schedule] = ((1.0, 1.0),)
    named: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        schedules = [*self.schedules, *self.named.values()]
        if (
            not self.schedules
            or self.steps < 1
            or {*map(len, schedules)} != {self.steps + 1}
        ):
            raise ValueError(
                "all schedules need the same number of weights, two or more"
            )
        if any(min(weights) < 0 or max(weights) <= 0 for weights in schedules):
            raise ValueError("a schedule needs a weight above zero, and none below")
        if self.budget <= 0 or self.max_epochs < 1:
            raise ValueError("the budget and the number of epochs must be above zero")

    @property
    def steps(self) -> int:
        """The number of linear segments in a schedule."""
        return len(self.schedules[0]) - 1

    def schedule_of(self, source: Column, source_index: Column) -> Column:
        """Return a source's schedule, given its name and 0-based index in sort order."""

        def to_literal(weights: Schedule) -> Column:
            return lit([float(weight) for weight in weights])

        default = array(*map(to_literal, self.schedules))[
            (source_index % len(self.schedules)).cast("int")
        ]
        overrides = (
            when(source == name, to_literal(weights))
            for name, weights in self.named.items()
        )
        return coalesce(*overrides, default)


def _integrate_schedule(weights: Sequence[Column], progress: Column) -> Column:
    """Integrate a schedule from 0 to ``progress``, which is at most 1."""
    steps, areas = len(weights) - 1, []
    for step, (left, right) in enumerate(zip(weights, weights[1:])):
        width = least(greatest(progress * steps - step, lit(0.0)), lit(1.0))
        areas.append(width * (left + (right - left) * width / 2))
    return reduce(add, areas) / steps


def _invert_schedule_integral(weights: Sequence[Column], area: Column) -> Column:
    """Invert ``_integrate_schedule`` for a positive ``area``."""
    steps = len(weights) - 1
    remaining = area * (len(weights) - 1)
    cases = []
    for step, (left, right) in enumerate(zip(weights, weights[1:])):
        # This form of the quadratic formula also works when the weight is constant.
        sqrt_discriminant = sqrt(
            greatest(left * left + 2 * (right - left) * remaining, lit(0.0))
        )
        cases.append(
            when(
                remaining <= (left + right) / 2,
                step + try_divide(2 * remaining, left + sqrt_discriminant),
            )
        )
        remaining = remaining - (left + right) / 2
    return coalesce(*cases, lit(steps)) / steps


def _get_schedule_weights(curriculum: Curriculum) -> list[Column]:
    return [col("schedule")[step] for step in range(curriculum.steps + 1)]


def _with_targets(
    sources: DataFrame, curriculum: Curriculum, scratch: Scratch
) -> DataFrame:
    """Add each source's ``schedule``, its integral as ``weight``, and its ``target`` word count.

    Targets are allocated by water-filling: each is ``min(level * weight, cap)``. Sources saturate
    in order of ``cap / weight``. Each source gives a candidate level by assuming that all earlier
    sources are saturated and splitting the remaining budget by weight. No candidate exceeds the
    true level and one equals it, so the level is their maximum.
    """
    name = col("source.name")
    numbered = with_global_row_number(
        sources.withColumn("is_null", name.isNull()), ["is_null", "source"], "turn"
    )
    weighted = (
        numbered.withColumn("schedule", curriculum.schedule_of(name, col("turn") - 1))
        .withColumn(
            "weight", _integrate_schedule(_get_schedule_weights(curriculum), lit(1.0))
        )
        .withColumn("cap", col("source_size") * curriculum.max_epochs)
        .withColumns({"full_at": col("cap") / col("weight"), "all": lit(0)})
    )
    with_sort_key = weighted.withColumn("fills_later", -col("full_at"))
    sums = with_window_measures(
        with_sort_key,
        ["all"],
        ["fills_later", "turn"],
        open_caps=RunningSum("cap"),
        open_weight=RunningSum("weight"),
        words=GroupSum("source_size"),
    )
    remaining_budget = col("words") * (curriculum.budget - curriculum.max_epochs) + col(
        "open_caps"
    )
    sums, level = scratch.save_measuring(
        sums, F.max(remaining_budget / col("open_weight"))
    )
    target = least(col("cap").cast("double"), col("weight") * (level or 0.0))
    return sums.select(
        "source", "source_size", "schedule", "weight", target.alias("target")
    )


def _positions(curriculum: Curriculum, total_rates: Sequence[float]) -> Column:
    """Compute the training position of each sample of a document.

    A source's shuffled documents repeat in the same order each epoch, and a sample is included if
    its midpoint falls within the target. Each source is therefore within half a document of its
    target.
    """

    def to_position(word_offset: Column) -> Column:
        progress = _invert_schedule_integral(
            _get_schedule_weights(curriculum),
            word_offset / col("target") * col("weight"),
        )
        return _integrate_schedule([lit(rate) for rate in total_rates], progress)

    midpoint = col("through") - col("size") / 2
    epochs = sequence(lit(0), lit(curriculum.max_epochs - 1))
    midpoints = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    return transform(sampled_midpoints, to_position)


def _build_plan(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    documents = pack_with_unique_key(documents)
    with Scratch(documents.sparkSession) as scratch:
        sizes = scratch.save(
            documents.select(
                "key",
                struct(col("row.source").alias("name")).alias("source"),
                regexp_count(row_text(), lit(WORD_PATTERN)).cast("long").alias("size"),
                xxhash64(lit(curriculum.seed), "row.doc_id", row_text()).alias("draw"),
            )
        )
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _with_targets(sources, curriculum, scratch)
        rates = (
            weight * col("target") / col("weight")
            for weight in _get_schedule_weights(curriculum)
        )
        total_rates = sources.agg(
            *(coalesce(F.sum(rate), lit(0.0)) for rate in rates)
        ).collect()[0]

        cumulative_sizes = with_window_measures(
            sizes, ["source"], ["draw", "key"], through=RunningSum("size")
        )
        with_source = SkewedRows(
            cumulative_sizes, ["source"], spread=["key"], like=sizes
        ).join(sources)
        positions = _positions(curriculum, total_rates).alias("positions")
        plan = with_source.select("key", "size", "source_size", "target", positions)
        return documents.join(scratch.keep(plan), "key")


def _explode_positions(plan: DataFrame) -> DataFrame:
    """Explode each packed row to one row per ``position``, range-sorted by position."""
    samples = plan.select("row", explode("positions").alias("position"))
    return samples.orderBy("position", "row.doc_id")


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add sampling plan columns to documents, which must have ``doc_id``, ``text`` and ``source``.

    The added columns are the document's ``size`` in words, its source's ``source_size`` and
    ``target``, ``taken`` (the number of words sampled), and ``positions`` (for each sample, the
    number of training words before its midpoint). Documents are never split, and the result is
    deterministic.

    A null source is treated as a separate source. Null or empty text has size 0 and is never
    sampled. Rows with null or duplicate ids are counted separately, and identical rows keep their
    input order when shuffled. Empty input gives empty output. Existing columns with any of the five
    output names are overwritten.
    """
    plan = _build_plan(documents, curriculum).withColumn(
        "taken", col("size") * size("positions")
    )
    return unpack_rows(plan, "size", "source_size", "target", "taken", "positions")


def training_stream(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per sample, sorted as in ``mix`` and numbered in that order.

    The plan must have the ``doc_id`` and ``positions`` columns from ``plan_mix``. Each sample gets
    its ``position`` and ``place``, a consecutive 0-based index in the stream. Existing columns with
    either name are overwritten, and all others pass through.
    """
    id_columns = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    stream = materialize(
        _explode_positions(pack_rows(plan, col("positions"))).withColumns(id_columns)
    )
    partition_stats = stream.groupBy("part").agg(F.min("serial"), F.count("*"))
    offsets, preceding_rows = [], 0
    for partition_id, first_serial, count in sorted(partition_stats.collect()):
        offsets.append((partition_id, preceding_rows - first_serial))
        preceding_rows += count
    offsets_df = broadcast(
        create_literal_table(plan.sparkSession, offsets, "part int, shift long")
    )
    numbered = stream.join(offsets_df, "part").withColumn(
        "place", col("serial") + col("shift")
    )
    return unpack_rows(numbered, "position", "place")


def mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per sample in ``plan_mix``, in training order and with the input columns.

    Rows are range-sorted by position, with ties broken by id.
    """
    return unpack_rows(_explode_positions(_build_plan(documents, curriculum)))
