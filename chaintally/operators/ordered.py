"""Window functions over groups that are too large for one task.

A standard window sends each group to a single task. Here, large groups are range-partitioned into
slices using sampled boundaries. Each slice is processed independently and then adjusted with a
carryover computed from one summary row per slice. Groups of ordinary size are not split.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from chaintally.operators.sizing import is_broadcastable, materialize_if_large
from chaintally.operators.skew import SAMPLES_PER_SLICE, sample_for_slices
from chaintally.sources.scratch import materialize

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A window function that can be computed per slice and then merged."""

    def __init__(self, value: str | Column) -> None:
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure within one ordered slice or unsplit group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate from which carryovers are computed."""

    @abstractmethod
    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        """Compute a slice's carryover from the slice summaries of its group."""

    @abstractmethod
    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        """Evaluate the measure over the whole group. ``carryover`` is null for unsplit groups."""


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value, including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_RUNNING_FRAME))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        return self.over(window) + coalesce(carryover, lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class GroupSum(WindowMeasure):
    """The sum over the row's whole group."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_UNBOUNDED_FRAME))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(summary_window.rowsBetween(*_UNBOUNDED_FRAME))

    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        return coalesce(carryover, self.over(window))


class RunningMax(WindowMeasure):
    """The maximum non-null value up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(window.rowsBetween(*_RUNNING_FRAME))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.max(summary_col).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        return greatest(self.over(window), carryover)


class Lag(WindowMeasure):
    """The value in the previous row; null in the first row."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lag(summary_col).over(summary_window)

    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        return when(lag(lit(True)).over(window), self.over(window)).otherwise(carryover)


class Lead(WindowMeasure):
    """The value in the next row; null in the last row."""

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lead(summary_col).over(summary_window)

    def with_carry(self, window: WindowSpec, carryover: Column) -> Column:
        return when(lead(lit(True)).over(window), self.over(window)).otherwise(
            carryover
        )


def _compute_slice_boundaries(sample: DataFrame) -> DataFrame:
    """Compute and materialize the sort keys at which each large group starts a new slice.

    Boundaries are evenly spaced in the sorted sample, so the session configuration determines their
    number. A group with only one boundary is considered small and is not split.
    """
    # Range partitioning reads its input twice; persist the sample to avoid a second full scan.
    sample.persist()
    try:
        return materialize(
            sample.repartitionByRange(*sample.columns)
            .sortWithinPartitions(*sample.columns)
            .where(
                monotonically_increasing_id() % SAMPLES_PER_SLICE
                == SAMPLES_PER_SLICE // 2
            )
            .groupBy("_group")
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
            .where(size("_cuts") > 1)
        )
    finally:
        sample.unpersist()


def _with_slice(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add the ``_slice`` index by binary search in ``_cuts``; null if the row has no boundaries.

    Never filter on ``_slice``: predicate pushdown would triple the expression size at each step.
    """
    df = df.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_sql = f"_slice + {2**bit}"
        step_sql = f"if(get(_cuts, {probe_sql} - 1) <= _position, {probe_sql}, _slice)"
        df = df.withColumn("_slice", expr(step_sql))
    return df.drop("_cuts")


def _compute_slice_carryovers(
    sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one row per slice, with each measure's carryover from the group's other slices."""
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    summaries = (
        measure.summary(col("_position")).alias(name)
        for name, measure in measures.items()
    )
    return (
        sliced_df.groupBy("_group", "_slice")
        .agg(*summaries)
        .withColumns(
            {
                name: measure.carry(name, summary_window)
                for name, measure in measures.items()
            }
        )
    )


def _build_slicer(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    fan_out: int = 1,
) -> Callable | None:
    """Return a function that takes a join type and adds ``_slice`` to the materialized input.

    Return None if no group needs to be split.
    """
    if is_broadcastable(df):
        return None
    key_cols = {"_group": struct(*keys), "_position": struct(*order)}
    keyed_df = expand(df).withColumns(key_cols)
    boundaries = _compute_slice_boundaries(
        expand(sample_for_slices(df, fan_out)).withColumns(key_cols).select(*key_cols)
    )
    if not (boundary_counts := boundaries.select(size("_cuts")).collect()):
        return None
    (max_boundaries,) = max(boundary_counts)
    return lambda how: _with_slice(
        keyed_df.join(broadcast(boundaries), "_group", how), max_boundaries
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the slice index within each large group as column ``name``; null for unsplit groups."""
    df = materialize_if_large(df)
    if not (slicer := _build_slicer(df, keys, order)):
        return df.withColumn(name, lit(None).cast("int"))
    return slicer("left").select(*df.columns, col("_slice").alias(name))


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    fan_out: int = 1,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` in ascending ``order``.

    Rows that tie on ``order`` stay in the same slice, so it should be unique within a group.

    The input is materialized and scanned several times. A cheap transformation that turns each row
    into about ``fan_out`` rows should therefore be passed as ``expand``: it is applied on read, and
    ``keys``, ``order`` and the measures refer to its output.
    """
    df = materialize_if_large(df)
    if not (slicer := _build_slicer(df, keys, order, expand, fan_out)):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return expand(df).withColumns(
            {name: measure.over(group_window) for name, measure in measures.items()}
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    measure_cols = {
        name: measure.with_carry(slice_window, col(name))
        for name, measure in measures.items()
    }
    return (
        slicer("left")
        .join(
            broadcast(_compute_slice_carryovers(slicer("inner"), measures)),
            ["_group", "_slice"],
            "left",
        )
        .withColumns(measure_cols)
        .drop("_group", "_position", "_slice")
    )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 in ascending ``order``, without sorting them in a single task."""
    single_group = df.withColumn("_all", lit(0))
    return with_window_measures(
        single_group, ["_all"], order, **{name: RowNumber()}
    ).drop("_all")


def with_median_flag(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``is_median``, true for each key's exact median (the lower one for an even count).

    ``counts`` has one row per key and distinct ``value``, with its frequency in ``weight``.
    """
    cumulative = with_window_measures(
        counts, keys, [value], _through=RunningSum(weight), _total=GroupSum(weight)
    )
    is_median = expr(f"2 * _through >= _total AND 2 * (_through - {weight}) < _total")
    return cumulative.withColumn("is_median", is_median).drop("_through", "_total")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies a small limit in each task before the shuffle, so large groups don't cause skew.
    A larger limit is first applied explicitly per group and input partition.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("position", row_number).where(col("position") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = take_top_n(with_partition_id, *keys, "_part").drop("_part")
    return take_top_n(df, *keys)
