"""Skew-tolerant window computations that avoid sorting a hot key in a single task.

A window partitioned only by key sends all of a key's rows to one task. Like a range partitioner,
these operators first take a bounded sample, then split hot keys into slices of roughly equal size.
The slices are processed in parallel and merged using one or two summary rows each. Other keys are
not split and cost one shuffle. The sample only determines the split points and the task count, so
results are always exact. Results for null keys are undefined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfshift.operators.sizing import spread
from shelfshift.operators.skew import mark_hot_keys
from shelfshift.session import checkpoint, measured, get_task_count

MIN_SLICE_ROWS = 16_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be combined. Nulls are skipped."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def _cuts(positioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key with its sorted split points.

    The sample has a fixed size, allowing about one split per task across all keys. Every row also
    carries the table's estimated ``_row_count``. If no key is hot, a single row with no split
    points carries the estimate.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, MIN_SLICE_ROWS)
    sample_size = samples_per_slice * max(256, get_task_count(positioned.sparkSession))
    row_hash = col("_position.lot")
    stride = MIN_SLICE_ROWS // samples_per_slice
    sampled_row = min_by(struct(struct(*keys).alias("key"), "_position"), row_hash)
    row_count = (zeroifnull(F.sum("drawn")) * stride).alias("_row_count")
    sample = (
        positioned.filter(xxhash64(row_hash) % stride == 0)
        .groupBy(pmod(row_hash, lit(sample_size)))
        .agg(sampled_row.alias("row"), count("*").alias("drawn"))
        .agg(sort_array(collect_list("row")).alias("sample"), row_count)
    )
    is_split_point = f"i % {samples_per_slice} = 0 AND row.key = get(sample, i - {samples_per_slice}).key"
    return (
        sample.selectExpr(
            "_row_count", f"inline_outer(filter(sample, (row, i) -> {is_split_point}))"
        )
        .groupBy("key", "_row_count")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .select("key.*", "_cuts", "_row_count")
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Add a ``_slice`` index and a ``_cut`` flag that marks split keys.

    Returns the DataFrame, or None if no key is split, along with the estimated row count.
    """
    # The row hash is a tiebreaker, so a split point can fall between rows with equal sort keys.
    positioned = df.withColumn(
        "_position", struct(*order, xxhash64(*df.columns).alias("lot"))
    )
    metrics = array(F.max(size("_cuts")), F.max("_row_count"))
    split_points, (max_splits, row_count) = measured(
        checkpoint, _cuts(positioned, keys), metrics
    )
    if not max_splits:
        return None, row_count
    split_points = broadcast(split_points.drop("_row_count"))
    sliced = mark_hot_keys(positioned, split_points, keys).withColumn("_slice", lit(0))
    # Binary search for the number of split points up to the row, unrolled for Spark codegen.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = f"_slice + {2**bit}"
        updated_slice = expr(
            f"if(get(_cuts, {candidate} - 1) <= _position, {candidate}, _slice)"
        )
        sliced = sliced.withColumn("_slice", updated_slice)
    is_split = col("_cuts").isNotNull().alias("_cut")
    return sliced.select(*df.columns, "_slice", is_split), row_count


def _preceding_rows_window(
    partition_columns: Sequence[str], order: Iterable[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_columns).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
    slice_column: str | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows strictly ``before`` or ``after`` each row.

    If given, ``slice_column`` holds the slice index within each key. Grouping by it and the keys
    requires no extra shuffle.
    """
    agg_specs = [(name, agg, asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, desc) for name, agg in (after or {}).items()]

    def build_window_columns(*partition_columns: str) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(
                _preceding_rows_window(partition_columns, map(direction, order))
            )
            for name, agg, direction in agg_specs
        }

    sliced, row_count = _assign_slices(df, keys, order)
    if sliced is None:
        final_columns = {
            name: agg.combine(col(name), lit(None)) for name, agg, _ in agg_specs
        }
        final_columns |= {slice_column: lit(0)} if slice_column else {}
        return (
            spread(df, row_count, *keys)
            .withColumns(build_window_columns(*keys))
            .withColumns(final_columns)
        )

    slice_keys = [*keys, "_slice"]
    partial_aggs = []
    carry_columns = []
    combined_columns = []
    for name, agg, direction in agg_specs:
        carry_name = f"_carried_{name}"
        cross_slice_window = _preceding_rows_window(keys, [direction("_slice")])
        partial_aggs.append(agg.aggregate(agg.value).alias(carry_name))
        carry_columns.append(
            agg.aggregate(carry_name).over(cross_slice_window).alias(carry_name)
        )
        combined_columns.append(agg.combine(col(name), col(carry_name)).alias(name))
    slice_summaries = sliced.filter("_cut").groupBy(*slice_keys).agg(*partial_aggs)
    carry_values = slice_summaries.select(*slice_keys, *carry_columns)
    sliced = spread(sliced, row_count, *slice_keys)
    joined = sliced.withColumns(build_window_columns(*slice_keys)).join(
        carry_values, slice_keys, "left"
    )
    if slice_column:
        combined_columns.append(col("_slice").alias(slice_column))
    return joined.select(*df.columns, *combined_columns)


def find_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and ``value``.

    The result contains the keys, the run's ``value`` and ``length``, its ``first`` row as a struct,
    and ``next``, the first row of the following run or null. Values are compared null-safely.
    ``order`` must have no ties.
    """
    payload_columns = [column for column in df.columns if column not in (*keys, *order)]
    sliced, row_count = _assign_slices(df, keys, order)
    if sliced is None:
        partitioned = spread(df, row_count, *keys).withColumn("_slice", lit(0))
    else:
        partitioned = spread(sliced, row_count, *keys, "_slice")
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(*order)
    row_number = col("_place")
    partial_runs = (
        partitioned.withColumns(
            {
                "value": value,
                "_place": F.row_number().over(ordered_window),
                "_repeats": value.eqNullSafe(lag(value).over(ordered_window)),
                "_size": count("*").over(slice_window),
            }
        )
        .filter((row_number == 1) | ~col("_repeats"))
        .withColumn("first", struct(*order, *payload_columns))
        .withColumns(
            {
                "length": coalesce(
                    lead(row_number).over(ordered_window), col("_size") + 1
                )
                - row_number,
                "next": lead("first").over(ordered_window),
            }
        )
    )
    output_columns = [*keys, "value", "length", "first", "next"]
    if sliced is None:
        return partial_runs.select(*output_columns)
    is_boundary_run = expr("_cut AND (_place = 1 OR next IS NULL)")
    merged_runs = _merge_boundary_runs(
        partial_runs.filter(is_boundary_run), keys, order
    )
    return (
        partial_runs.filter(~is_boundary_run)
        .select(*output_columns)
        .union(merged_runs.select(*output_columns))
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge the last run of each slice with the first run of the next if their values match."""
    key_window = Window.partitionBy(*keys).orderBy(*order)
    same_value = col("value").eqNullSafe(lag("value").over(key_window))
    starts_run = ~((col("_place") == 1) & same_value)
    return (
        boundary_runs.withColumns(
            {
                "_starts": starts_run.cast("int"),
                "next": coalesce("next", lead("first").over(key_window)),
            }
        )
        .withColumn("_run", F.sum("_starts").over(key_window))
        .groupBy(*keys, "_run", "value")
        .agg(
            F.sum("length").alias("length"),
            min_by("first", "_slice").alias("first"),
            max_by("next", "_slice").alias("next"),
        )
    )
