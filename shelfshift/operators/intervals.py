"""Range joins and proximity checks on closed intervals of minute numbers that share a key.

Intervals are defined by the ``begin`` and ``end`` columns. The *gap* between two intervals is the
later begin minus the earlier end: positive when disjoint, 0 when touching, negative when
overlapping. Two intervals are *nearby* if their gap is at most ``max_gap``. An interval with a null
bound or key never matches.

Only :func:`join_nearby_intervals` materializes pairs. Existence checks and counts use a single
sweep-line pass in time order, whose cost is independent of the number of overlaps and of interval
length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelfshift.functions.clock import MINUTES_PER_DAY, to_period_index
from shelfshift.operators.joins import all_not_null, is_true, union_all
from shelfshift.operators.ordered import (
    running_max,
    running_min,
    add_running_aggregates,
    total,
)
from shelfshift.operators.skew import salted_join
from shelfshift.session import checkpoint

_CELL_MINUTES = 2 * MINUTES_PER_DAY
_CELLS_PER_TIER = 128


def interval_gap(
    begin: str = "begin",
    end: str = "end",
    other_begin: str = "other_begin",
    other_end: str = "other_end",
) -> Column:
    """Return the gap between two intervals, or null if any bound is null."""
    gap = greatest(begin, other_begin) - least(end, other_end)
    return when(all_not_null(begin, end, other_begin, other_end), gap)


def _prefix_right_columns(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix all non-key columns with ``other_`` for the right side of a join."""
    return intervals.toDF(
        *(name if name in keys else f"other_{name}" for name in intervals.columns)
    )


def _can_be_within_gap(keys: Sequence[str], max_gap: int, prefix: str = "") -> Column:
    """Return false if a key or bound is null, or begin exceeds end by more than ``max_gap``."""
    return is_true(
        all_not_null(*keys) & (col(f"{prefix}begin") <= col(f"{prefix}end") + max_gap)
    )


def join_nearby_intervals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    longest: int = 0,
) -> DataFrame:
    """Join left and right intervals within ``max_gap``, prefixing the right side's columns.

    Intervals are exploded into the two-day bins they touch and joined on key and bin, so distant
    intervals are never compared. To avoid duplicates, a pair is kept only in the bin containing
    its later begin.

    ``longest`` is the maximum interval length and only affects performance. If it would span too
    many bins, intervals are grouped into tiers by length, and each pair of tiers is joined using
    the bin width of the longer tier.
    """
    bin_widths = [_CELL_MINUTES]
    while bin_widths[-1] * _CELLS_PER_TIER < longest:
        bin_widths.append(bin_widths[-1] * _CELLS_PER_TIER)
    all_tiers = explode(lit(bin_widths)) if len(bin_widths) > 1 else lit(_CELL_MINUTES)
    bin_width = greatest("_left_width", "_right_width")

    def explode_into_bins(
        df: DataFrame, prefix: str, tier_column: str, other_tier_column: str
    ) -> DataFrame:
        begin = col(f"{prefix}begin")
        end = col(f"{prefix}end") + max_gap
        candidate_widths = [
            when(end - begin <= width * _CELLS_PER_TIER, width)
            for width in bin_widths[:-1]
        ]
        first_bin = to_period_index(begin, bin_width)
        return (
            df.filter(_can_be_within_gap(keys, max_gap, prefix))
            .withColumn(tier_column, coalesce(*candidate_widths, lit(bin_widths[-1])))
            .withColumn(other_tier_column, all_tiers)
            .withColumn(
                "_cell", explode(sequence(first_bin, to_period_index(end, bin_width)))
            )
            .withColumn(f"_{prefix}begins_here", col("_cell") == first_bin)
        )

    bin_columns = ["_left_width", "_right_width", "_cell"]
    candidates = salted_join(
        explode_into_bins(left, "", "_left_width", "_right_width"),
        explode_into_bins(
            _prefix_right_columns(right, keys), "other_", "_right_width", "_left_width"
        ),
        [*keys, *bin_columns],
    )
    return (
        candidates.filter(
            f"begin <= other_end + {max_gap} AND other_begin <= end + {max_gap}"
        )
        .filter("_begins_here OR _other_begins_here")
        .drop(*bin_columns, "_begins_here", "_other_begins_here")
    )


def _sweep_event_columns(intervals: DataFrame) -> list[Column]:
    """Return sweep event columns. The row hash lets many equal intervals be split across slices."""
    return [lit(False).alias("_asks"), F.hash(*intervals.columns).alias("_origin")]


def flag_nearby_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    name: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add the boolean column ``name`` to ``probes``, true if any interval is within ``max_gap``.

    A probe matches if the latest end among the intervals that start by the probe's end is at or
    after the probe's begin, allowing for ``max_gap``.
    """
    start_events = intervals.filter(_can_be_within_gap(keys, max_gap)).select(
        *keys,
        col("begin").alias("_at"),
        (col("end") + max_gap).alias("_until"),
        *_sweep_event_columns(intervals),
    )
    probe_events = probes.withColumns({"_at": col("end") + max_gap, "_asks": lit(True)})
    aggregated = add_running_aggregates(
        union_all([probe_events, start_events]),
        keys,
        ["_at", "_asks"],
        before={"_furthest": running_max("_until")},
    )
    has_match = _can_be_within_gap(keys, max_gap) & is_true(
        col("_furthest") >= col("begin")
    )
    return aggregated.filter("_asks").select(*probes.columns, has_match.alias(name))


def flag_nearby_peers(
    intervals: DataFrame,
    keys: Sequence[str],
    id_column: str,
    name: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add the boolean column ``name``, true if another row of ``intervals`` is within ``max_gap``.

    ``id_column`` must be unique within each key.
    """
    is_valid = _can_be_within_gap(keys, max_gap)
    aggregated = add_running_aggregates(
        intervals,
        keys,
        ["begin", id_column],
        before={"_latest_end": running_max(when(is_valid, col("end")))},
        after={"_next_begin": running_min(when(is_valid, col("begin")))},
    )
    nearest_gap = least(
        col("begin") - col("_latest_end"), col("_next_begin") - col("end")
    )
    return aggregated.select(
        *intervals.columns, (is_valid & is_true(nearest_gap <= max_gap)).alias(name)
    )


def count_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` to ``points``, counting the intervals that contain the minute ``at``.

    If ``intervals`` has a ``weight`` column, the weights are summed instead.
    """
    weight = col("weight") if "weight" in intervals.columns else lit(1)
    deltas = array(
        struct(col("begin").alias("at"), weight.alias("_step")),
        struct((col("end") + 1).alias("at"), (-weight).alias("_step")),
    )
    boundary_events = intervals.filter(_can_be_within_gap(keys, 0)).select(
        *keys, inline(deltas), *_sweep_event_columns(intervals)
    )
    aggregated = add_running_aggregates(
        union_all([points.withColumn("_asks", lit(True)), boundary_events]),
        keys,
        ["at", "_asks"],
        before={name: total("_step")},
    )
    return aggregated.filter("_asks").select(*points.columns, name)


def count_nearby_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    name: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add the column ``name`` to ``probes``, counting the ``intervals`` within ``max_gap``.

    The count is the number of intervals that start by the probe's end, minus the number that end
    before its begin. ``probes`` must not contain duplicate rows.
    """

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"stack(2, begin, false, end + {max_gap}, true) AS (_at, _ends)"
        )

    # Break ties within a minute: interval starts first, then probes, then interval ends.
    boundary_events = (
        explode_endpoints(intervals.filter(_can_be_within_gap(keys, max_gap)))
        .groupBy(*keys, "_at", expr("if(_ends, 1, -1)").alias("_order"))
        .agg(
            count_if(~col("_ends")).alias("_opens"), count_if("_ends").alias("_closes")
        )
    )
    aggregated = add_running_aggregates(
        checkpoint(
            union_all(
                [
                    explode_endpoints(probes).withColumn("_order", lit(0)),
                    boundary_events,
                ]
            )
        ),
        keys,
        ["_at", "_order"],
        before={"_begun": total("_opens"), "_over": total("_closes")},
    )
    signed_count = when(
        _can_be_within_gap(keys, max_gap), expr("if(_ends, _begun, -_over)")
    ).otherwise(0)
    return (
        aggregated.filter("_order = 0")
        .groupBy(*probes.columns)
        .agg(F.sum(signed_count).alias(name))
    )
