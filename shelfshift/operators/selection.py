"""Interval scheduling: select a maximum set of non-overlapping intervals for each key.

The greedy earliest-end-first algorithm is optimal. It is sequential, but an interval's successor
depends only on its end, so all successors can be precomputed in one sweep and then traversed with
pointer doubling. The number of iterations is logarithmic in the chain length, and no key has to be
processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from shelfshift.operators.joins import is_true, lookup_join, flag_key_exists, union_all
from shelfshift.operators.ordered import (
    running_max,
    running_min,
    add_running_aggregates,
)
from shelfshift.session import checkpoint, measured, scratch_table


def select_non_overlapping(
    intervals: DataFrame, keys: Sequence[str], id_column: str, tolerance: int
) -> DataFrame:
    """Return the ``keys`` and ``id_column`` of a maximum set of non-overlapping intervals per key.

    Selected intervals are more than ``tolerance`` apart; see :mod:`.intervals` for conventions.
    Keys and bounds must be non-null, with ``begin <= end``. Ties on ``end`` are broken by the
    shortest interval, then the lowest id.
    """
    best = F.min(struct((-col("begin")).alias("earliness"), id_column)).alias("best")
    slots = intervals.groupBy(*keys, "end").agg(best)
    slots = checkpoint(
        slots.selectExpr(*keys, "end", "-best.earliness begin", f"best.{id_column}")
    )
    # An interval that conflicts with no earlier-ending interval is always selected.
    with_previous_end = add_running_aggregates(
        slots, keys, ["end"], before={"_previous": running_max("end")}
    )
    is_always_selected = ~is_true(col("begin") - col("_previous") <= tolerance)
    slots = checkpoint(
        with_previous_end.withColumn("sure", is_always_selected).drop("_previous")
    )

    reachable = _find_reachable_slots(_find_successors(slots, keys, tolerance), keys)
    flagged = flag_key_exists(slots, reachable, [*keys, "end"], "followed")
    return flagged.filter("sure OR followed").select(*keys, id_column)


def _find_successors(
    slots: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Return the end of each slot's successor as ``next``, skipping successors flagged ``sure``."""
    candidates = slots.selectExpr(
        *keys, "begin AS at", "false AS asks", "struct(end, sure) AS offer"
    )
    probes = slots.selectExpr(
        *keys, f"end + {tolerance} AS at", "true AS asks", "end", "sure"
    )
    with_successor = add_running_aggregates(
        union_all([candidates, probes]),
        keys,
        ["at", "asks"],
        after={"first": running_min("offer")},
    )
    steps = with_successor.filter("asks AND NOT first.sure")
    return steps.selectExpr(*keys, "end", "first.end AS next", "sure AS chosen")


def _find_reachable_slots(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``end`` of all slots reachable from ``chosen`` slots via ``steps``.

    Each iteration marks the successors of the slots selected so far, then doubles the pointers.
    """
    successor_keys = {**dict(zip(keys, keys)), "next": "end"}
    reachable_dfs = []
    while True:
        steps, selected_count = measured(scratch_table, steps, count_if("chosen"))
        reachable_dfs.append(steps.filter("chosen").selectExpr(*keys, "next AS end"))
        if not selected_count:
            return union_all(reachable_dfs)
        doubled = lookup_join(
            steps,
            steps.selectExpr(*keys, "end", "next AS further"),
            successor_keys,
            "inner",
        )
        steps = flag_key_exists(
            doubled, reachable_dfs[-1], [*keys, "end"], "reached"
        ).selectExpr(*keys, "end", "further AS next", "chosen OR reached AS chosen")
