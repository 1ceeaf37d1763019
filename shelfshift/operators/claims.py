"""First-come, first-served conflict resolution for atomic requests on shared resources.

A request is identified by its ``turn``, an integer sequence number. It makes *claims*, each on a
span ``low..high`` of a ``resource``. A claim that ``needs`` its span fails if an earlier granted
request ``takes`` an overlapping one. A request is granted if none of its claims fails. A rejected
request takes nothing, so it blocks no other request.

The result is the same as processing the requests sequentially, however long the conflict chains
are. It is computed in passes:

1. A join drops the claims that have no potential conflict, which is nearly all of them.
2. The rest are partitioned, in turn order, into blocks of bounded size. Each block is resolved
   sequentially in its own task; only requests that depend on an earlier block stay pending.
3. A join rejects the pending requests blocked by a granted one. The others go into the next pass.

Each pass resolves at least the whole first block and the head of every chain.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from shelfshift.functions.clock import MINUTES_PER_DAY, as_column, to_period_index
from shelfshift.operators.joins import lookup_join, flag_key_exists, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.session import checkpoint, measured, scratch_table

CLAIMS_PER_TASK = 200_000
SPAN_COLUMNS = ["resource", "low", "high"]

_CLAIM_COLUMNS = ["turn", *SPAN_COLUMNS, "needs", "takes"]
_CELL_MINUTES = 2 * MINUTES_PER_DAY
_MAX_CELLS = 128


def resource(*parts: Column | str) -> Column:
    """Build a composite resource key from columns, of which only the last may be free text.

    The key is null if any part is null, and claims on a null resource are ignored.
    """
    return concat(*(concat(as_column(part).cast("string"), lit("/")) for part in parts))


def build_resource_claims(
    df: DataFrame,
    resource_key: Column,
    needs: Column | bool = True,
    takes: Column | bool = True,
) -> DataFrame:
    """Build one claim per row on an entire resource, such as a unique key."""
    return df.withColumns(
        {
            "resource": resource_key,
            "low": lit(0),
            "high": lit(0),
            "needs": lit(needs),
            "takes": lit(takes),
        }
    )


def build_interval_claims(
    df: DataFrame,
    resource_key: Column,
    start: Column,
    end: Column,
    needs: Column | bool = True,
    takes: Column | bool = True,
) -> DataFrame:
    """Build claims on a resource's minutes ``start..end`` (inclusive), split into two-day cells."""
    cells = sequence(
        to_period_index(start, _CELL_MINUTES), to_period_index(end, _CELL_MINUTES)
    )
    claims = _clip_to_cell(
        df.withColumn("_cell", explode(cells)), resource_key, start, end
    )
    return claims.withColumns({"needs": lit(needs), "takes": lit(takes)})


def build_sparse_interval_claims(intervals: DataFrame) -> DataFrame:
    """Build claims like :func:`build_interval_claims`, for intervals of any length.

    The input must hold all competing intervals, with columns ``name``, ``first``, ``last``,
    ``needs`` and ``takes``. Any overlap includes the start of the later interval, so a long
    interval is expanded only into cells where some interval starts.
    """
    resource_key = col("name")
    start = col("first")
    end = col("last")
    is_long = end - start > _MAX_CELLS * _CELL_MINUTES
    intervals, long_count = measured(
        checkpoint, intervals.filter(start <= end), count_if(is_long)
    )
    claims = build_interval_claims(
        intervals.filter(~is_long), resource_key, start, end, col("needs"), col("takes")
    )
    if long_count:
        start_cells = intervals.select(
            resource_key, to_period_index(start, _CELL_MINUTES).alias("_cell")
        ).distinct()
        covers_cell = col("_cell").between(
            to_period_index(start, _CELL_MINUTES), to_period_index(end, _CELL_MINUTES)
        )
        covered_cells = lookup_join(
            intervals.filter(is_long), start_cells, "name", "inner", covers_cell
        )
        claims = claims.unionByName(
            _clip_to_cell(covered_cells, resource_key, start, end)
        )
    return claims.drop("name", "first", "last")


def first_cell_resource(resource_key: Column) -> Column:
    """Return the resource that :func:`build_sparse_interval_claims` gives this key at minute 0."""
    return resource(resource_key, lit(0))


def _clip_to_cell(
    df: DataFrame, resource_key: Column, start: Column, end: Column
) -> DataFrame:
    cell_start = col("_cell") * _CELL_MINUTES
    return df.withColumns(
        {
            "resource": resource(resource_key, "_cell"),
            "low": greatest(start - cell_start, lit(0)).cast("int"),
            "high": least(end - cell_start, lit(_CELL_MINUTES - 1)).cast("int"),
        }
    ).drop("_cell")


def failed_claims(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the failed claims with all their columns. Requests with none are granted."""
    contested, claim_count = measured(
        checkpoint, _find_contested_claims(claims), count("*")
    )
    if not claim_count:
        return contested
    unresolved = contested.select(*_CLAIM_COLUMNS)
    granted = []
    while claim_count > claims_per_task:
        decisions = checkpoint(
            _walk_blocks(_assign_blocks(unresolved, claims_per_task))
        )
        granted.append(decisions.filter("granted"))
        blocked = _find_blocked_claims(
            unresolved, _filter_claims_by_requests(unresolved, granted[-1]), "turn"
        )
        pending = checkpoint(
            _exclude_requests_with_claims(decisions.filter("granted IS NULL"), blocked)
        )
        unresolved, claim_count = measured(
            scratch_table,
            _find_contested_claims(_filter_claims_by_requests(unresolved, pending)),
            count("*"),
        )
        # Pending requests with no remaining conflicts are also granted.
        granted.append(_exclude_requests_with_claims(pending, unresolved))
    last_block = unresolved.withColumns({"block": lit(0), "waits": lit(False)})
    granted.append(_walk_blocks(last_block).filter("granted"))
    all_granted = union_all(requests.select("turn") for requests in granted)
    return _find_blocked_claims(
        contested, _filter_claims_by_requests(contested, all_granted), "turn"
    )


def _filter_claims_by_requests(claims: DataFrame, requests: DataFrame) -> DataFrame:
    return lookup_join(claims, requests, "turn", "semi")


def _exclude_requests_with_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the requests that have no row in ``claims``."""
    return requests.join(claims.select("turn").distinct(), "turn", "anti")


def _spans(claims: DataFrame, order_column: str) -> DataFrame:
    """Aggregate each span to the lowest ``order_column`` that takes it and highest that needs it.

    The number of distinct spans per resource is bounded regardless of the number of claims.
    """
    return claims.groupBy(
        "resource", col("low").alias("_low"), col("high").alias("_high")
    ).agg(
        F.min(when(col("takes"), col(order_column))).alias("_first_taker"),
        F.max(when(col("needs"), col(order_column))).alias("_last_needer"),
    )


def _filter_overlapping(
    claims: DataFrame, spans: DataFrame, condition: str
) -> DataFrame:
    overlap = expr(f"low <= _high AND _low <= high AND ({condition})")
    return lookup_join(claims, spans, "resource", "semi", overlap)


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that could fail or cause another claim to fail."""
    conflict_condition = (
        "needs AND _first_taker < turn OR takes AND turn < _last_needer"
    )
    return _filter_overlapping(claims, _spans(claims, "turn"), conflict_condition)


def _find_blocked_claims(
    claims: DataFrame, competing_claims: DataFrame, order_column: str
) -> DataFrame:
    """Return the claims that need a span taken by a competing claim earlier in ``order_column``."""
    return _filter_overlapping(
        claims,
        _spans(competing_claims, order_column),
        f"needs AND _first_taker < {order_column}",
    )


def _assign_blocks(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Assign each claim a ``block`` and set ``waits`` if its request depends on an earlier block.

    A request too large for a task gets its own block. It has no conflicts within that block, so
    its claims are replaced with a single placeholder.
    """
    requests = (
        add_row_numbers(claims, _CLAIM_COLUMNS, "place", start=0)
        .groupBy("turn")
        .agg(
            F.min("place").alias("place"), (count("*") > claims_per_task).alias("alone")
        )
    )
    block = 2 * floor(col("place") / claims_per_task) + col("alone").cast("int")
    requests = checkpoint(requests.select("turn", block.alias("block"), "alone"))
    assigned_claims = lookup_join(claims, requests, "turn", "inner")
    dependent_requests = (
        _find_blocked_claims(assigned_claims, assigned_claims, "block")
        .select("turn")
        .distinct()
    )
    requests = checkpoint(
        flag_key_exists(requests, dependent_requests, "turn", "waits")
    )
    placeholders = build_resource_claims(
        requests.filter("alone"), lit(""), needs=False, takes=False
    )
    return union_all(
        [
            lookup_join(claims, requests.filter("NOT alone"), "turn", "inner"),
            placeholders,
        ]
    )


def _walk_blocks(claims: DataFrame) -> DataFrame:
    """Compute ``granted`` for each request, leaving it null if it depends on an earlier block."""

    def resolve_block(block: pd.DataFrame) -> pd.DataFrame:
        granted_masks = defaultdict(int)
        pending_masks = defaultdict(int)
        decisions = []
        sorted_claims = block.sort_values("turn").itertuples(index=False)
        for (turn, waits), request_claims in groupby(
            sorted_claims, attrgetter("turn", "waits")
        ):
            claim_masks = [
                (claim, (2 << claim.high) - (1 << claim.low))
                for claim in request_claims
            ]
            needed_masks = [
                (claim.resource, mask) for claim, mask in claim_masks if claim.needs
            ]
            if any(granted_masks[key] & mask for key, mask in needed_masks):
                decisions.append((turn, False))
                continue
            is_pending = waits or any(
                pending_masks[key] & mask for key, mask in needed_masks
            )
            decisions.append((turn, None if is_pending else True))
            for claim, mask in claim_masks:
                if claim.takes:
                    (pending_masks if is_pending else granted_masks)[
                        claim.resource
                    ] |= mask
        return pd.DataFrame(decisions, columns=["turn", "granted"])

    blocks = claims.select("block", "waits", *_CLAIM_COLUMNS).groupBy("block")
    return blocks.applyInPandas(resolve_block, "turn bigint, granted boolean")
