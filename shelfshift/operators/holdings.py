"""First-come, first-served claim resolution where a write releases its row's earlier claims.

This extends :mod:`shelfshift.operators.claims` to updates and deletes. Every claim has a
``holder``, the row it is made for. A granted request first releases everything its holders acquired
earlier, so a rename frees the old name and moving a shift frees its old hours. A claim with neither
``needs`` nor ``takes`` set is only a release. The initial state is acquired at ``STORED_TURN``.

A ``needs`` claim is checked after that release, or before it if ``sees_own`` is set. With
``sees_peers``, it also conflicts with what other holders acquire in the same request. A claim that
is already ``blocked`` on input always fails.

A claim may be *conditional*: it applies only if all the whole resources listed in ``given`` are
held just before its request. This lets a write depend on whether a row exists at that point.

The result is equivalent to processing the requests sequentially:

1. A join drops claims that overlap no competing claim. These are the vast majority and cannot
   affect the result.
2. The rest form independent groups, which are partitioned by group and turn into bounded blocks.
3. Each block is replayed in its own task, starting from a *speculative* state of what earlier
   blocks granted. The outcomes seed the next iteration, which replays only the affected groups.

A chain of dependent requests therefore costs one pass per block rather than one per request.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelfshift.operators.claims import SPAN_COLUMNS
from shelfshift.operators.components import connected_components
from shelfshift.operators.joins import (
    all_not_null,
    lookup_join,
    flag_key_exists,
    union_all,
)
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.operators.pruning import BloomFilter
from shelfshift.session import (
    checkpoint,
    compressed_scratch_table,
    measured,
    scratch_table,
)

CLAIMS_PER_TASK = 200_000
STORED_TURN = -(2**63)
HOLDING_COLUMNS = ["turn", "holder", *SPAN_COLUMNS, "needs", "takes", "sees_own"]
OPTIONAL_COLUMNS = ["sees_peers", "blocked", "given"]

_FLAG_COLUMNS = ["needs", "takes", "sees_own", "sees_peers", "blocked", "asks"]
_DEFAULTS = {"low": 0, "high": 0, **dict.fromkeys(_FLAG_COLUMNS, False)}
_SCAN_COLUMNS = [*HOLDING_COLUMNS, *OPTIONAL_COLUMNS, "asks", "doomed", "claim_no"]


class ClaimResolution(NamedTuple):
    """The applicable claims that ``failed``, and the ``turn`` and ``resource`` of each
    condition that was ``met``."""

    failed: DataFrame
    met: DataFrame


def exists_before_turn() -> Column:
    """Return whether a row exists before ``turn``, or null if that depends on earlier outcomes.

    Reads the ``stored`` flag and the turns of the first attempted insert (``first_added``) and
    delete (``first_removed``). A claim only needs to be conditional where the result is null.
    """
    return expr(
        "if(stored, if(first_removed < turn, NULL, true), if(first_added < turn, NULL, false))"
    )


def resolve_claims(claims: DataFrame, doomed: DataFrame) -> ClaimResolution:
    """Resolve all requests. Failed claims keep all their columns. Null or missing flags are false.

    ``doomed`` lists turns that are already known to be rejected. They do not change state, but
    their claims are still checked for conflicts.
    """
    column_defaults = {name: lit(False) for name in _FLAG_COLUMNS} | {
        "given": lit(None).cast("array<string>")
    }
    df = claims.withColumns(
        {
            name: value
            for name, value in column_defaults.items()
            if name not in claims.columns
        }
    )
    df = flag_key_exists(
        df.fillna(_DEFAULTS), doomed.select("turn").distinct(), "turn", "doomed"
    )
    df = checkpoint(df)
    if "given" in claims.columns:
        df = union_all([df, _build_condition_probes(df)]).fillna(_DEFAULTS)
    numbered = _filter_relevant_claims(df).withColumn(
        "claim_no", monotonically_increasing_id()
    )
    df, claim_count = measured(checkpoint, numbered, count("*"))
    if claim_count > CLAIMS_PER_TASK:
        df = df.join(
            _find_conflicts_iteratively(_assign_blocks(df.select(*_SCAN_COLUMNS))),
            "claim_no",
            "semi",
        )
    elif claim_count:
        conflicts = _walk_blocks(df.selectExpr("*", "0 AS group", "0 AS block"))
        df = df.join(checkpoint(conflicts), "claim_no", "semi")
    return ClaimResolution(
        df.filter("NOT asks").select(*claims.columns),
        df.filter("asks").select("turn", "resource"),
    )


def failed_holdings(claims: DataFrame, doomed: DataFrame) -> DataFrame:
    """Return the failed claims from :func:`resolve_claims`."""
    return resolve_claims(claims, doomed).failed


def prune_uncontested_claims(claims: DataFrame) -> DataFrame:
    """Prune claims without changing the resolution. Useful when most resources are uncontested.

    A claim only matters if its resource is needed after being acquired, or by a peer in the same
    turn. A per-resource aggregation finds those resources, and Bloom filters select their claims
    during the scan. The other claims are reduced to their releases and conditions. ``claims`` is
    read several times and must include ``OPTIONAL_COLUMNS``.
    """
    conditions = claims.selectExpr(
        "turn", "explode(given) AS resource", "true AS needs"
    )
    resource_hash = xxhash64("resource")
    is_contested = expr(
        """min(turn) FILTER (WHERE takes) < max(turn) FILTER (WHERE needs)
           OR min(turn) FILTER (WHERE takes) = max(turn) FILTER (WHERE needs AND sees_peers)
              AND min(xxhash64(holder)) < max(xxhash64(holder))"""
    )
    by_resource = union_all([claims, conditions]).groupBy(resource_hash.alias("name"))
    contested = (
        by_resource.agg(is_contested.alias("contested"))
        .filter("contested")
        .select("name")
    )
    flagged = BloomFilter.of(contested).mark(claims, [resource_hash], "_contested")
    should_retain = expr("_contested OR blocked IS TRUE")
    retained = compressed_scratch_table(
        flagged.filter(should_retain).drop("_contested")
    )

    holder_bloom = BloomFilter.of(retained.filter("takes").select("holder"))
    uncontested = holder_bloom.mark(
        flagged.filter(~should_retain).select("turn", "holder", "given"),
        ["holder"],
        "_took",
    )
    releases = uncontested.filter("_took OR given IS NOT NULL").drop("_took").distinct()
    return union_all([retained, releases])


def _build_condition_probes(claims: DataFrame) -> DataFrame:
    """Build an ``asks`` probe per condition, which detects a held resource but rejects nothing."""
    conditions = claims.select(
        "turn", "doomed", explode("given").alias("resource")
    ).distinct()
    return conditions.selectExpr(
        "*",
        "concat('asks/', turn) AS holder",
        "true AS asks",
        "true AS needs",
        "true AS sees_own",
    )


def _filter_relevant_claims(claims: DataFrame) -> DataFrame:
    """Keep claims that could fail or cause a failure, plus releases for their holders' writes."""
    span_columns = ["resource", col("low").alias("_low"), col("high").alias("_high")]
    # Aggregate hashes, since aggregating the holder strings would make Spark sort all claims.
    holder_hash = xxhash64("holder")
    span_stats = claims.groupBy(*span_columns).agg(
        expr("min(turn) FILTER (WHERE takes AND NOT doomed) AS _first_taker"),
        expr("max(turn) FILTER (WHERE needs) AS _last_needer"),
        expr("min(turn) FILTER (WHERE takes) AS _first_bid"),
        expr("max(turn) FILTER (WHERE takes) AS _last_bid"),
        expr("min(turn) FILTER (WHERE needs AND sees_peers) AS _first_peer"),
        (bool_or("sees_own") | (F.min(holder_hash) < F.max(holder_hash))).alias(
            "_concerns_all"
        ),
        F.min(holder_hash).alias("_holder"),
    )
    may_conflict = expr("""blocked OR low <= _high AND _low <= high
           AND (needs AND _first_taker < turn OR takes AND NOT doomed AND turn < _last_needer
                OR needs AND sees_peers AND turn BETWEEN _first_bid AND _last_bid
                OR takes AND turn BETWEEN _first_peer AND _last_needer)
           AND (sees_own OR _concerns_all OR xxhash64(holder) != _holder)""")
    contested = lookup_join(claims, span_stats, "resource", "semi", may_conflict)
    holders = (
        contested.filter("takes").groupBy("holder").agg(F.min("turn").alias("_since"))
    )
    later_writes = lookup_join(claims, holders, "holder", "semi", expr("_since < turn"))
    releases = later_writes.select("turn", "holder", "doomed", "given").distinct()
    return union_all([contested, releases]).fillna(_DEFAULTS)


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Assign each claim a ``group`` and ``block``. ``alone`` flags requests too large for a task.

    A request links its claims into one group only if it is undecided or has conditions.
    """
    df = df.withColumn("node", xxhash64(lit("holder"), "holder"))
    linking_turns = df.filter("needs AND NOT doomed OR asks").select("turn").distinct()
    undecided = lookup_join(df, linking_turns, "turn", "semi")
    edges = union_all(
        source.select(col("node").alias("a"), xxhash64(lit(column), column).alias("b"))
        for source, column in (
            (df.filter(all_not_null("resource")), "resource"),
            (undecided, "turn"),
        )
    )
    grouped = lookup_join(df, connected_components(edges), "node")
    grouped = checkpoint(
        grouped.select(*_SCAN_COLUMNS, coalesce("component", "node").alias("group"))
    )
    numbered = add_row_numbers(grouped, ["group", "turn", "claim_no"], "place", start=0)
    is_oversized = count("*") > CLAIMS_PER_TASK
    block_id = 2 * floor(F.min("place") / CLAIMS_PER_TASK) + is_oversized.cast("int")
    requests = numbered.groupBy("group", "turn").agg(
        block_id.alias("block"), is_oversized.alias("alone")
    )
    return lookup_join(numbered.drop("place"), requests, ["group", "turn"])


def _find_conflicts_iteratively(df: DataFrame) -> DataFrame:
    """Iterate until convergence and return the ``claim_no`` of each conflicting claim.

    The speculative state records which claims are ``void`` and which take ``effect``. Initially,
    all claims are assumed to apply.
    """
    metrics = struct(count("given"), expr("count_if(alone AND sees_peers)"))
    df = df.selectExpr("*", "false AS void", "NOT doomed AS effect")
    (df, (conditional_count, oversized_peer_count)), unconverged_count, results = (
        measured(scratch_table, df, metrics),
        1,
        [],
    )
    while unconverged_count:
        conflicts = scratch_table(_run_conflict_pass(df).distinct())
        evaluated = flag_key_exists(df, conflicts, "claim_no", "hit").withColumn(
            "was_void", col("void")
        )
        if conditional_count:
            evaluated = scratch_table(_with_void_flag(evaluated.drop("void")))
        conflicts = evaluated.filter("hit AND NOT void")
        if oversized_peer_count:
            conflicts = conflicts.union(
                _find_intra_request_conflicts(evaluated.filter("alone AND NOT void"))
            )
        conflicts = scratch_table(conflicts.select("group", "turn", "claim_no", "asks"))

        rejected_turns = conflicts.filter("NOT asks").select("turn").distinct()
        evaluated = flag_key_exists(evaluated, rejected_turns, "turn", "refused")
        evaluated = evaluated.withColumn(
            "verdict", expr("NOT (refused OR doomed OR void)")
        )
        needs_replay = expr("""min(block) FILTER (WHERE verdict != effect) < max(block)
               OR bool_or(alone AND void != was_void)""")
        unconverged = (
            evaluated.groupBy("group")
            .agg(needs_replay.alias("misled"))
            .filter("misled")
        )
        unconverged, unconverged_count = measured(
            scratch_table, unconverged, count("*")
        )
        results.append(lookup_join(conflicts, unconverged, "group", "anti"))
        if unconverged_count:
            next_state = evaluated.withColumn("effect", col("verdict")).select(
                *df.columns
            )
            df = scratch_table(lookup_join(next_state, unconverged, "group", "semi"))
    return union_all(results)


def _with_void_flag(df: DataFrame) -> DataFrame:
    """Add ``void``, which flags claims with an unmet condition (one whose probe had no ``hit``)."""
    conditions = df.select("claim_no", "turn", explode("given").alias("resource"))
    met_conditions = df.filter("asks AND hit").select("turn", "resource")
    void_claims = (
        lookup_join(conditions, met_conditions, ["turn", "resource"], "anti")
        .select("claim_no")
        .distinct()
    )
    return flag_key_exists(df, void_claims, "claim_no", "void")


def _find_intra_request_conflicts(claims: DataFrame) -> DataFrame:
    """Find conflicts between claims of the same request, for requests too large to replay."""
    span_columns = [
        "turn",
        "resource",
        col("low").alias("_low"),
        col("high").alias("_high"),
    ]
    holder_bounds = F.min("holder").alias("_one"), F.max("holder").alias("_other")
    overlaps_other_holder = expr(
        "low <= _high AND _low <= high AND (holder != _one OR holder != _other)"
    )
    acquired_spans = claims.filter("takes").groupBy(*span_columns).agg(*holder_bounds)
    return lookup_join(
        claims.filter("needs AND sees_peers"),
        acquired_spans,
        span_columns[:2],
        "semi",
        overlaps_other_holder,
    )


def _run_conflict_pass(df: DataFrame) -> DataFrame:
    """Run one conflict detection pass over all blocks.

    A holder's existing claims are carried into the next block that writes to it and replayed with
    that block. Until then they are constant, so a join finds the conflicts with them.
    """
    holder_window = Window.partitionBy("holder").orderBy("block")
    preceding_window = holder_window.rowsBetween(Window.unboundedPreceding, -1)
    holder_blocks = checkpoint(
        df.groupBy("holder", "block")
        .agg(
            expr("max(turn) FILTER (WHERE effect) AS written"),
            bool_and("void").alias("idle"),
        )
        .withColumn("brought", F.max("written").over(preceding_window))
        .withColumn("_until", lead("block", default=2**62).over(holder_window))
        .withColumn("_outlasts", lead("idle").over(holder_window))
    )
    acquisitions = df.filter("takes AND effect").select(
        "group", "turn", "holder", *SPAN_COLUMNS, "takes"
    )

    def get_acquisitions_at(turn_expr: str) -> DataFrame:
        return lookup_join(
            holder_blocks.withColumn("turn", expr(turn_expr)),
            acquisitions,
            ["holder", "turn"],
            "inner",
        )

    held_spans = get_acquisitions_at("coalesce(written, brought)").selectExpr(
        "resource",
        "low AS _low",
        "high AS _high",
        "block AS _since",
        "_until",
        "_outlasts",
    )
    overlaps_held_span = expr(
        """low <= _high AND _low <= high AND _since < block
           AND (block < _until OR block = _until AND alone AND (sees_own OR _outlasts))"""
    )
    cross_block_conflicts = lookup_join(
        df.filter("needs"),
        held_spans.distinct(),
        "resource",
        "semi",
        overlaps_held_span,
    )
    blocked = checkpoint(
        cross_block_conflicts.union(df.filter("blocked")).select("claim_no").distinct()
    )
    replay_claims = flag_key_exists(
        df.filter("NOT alone").drop("blocked"), blocked, "claim_no", "blocked"
    )
    carried_claims = (
        get_acquisitions_at("brought")
        .filter("block % 2 = 0")
        .withColumn("claim_no", lit(-1))
    )
    return blocked.union(
        _walk_blocks(union_all([replay_claims, carried_claims]).fillna(False))
    )


def _walk_blocks(claims: DataFrame) -> DataFrame:
    """Replay each block's requests in turn order and return the ``claim_no`` of each conflict."""

    def replay_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        masks_by_resource = defaultdict(dict)
        claims_by_holder = defaultdict(list)
        conflict_ids = []

        def get_span_mask(claim) -> int:
            return (2 << claim.high) - (1 << claim.low)

        def has_conflict(claim, ignored_holder: str | None = None) -> bool:
            holder_masks = masks_by_resource[claim.resource].items()
            return claim.blocked or any(
                get_span_mask(claim) & mask
                for holder, mask in holder_masks
                if holder != ignored_holder
            )

        def set_holdings(holdings: dict[str, list]) -> None:
            for holder, acquisitions in holdings.items():
                for claim in claims_by_holder[holder]:
                    masks_by_resource[claim.resource].pop(holder, None)
                claims_by_holder[holder] = acquisitions
                for claim in acquisitions:
                    holder_masks = masks_by_resource[claim.resource]
                    holder_masks[holder] = holder_masks.get(holder, 0) | get_span_mask(
                        claim
                    )

        def resolve_request(request: list, doomed: bool) -> list:
            requirements = [claim for claim in request if claim.needs]
            old_holdings = {
                claim.holder: claims_by_holder[claim.holder] for claim in request
            }
            new_holdings = {holder: [] for holder in old_holdings}
            failed = [
                claim
                for claim in requirements
                if claim.sees_own and has_conflict(claim)
            ]
            set_holdings(new_holdings)
            failed += [
                claim
                for claim in requirements
                if not claim.sees_own and has_conflict(claim)
            ]
            for claim in request:
                if claim.takes:
                    new_holdings[claim.holder].append(claim)
            set_holdings(new_holdings)
            failed += [
                claim
                for claim in requirements
                if claim.sees_peers and has_conflict(claim, claim.holder)
            ]
            if failed or doomed:
                set_holdings(old_holdings)
            return failed

        sorted_claims = block_pdf.sort_values(["group", "turn"]).itertuples(index=False)
        for (*_, doomed), request in groupby(
            sorted_claims, attrgetter("group", "turn", "doomed")
        ):
            request = list(request)
            met_conditions = {
                claim.resource: claim
                for claim in request
                if claim.asks and has_conflict(claim)
            }
            applicable_claims = [
                claim
                for claim in request
                if not claim.asks
                and (
                    claim.given is None
                    or all(resource in met_conditions for resource in claim.given)
                )
            ]
            conflict_ids += [
                claim.claim_no
                for claim in [
                    *met_conditions.values(),
                    *resolve_request(applicable_claims, doomed),
                ]
            ]
        return pd.DataFrame({"claim_no": conflict_ids}, dtype="int64")

    blocks = claims.select("block", "group", *_SCAN_COLUMNS).groupBy("block")
    return blocks.applyInPandas(replay_block, "claim_no bigint")
