"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all per-document sampling rates that give each source its target token count, entropy balancing
(Hainmueller, 2012) picks those closest in relative entropy to a uniform rate of 1. They have the form
``min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source, so resampling
mostly affects a source's long documents and retains as many distinct documents as possible.

Per-source state stays in a DataFrame, and only scalars are collected to the driver. Fitting
reads only ids and sizes, and applying the result does not shuffle the documents unless the
sources table is too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfshift.llm.text import WORD_PATTERN, null_to_empty
from shelfshift.operators.joins import is_true, lookup_join
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.session import ScratchWorkspace, measured, scratch_table

_TOLERANCE = 1e-5
_SOURCES_PER_TASK = 200_000
# A tilt at which every sampling rate underflows to exactly 0.
_ZERO_RATE_TILT = -1000.0


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def _source_key(source: Column) -> Column:
    """Build a non-null join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), source), lit("1")).alias("key")


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into a ``source_size`` per ``source``. Null sources form their own group."""
    return doc_sizes.groupBy("source").agg(
        zeroifnull(F.sum("size")).alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    keyed = sources.select("source", "source_size", _source_key(col("source")))
    weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
    numbered = add_row_numbers(keyed, ["key"], "place", start=0)
    return numbered.select("source", "source_size", weight.alias("weight"))


def compute_capped_targets(
    sources: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``budget_ratio`` times the total size.

    Targets are capped at ``max_copies`` times the source size. The excess is redistributed to the
    other sources by weight, iterating until none exceeds its cap. A null weight is treated as 0.
    """
    weight = zeroifnull("weight")
    cap = col("source_size") * max_copies
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (cap <= weight * scale) & (weight > 0)
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, weight * scale).cast("double")
            )
        scale = (budget_ratio * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


@dataclass(frozen=True)
class _Sampler:
    """Sampling expressions over a row's ``doc_id``, ``size`` and its source's ``tilt``."""

    max_copies: int
    seed: int

    @property
    def rate(self) -> Column:
        return least(exp(col("tilt") * col("size")), lit(float(self.max_copies)))

    @property
    def turn(self) -> Column:
        """The row's Pareto sampling score (Rosén, 1997); lower scores get an extra copy first.

        Negative with probability equal to the rate's fractional part, and null for an integer rate.
        """
        bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "size"), 12)
        uniform = (bits + 0.5) / 2.0**52
        fraction = self.rate % 1
        return log(uniform) - log1p(-uniform) - log(fraction) + log1p(-fraction)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``sources`` holds one row of sampling parameters per source."""

    sources: DataFrame
    draw: _Sampler

    def plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each input row with its source's size and target, sampling rate and copy count."""
        return self._decided(doc_sizes, col("size")).select(
            "doc_id", "row.source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged once per sampled copy."""
        copies = array_repeat(lit(True), col("copies"))
        return self._decided(docs, size).select("row", explode(copies)).select("row.*")

    def _decided(self, docs: DataFrame, size: Column) -> DataFrame:
        rows = docs.select(struct("*").alias("row"), *_keyed_columns(size))
        score = self.draw.turn
        round_up = is_true((score < col("cutoff")) | (score == col("top_up")))
        copies = floor(self.draw.rate).cast("int") + round_up.cast("int")
        joined = lookup_join(rows, self.sources, "key", "inner")
        return joined.withColumns({"rate": self.draw.rate, "copies": copies})


def _keyed_columns(size: Column) -> list[Column]:
    size = coalesce(size, lit(0)).cast("long").alias("size")
    return [col("doc_id"), _source_key(col("source")), size]


def fit_mixture(
    doc_sizes: DataFrame, targets: DataFrame, max_copies: int, seed: int = 0
) -> Mixture:
    """Fit a mixture that resamples each source in ``doc_sizes`` (doc_id, source, size) to its target.

    ``targets`` has ``source``, ``source_size`` and ``target``; sources missing from it are excluded.
    Both inputs are scanned several times, so materialize ``doc_sizes`` if it is computed from text.

    Each rate is rounded down or up, and a source misses its target by at most half of its longest
    document. The result depends on ids, sizes and the seed, not on row order. Rows with the same id
    (including null), source and size are all counted and get the same number of copies, so that bound
    treats them as one long document. A row whose size is 0 or null is sampled once. Empty input
    gives an empty mixture, and other columns are ignored.
    """
    rows = doc_sizes.select(*_keyed_columns(col("size")))
    sampler = _Sampler(max_copies, seed)
    with ScratchWorkspace(doc_sizes.sparkSession) as workspace:
        histogram, num_rows = measured(
            workspace.table, rows.groupBy("key", "size").count(), F.sum("count")
        )
        tilts = _solve_dual(histogram, targets, sampler, workspace)
        return Mixture(
            scratch_table(
                _fit_rounding_cutoffs(rows, num_rows or 0, tilts, sampler, workspace)
            ),
            sampler,
        )


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    sampler: _Sampler,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Solve for all tilts at once with Newton's method, using document counts by source and size.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal.
    Steps are taken on the log token count, which is nearly linear in the tilt. A step that leaves
    the interval bracketing the root falls back to bisection, which guarantees termination.
    """
    tilt = col("tilt")
    target = col("target")
    tokens = col("tokens")
    rate = sampler.rate
    max_tilt = math.log(sampler.max_copies) + 1
    is_capped = target >= col("source_size") * sampler.max_copies
    state, num_sources = workspace.counted(
        targets.select(
            _source_key(col("source")),
            "source_size",
            least(
                greatest(target, lit(0.0)), col("source_size") * sampler.max_copies
            ).alias("target"),
            when(is_capped, max_tilt)
            .when(target > 0, 0.0)
            .otherwise(_ZERO_RATE_TILT)
            .alias("tilt"),
            least(log(try_divide(target, "source_size")), lit(0.0)).alias("low"),
            lit(max_tilt).alias("high"),
        )
    )

    expected_tokens = col("count") * col("size") * rate
    curvature = F.sum(when(rate < sampler.max_copies, expected_tokens * col("size")))
    converged = F.abs(tokens - target) <= _TOLERANCE * greatest(target, lit(1.0))
    low = when(tokens < target, tilt).otherwise(col("low"))
    high = when(tokens > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide((log(target) - log(tokens)) * tokens, "curvature")
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    columns = state.columns
    num_unconverged = num_sources
    while num_unconverged:
        sums = (
            lookup_join(histogram, state, "key", "inner")
            .groupBy(*columns)
            .agg(F.sum(expected_tokens).alias("tokens"), curvature.alias("curvature"))
            .coalesce(1 + num_sources // _SOURCES_PER_TASK)
        )
        state, num_unconverged = measured(
            workspace.table, sums.withColumns(updates), count_if(~converged)
        )
    return state.select("key", "source_size", "target", "tilt")


def _fit_rounding_cutoffs(
    rows: DataFrame,
    num_rows: int,
    tilts: DataFrame,
    sampler: _Sampler,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Add the per-source ``cutoff`` and ``top_up`` that determine which rates are rounded up.

    Rows get an extra copy in score (``turn``) order until the next would overshoot the target. Then
    the remaining row that best closes the gap gets one. The cutoff is found in two passes, first across
    score bins and then within one bin, so a window partition holds about ``sqrt(num_rows)`` rows.
    """
    score_bin = floor(col("turn") * math.ceil(math.sqrt(num_rows + 1) / 16))
    scored = (
        lookup_join(rows, tilts, "key", "inner")
        .withColumns({"turn": sampler.turn, "sure": floor(sampler.rate) * col("size")})
        .withColumn("stretch", score_bin)
    )

    def find_first_overshoot(groups: DataFrame, order_col: str) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - col("size")
        gaps = groups.withColumn("gap", col("gap") - preceding_size)
        return gaps.filter("gap >= 0 AND gap < size").select("key", order_col, "gap")

    total_size = F.sum("size").alias("size")
    shortfall = col("target") - F.sum("sure").over(Window.partitionBy("key"))
    bins = (
        scored.groupBy("key", "target", "stretch")
        .agg(total_size, F.sum("sure").alias("sure"))
        .withColumn("gap", greatest(F.round(shortfall).cast("long"), lit(0)))
        .filter("stretch IS NOT NULL")
    )
    cutoff_bins = workspace.table(find_first_overshoot(bins, "stretch"))
    candidates = lookup_join(scored, cutoff_bins, ["key", "stretch"], "inner")
    cutoffs = find_first_overshoot(
        candidates.groupBy("key", "gap", "turn").agg(total_size), "turn"
    )
    cutoffs = workspace.table(cutoffs.withColumnRenamed("turn", "cutoff"))

    top_ups = (
        lookup_join(scored, cutoffs, "key", "inner")
        .filter("turn >= cutoff AND size < 2 * gap")
        .groupBy("key", "gap", "turn")
        .agg(total_size)
        .filter("size < 2 * gap")
        .groupBy("key")
        .agg(expr("min_by(turn, struct(abs(size - gap), turn)) AS top_up"))
    )
    source_params = tilts.join(cutoffs.drop("gap"), "key", "left").join(
        top_ups, "key", "left"
    )
    return source_params.withColumn("cutoff", coalesce("cutoff", lit(math.inf)))
