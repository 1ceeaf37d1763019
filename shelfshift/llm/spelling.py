"""Group spelling variants using the pivotal prefix filter (Deng, Li and Feng, 2014).

Two words are *neighbours* if their Levenshtein distance, measured in code points, is 1.

1. Bigrams are ranked by ascending frequency. A word's three rarest are its *prefix*, and dynamic
   programming selects the lowest-cost non-overlapping pair of those as its *pivots*.
2. One edit cannot affect both pivots. So of two neighbours, the one whose prefix ends at the lower
   rank has an intact pivot in the other's prefix.
3. The edit lies on one side of that pivot. Measured from the opposite end, the pivot has the same
   offset in both words, and all characters up to that end match. Together these form the index key.
4. Within each index bucket, pivots are joined to prefixes, and each candidate pair is verified.

There are few distinct bigrams, so buckets grow with the vocabulary. Oversized buckets are split
recursively by which half of the remaining characters contains the edit, which loses no matches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from shelfshift.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix_hash64,
    run_start_mask,
    explode_indices,
)
from shelfshift.llm.text import code_points, map_texts, struct_array
from shelfshift.operators.joins import broadcast_if_small, lookup_join, union_all
from shelfshift.session import ScratchWorkspace, measured, scratch_table, get_task_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
SHARD_ENTRIES = 100_000

_NUM_PIVOTS = 2
_PREFIX_LENGTH = 3
# An edit adds at most two new bigrams, which can shift a repeated bigram two places in sort order.
_PREFIX_LENGTH_WITH_TIES = _PREFIX_LENGTH + 2
_NUM_COUNTERS = 1 << 16
_MAX_PAIRED_PIVOTS = 4
_CODE_POINT_BITS = 21
_WORDS_PER_BATCH = 10_000
_ENTRY_COLUMNS = ["word", "last", "is_pivot", "span", "head", "tail"]


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z are lowercased, and texts are not truncated. Null or empty texts produce no rows, and
    input rows are not deduplicated. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's frequency and ``n_near`` its neighbour count. ``form`` is the most frequent
    neighbour, with ties broken by code point order, provided its count ``form_n`` is at least
    ``dominance * n``; otherwise both are null. ``root`` is the end of the chain of ``form`` links.

    Null words and other columns are ignored, word length is unbounded, and empty input returns no
    rows. ``shard_entries`` limits the work per task and does not affect the result.
    """
    if min_length <= _PREFIX_LENGTH or dominance <= 1:
        raise ValueError(
            f"min_length must exceed {_PREFIX_LENGTH}, and dominance must exceed 1"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    counts = counts.filter((length("word") >= min_length) & (col("n") >= min_count))
    with ScratchWorkspace(occurrences.sparkSession) as workspace:
        words = workspace.table(counts)
        pairs = workspace.table(
            _find_similar_pairs(words.select("word"), workspace, shard_entries)
        )
        edges = pairs.selectExpr("stack(2, a, b, b, a) AS (word, near)")
        best = F.min(struct((-col("n")).alias("rank"), "near", "n")).alias("best")
        neighbours = lookup_join(edges, words, {"near": "word"}).groupBy("word")
        neighbours = neighbours.agg(count("*").alias("n_near"), best)
        form = when(col("best.n") >= dominance * col("n"), col("best"))
        words = workspace.table(
            words.join(neighbours, "word", "left").select(
                "word",
                form["near"].alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                form["n"].alias("form_n"),
            )
        )
        with_roots = words.join(_resolve_roots(words, workspace), "word", "left")
        root = coalesce("root", "word").alias("root")
        return scratch_table(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _resolve_roots(words: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Resolve the ``root`` of each word with a non-null ``form`` by pointer jumping."""
    roots = words.dropna(subset="form").selectExpr("word", "form AS root")
    changed = True
    while changed:
        next_hops = lookup_join(roots, roots.toDF("word", "further"), {"root": "word"})
        next_hops, changed = measured(workspace.table, next_hops, count("further"))
        roots = next_hops.selectExpr("word", "coalesce(further, root) AS root")
    return roots


def _flatten_code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``words`` and the per-word offsets."""
    return code_points("".join(words)), lengths_to_offsets(
        [len(word) for word in words]
    )


def _extract_bigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram packed into an integer, its word index and its position in the word."""
    codes, offsets = _flatten_code_points(words)
    word_idx, position = explode_indices(np.diff(offsets) - 1)
    idx = offsets[word_idx] + position
    return (
        codes[idx].astype(np.int64) << _CODE_POINT_BITS | codes[idx + 1],
        word_idx,
        position,
    )


def _counter_index(bigrams: np.ndarray) -> np.ndarray:
    return (mix_hash64(bigrams) % np.uint64(_NUM_COUNTERS)).astype(np.int64)


def _count_bigrams(words: DataFrame) -> np.ndarray:
    """Count bigrams across all words in hashed counters, so memory is fixed for any alphabet."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams = _extract_bigrams(batch["word"].to_pylist())[0]
            counters, counts = np.unique(_counter_index(bigrams), return_counts=True)
            yield pa.record_batch({"counter": counters, "n": counts})

    totals = (
        words.mapInArrow(count_partition, "counter long, n long")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def choose_pivots(
    positions: np.ndarray, costs: np.ndarray, num_pivots: int = _NUM_PIVOTS
) -> np.ndarray:
    """Return a mask of the ``num_pivots`` non-overlapping bigrams of minimum total cost per row.

    ``min_cost[w, g]`` is the cost of the best partial selection whose rightmost bigram is ``g``.
    """
    may_precede = positions[:, None, :] + 2 <= positions[:, :, None]
    min_cost, predecessors = costs.astype(float), []
    for _ in range(num_pivots - 1):
        candidate_costs = np.where(may_precede, min_cost[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        min_cost = costs + candidate_costs.min(axis=2)

    rows = np.arange(len(positions))
    is_pivot = np.zeros(positions.shape, bool)
    bigram_idx = min_cost.argmin(axis=1)
    is_pivot[rows, bigram_idx] = True
    for predecessor in reversed(predecessors):
        bigram_idx = predecessor[rows, bigram_idx]
        is_pivot[rows, bigram_idx] = True
    return is_pivot


def _with_prefixes(words: DataFrame) -> DataFrame:
    """Add each word's ``prefix`` and ``last``, the frequency rank of its last prefix bigram."""
    counts = _count_bigrams(words)
    costs = np.sort(counts)
    ranks = counts.argsort(kind="stable").argsort().astype(np.int32)

    def compute_prefixes(batch: list[str]) -> pa.StructArray:
        bigrams, word_idx, bigram_idx = _extract_bigrams(batch)
        rank = ranks[_counter_index(bigrams)]
        order = np.argsort(word_idx * _NUM_COUNTERS + rank, kind="stable")
        rank = rank[order]
        position = bigram_idx[order].astype(np.int32)
        in_prefix = bigram_idx < _PREFIX_LENGTH
        last_rank = rank[bigram_idx == _PREFIX_LENGTH - 1]
        is_pivot = np.zeros(len(rank), bool)
        is_pivot[in_prefix] = choose_pivots(
            position[in_prefix].reshape(-1, _PREFIX_LENGTH),
            costs[rank[in_prefix]].reshape(-1, _PREFIX_LENGTH),
        ).ravel()
        selected = (bigram_idx < _PREFIX_LENGTH_WITH_TIES) & (
            rank <= last_rank[word_idx]
        )
        offsets = lengths_to_offsets(np.bincount(word_idx[selected])).astype(np.int32)
        prefix = struct_array(position=position[selected], is_pivot=is_pivot[selected])
        return struct_array(
            last=last_rank, prefix=pa.ListArray.from_arrays(offsets, prefix)
        )

    result_type = "last int, prefix array<struct<position int, is_pivot boolean>>"
    prefix_struct = map_texts(
        "word", compute_prefixes, result_type, max_rows=_WORDS_PER_BATCH
    )
    return words.select("word", prefix_struct.alias("chosen")).select(
        "word", "chosen.*"
    )


def _build_prefix_index(prefixes: DataFrame) -> DataFrame:
    """Build one index entry per prefix bigram, edit side and ``span`` (the longer word's length).

    A matching word must share the first ``head`` and the last ``tail`` characters.
    """
    sides_expr = "stack(2, position + 2, 0, 0, length(word) - position) AS (head, tail)"
    return (
        prefixes.selectExpr("word", "last", "inline(prefix)")
        .selectExpr("*", sides_expr)
        .selectExpr("*", "explode(array(length(word), length(word) + 1)) AS span")
        .filter("head + tail < span")
        .select(*_ENTRY_COLUMNS)
    )


def _assign_buckets(
    entries: DataFrame, workspace: ScratchWorkspace, max_entries: int
) -> DataFrame:
    """Assign each entry a ``bucket``, splitting buckets that are too large for one task."""
    bucket = expr("xxhash64(span, left(word, head), head, right(word, tail))")
    half = expr("int((span - head - tail) DIV 2)")
    split_expr = "stack(2, head + half, tail, head, span - head - half) AS (head, tail)"
    assigned = []
    while True:
        entries = entries.withColumns({"bucket": bucket, "half": half})
        sizes = entries.filter("half > 0").groupBy("bucket").count()
        oversized, num_oversized = workspace.counted(
            sizes.filter(col("count") > max_entries)
        )
        if not num_oversized:
            return union_all([*assigned, entries]).drop("half")
        oversized = broadcast_if_small(oversized, 16 * num_oversized)
        assigned.append(lookup_join(entries, oversized, "bucket", "anti"))
        skewed_entries = lookup_join(entries, oversized, "bucket", "semi")
        entries = workspace.table(
            skewed_entries.selectExpr(*_ENTRY_COLUMNS[:-2], split_expr)
        )


def _find_similar_pairs(
    words: DataFrame, workspace: ScratchWorkspace, shard_entries: int
) -> DataFrame:
    """Return the distinct word pairs at edit distance 1, as columns ``a`` and ``b``."""
    num_tasks = get_task_count(words.sparkSession)
    prefixes, num_bigrams = measured(
        workspace.table, _with_prefixes(words), zeroifnull(F.sum(size("prefix")))
    )
    shard = pmod("bucket", lit(max(num_tasks, 4 * num_bigrams // shard_entries)))
    return (
        _assign_buckets(_build_prefix_index(prefixes), workspace, shard_entries)
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_verified, "a string, b string")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _verified(entries: pa.Table) -> pa.Table:
    """Return the candidate pairs at edit distance 1, verified by comparing from both ends."""
    codes, offsets = _flatten_code_points(entries["word"].to_pylist())
    lengths, pairs = np.diff(offsets), []
    for a, b in _iter_candidate_pairs(entries, codes, offsets):
        min_len = np.minimum(lengths[a], lengths[b])
        (pair_idx, pos), starts = (
            explode_indices(min_len),
            lengths_to_offsets(min_len)[:-1],
        )
        leading = [codes[offsets[word_idx][pair_idx] + pos] for word_idx in (a, b)]
        trailing = [
            codes[(offsets[word_idx + 1] - min_len)[pair_idx] + pos]
            for word_idx in (a, b)
        ]
        first_diff = np.minimum.reduceat(
            np.where(np.equal(*leading), min_len[pair_idx], pos), starts
        )
        last_diff = np.maximum.reduceat(np.where(np.equal(*trailing), -1, pos), starts)
        is_match = np.where(
            lengths[a] == lengths[b], last_diff == first_diff, last_diff < first_diff
        )
        pairs.append(np.stack([a[is_match], b[is_match]]))
    return pa.table(
        [entries["word"].take(indices) for indices in np.hstack(pairs)], ["a", "b"]
    )


def _iter_candidate_pairs(
    entries: pa.Table, codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair pivots with the other entries in each complete bucket, splitting oversized buckets."""
    lengths = np.diff(offsets)
    rolling_hash = RollingHash(mix_hash64(codes))
    last, is_pivot, span, head, tail = (
        np.array(entries[name]) for name in _ENTRY_COLUMNS[1:]
    )
    entry, bucket = np.arange(len(lengths)), np.array(entries["bucket"]).view(np.uint64)
    while len(entry):
        order = np.lexsort((~is_pivot[entry], bucket))
        entry, bucket, head, tail = (
            entry[order],
            bucket[order],
            head[order],
            tail[order],
        )
        is_bucket_start = run_start_mask(bucket)
        starts = np.flatnonzero(is_bucket_start)
        bucket_idx = np.cumsum(is_bucket_start) - 1
        pivot_counts = np.add.reduceat(is_pivot[entry], starts, dtype=np.int64)[
            bucket_idx
        ]
        half = (span[entry] - head - tail) // 2
        oversized = (pivot_counts > _MAX_PAIRED_PIVOTS) & (half > 0)

        row_idx, pivot_idx = explode_indices(np.where(oversized, 0, pivot_counts))
        a = entry[starts[bucket_idx[row_idx]] + pivot_idx]
        b = entry[row_idx]
        valid = (
            (a != b)
            & (last[a] <= last[b])
            & (np.maximum(lengths[a], lengths[b]) == span[a])
        )
        yield a[valid], b[valid]

        entry, bucket, head, tail, half = (
            x[oversized] for x in (entry, bucket, head, tail, half)
        )
        remaining = span[entry] - head - tail - half
        head_hash = rolling_hash.of(offsets[entry] + head, half)
        tail_hash = rolling_hash.of(offsets[entry + 1] - tail - remaining, remaining)
        entry, bucket = np.tile(entry, 2), mix_hash64(
            np.r_[bucket + head_hash, bucket - tail_hash]
        )
        head, tail = np.r_[head + half, head], np.r_[tail, tail + remaining]
