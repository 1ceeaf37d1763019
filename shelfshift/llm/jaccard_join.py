"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Count shingles across all documents. Most documents have a prefix made only of unique shingles
   and are pruned here. Identical shingle sets are deduplicated to one representative.
2. Index the remaining sets by their prefix signatures: single shingles where these are rare, and
   combinations where they are frequent. See :mod:`shelfshift.llm.combinations`.
3. Verify each set against the best candidates (hubs) in its signature buckets. This connects a
   cluster of near-duplicates of any size with linear work.
4. Where a bucket still spans several components, verify the sets outside its largest component
   against all members that pass the size and positional filters.

Sets are shuffled to tiles of bounded size, once per tile. For :func:`jaccard_groups`, a tile
returns only a spanning forest of its matches. :func:`jaccard_pairs` skips step 3 and returns all
matches. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfshift.llm.arrays import (
    lengths_to_offsets,
    mix_hash64,
    run_start_mask,
    spanning_forest_edges,
    explode_indices,
)
from shelfshift.llm.combinations import compute_signatures
from shelfshift.llm.overlaps import SetIndex
from shelfshift.llm.text import (
    map_texts,
    null_to_empty,
    shingle_sets,
    iter_batch_slices,
    struct_array,
)
from shelfshift.operators.components import EDGES_PER_TASK, connected_components
from shelfshift.operators.joins import broadcast_if_small, lookup_join, union_all
from shelfshift.operators.skew import salted_join
from shelfshift.session import ScratchWorkspace, measured, scratch_table, get_task_count

_ID_BYTES = 16
_MAX_HUB_ATTEMPTS = 2
_COUNT_BATCH_BYTES = 1 << 21
_COUNT_BATCH_ROWS = 1 << 14
# Fixed cost per set, added to its shingle count to bound the number of sets in a tile.
_SET_WEIGHT = 1024
_PAIR_SCHEMA = "a binary, b binary, n_shared long"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Jaccard join settings. The first two define a match; the rest only affect partitioning.

    Shingles that occur in more sets than the first of ``class_limits`` are indexed in pairs, and
    those above the second in triples. A task holds about ``task_shingles`` shingles from each side.
    """

    threshold: Fraction = Fraction(85, 100)
    shingle_words: int = 4
    class_limits: tuple[int, ...] = (16, 1024)
    task_shingles: int = 1 << 20
    edges_per_task: int = EDGES_PER_TASK

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def reaches(self, intersection, union):
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def jaccard_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the minimum id in the connected component, and ``group_size`` is its number
    of ids. Texts of any length are compared in full, using 64-bit shingle hashes. The threshold is
    inclusive.

    A text that is null or has no words has no shingles and no matches. Rows that share an id are
    treated as one document with several texts and get the same group. A row with a null id has no
    matches and a null group. Empty input returns no rows; other columns are ignored.
    """
    with ScratchWorkspace(docs.sparkSession) as workspace:
        corpus = _Corpus(docs, config, workspace)
        edges = lookup_join(corpus.linkable.drop("size"), corpus.firsts, "digest")
        edges = edges.selectExpr("first a", "doc_id b")
        if search := corpus.search():
            edges = edges.union(search.links())

        labels = workspace.table(connected_components(edges, config.edges_per_task))
        aggregates = F.min("node").alias("least"), F.count("*").alias("n")
        groups = lookup_join(
            labels, labels.groupBy("component").agg(*aggregates), "component"
        )
        return scratch_table(
            lookup_join(corpus.described, groups, {"doc_id": "node"}).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(least, doc_id) AS component_id",
                "coalesce(n, 1) AS group_size",
            )
        )


class JaccardPairs(NamedTuple):
    """Matches between equivalence classes of identical shingle sets, and each class's documents.

    ``members`` has ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other
    documents in the row's own class and in matching classes. ``pairs`` has ``class_a`` and
    ``class_b``, their minimum ids ``doc_a <= doc_b``, ``n_shared`` shingles and the ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> JaccardPairs:
    """Return each matching pair of distinct shingle sets once, without expanding exact duplicates.

    A cluster of near-duplicates has quadratically many pairs; if only membership matters, use
    :func:`jaccard_groups`. A class id is a digest of its shingle set, so it is stable across runs.

    Every row appears in ``members``, including duplicates. A row with a null id or no words has a
    null class and no matches. An id with several distinct sets counts as a document in each class.
    Texts are compared in full, empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    with ScratchWorkspace(spark) as workspace:
        corpus = _Corpus(docs, config, workspace)
        aggregates = F.min("doc_id").alias("doc"), count_distinct("doc_id").alias("n")
        classes = workspace.table(
            corpus.linkable.groupBy("digest", "size").agg(*aggregates)
        )
        search = corpus.search()
        pairs = search.pairs() if search else spark.createDataFrame([], _PAIR_SCHEMA)
        for side in "ab":
            pairs = lookup_join(
                pairs,
                classes.toDF(side, f"size_{side}", f"doc_{side}", f"n_{side}"),
                side,
            )
        stack_expr = "stack(2, a, b, doc_a, doc_b, n_b, b, a, doc_b, doc_a, n_a)"
        symmetric_pairs = workspace.table(pairs).selectExpr(
            f"{stack_expr} AS (digest, other, doc_a, doc_b, n)",
            "n_shared",
            "n_shared / (size_a + size_b - n_shared) AS similarity",
        )
        match_counts = (
            union_all([classes, symmetric_pairs])
            .groupBy("digest")
            .agg(F.sum("n").alias("n"))
        )
        members = lookup_join(
            corpus.described, match_counts, "digest", where=isnotnull("doc_id")
        )
        members = members.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(n > 0, hex(digest), NULL) AS class_id",
            "coalesce(n - 1, 0) AS n_links",
        )
        pairs = symmetric_pairs.filter(
            "doc_a < doc_b OR doc_a = doc_b AND digest < other"
        ).selectExpr(
            "hex(digest) class_a",
            "hex(other) class_b",
            "doc_a",
            "doc_b",
            "n_shared",
            "similarity",
        )
        return JaccardPairs(scratch_table(members), scratch_table(pairs))


class _Corpus:
    """The size and digest of each row's shingle set, and the minimum id (``first``) per set."""

    def __init__(
        self, docs: DataFrame, config: JaccardJoinConfig, workspace: ScratchWorkspace
    ):
        self.join, self.work = config, workspace
        self.docs = docs.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        set_summaries = _shingle_documents(
            self.docs, config, "size long, digest binary"
        )
        self.described, self.total = measured(
            workspace.table, set_summaries, zeroifnull(F.sum("size"))
        )
        self.linkable = self.described.filter("doc_id IS NOT NULL AND size > 0")
        classes = self.linkable.groupBy("digest", "size")
        self.firsts = workspace.table(classes.agg(F.min("doc_id").alias("first")))

    def search(self) -> _SimilaritySearch | None:
        """Build a search over the sets with enough shared shingles to match, if there are any."""
        config, workspace = self.join, self.work
        unique_counts = _count_unique_shingles(
            self.docs.dropna(subset="doc_id"), config, self.total
        )
        by_doc = union_all(
            [self.linkable, unique_counts.selectExpr("doc_id", "-n AS size")]
        ).groupBy("doc_id")
        sets = lookup_join(
            self.firsts, by_doc.agg(F.sum("size").alias("shared")), {"first": "doc_id"}
        )
        candidates = sets.filter(config.reaches(col("shared"), col("size")))
        candidates, count = workspace.counted(
            candidates.selectExpr("first AS doc_id").distinct()
        )
        texts = lookup_join(
            self.docs,
            broadcast_if_small(candidates, count * _ID_BYTES),
            "doc_id",
            "semi",
        )
        return _SimilaritySearch(texts.distinct(), config, workspace) if count else None


def _shingle_documents(
    docs: DataFrame, config: JaccardJoinConfig, fields: str
) -> DataFrame:
    """Return ``doc_id`` and the given ``fields`` of each shingle set: size, digest or shingles."""
    field_names = [field.split()[0] for field in fields.split(",")]

    def shingle_batch(texts: list[str]) -> pa.StructArray:
        hashes, offsets = shingle_sets(texts, config.shingle_words)
        values = {
            "size": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ],
            "shingles": _to_list_array(hashes.view(np.int64), offsets),
        }
        return struct_array(**{name: values[name] for name in field_names})

    sets = docs.select("doc_id", map_texts("text", shingle_batch, fields).alias("set"))
    return sets.select("doc_id", "set.*")


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def _singleton_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that occur exactly once. ``values`` must be sorted."""
    run_starts = run_start_mask(values)
    return run_starts & np.roll(run_starts, -1)


def _partition_by_hash(
    hashes: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``columns`` into one row per non-empty ``shard``, with a list per column."""
    shard_ids = ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    used_shards, sizes = np.unique(shard_ids[order], return_counts=True)
    lists = {
        name: _to_list_array(values[order], lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": used_shards.astype(np.int64), **lists})


def _count_unique_shingles(
    docs: DataFrame, config: JaccardJoinConfig, total_shingles: int
) -> DataFrame:
    """Return, per ``doc_id``, a lower bound ``n`` on the number of shingles found in no other row.

    This is the only step that shuffles every shingle, so hashes are truncated to 32 bits, and both
    hashes and counts are packed into arrays. A hash collision only makes shingles appear shared.
    Each batch emits a shingle at most twice, so a passage common to many documents causes no skew.
    """
    num_shards = 1 + total_shingles // config.task_shingles

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                pc.binary_length(batch["text"]), _COUNT_BATCH_BYTES, _COUNT_BATCH_ROWS
            ):
                hashes, offsets = shingle_sets(
                    batch["text"][chunk].to_pylist(), config.shingle_words
                )
                doc_ids = np.repeat(
                    np.asarray(batch["doc_id"][chunk]), np.diff(offsets)
                )
                order = np.argsort(hashes)
                run_starts = run_start_mask(hashes[order])
                emit_mask = np.zeros(len(order), bool)
                emit_mask[order] = run_starts | np.roll(run_starts, 1)
                hashes = hashes[emit_mask]
                yield _partition_by_hash(
                    hashes,
                    num_shards,
                    marks=hashes.astype(np.int32),
                    owners=doc_ids[emit_mask],
                )

    def count_singletons(shard: pa.Table) -> pa.Table:
        hashes = _flatten_lists(shard["marks"])
        order = np.argsort(hashes)
        doc_ids = _flatten_lists(shard["owners"])[order[_singleton_mask(hashes[order])]]
        doc_ids, counts = np.unique(doc_ids, return_counts=True)
        return pa.table(
            _partition_by_hash(
                mix_hash64(doc_ids), num_shards, owners=doc_ids, counts=counts
            )
        )

    def sum_counts(shard: pa.Table) -> pa.Table:
        doc_ids, inverse = np.unique(
            _flatten_lists(shard["owners"]), return_inverse=True
        )
        counts = np.bincount(inverse, _flatten_lists(shard["counts"])).astype(np.int64)
        return pa.table({"doc_id": doc_ids, "n": counts})

    return (
        docs.mapInArrow(
            partition_shingles, "shard long, marks array<int>, owners array<long>"
        )
        .groupBy("shard")
        .applyInArrow(
            count_singletons, "shard long, owners array<long>, counts array<long>"
        )
        .groupBy("shard")
        .applyInArrow(sum_counts, "doc_id long, n long")
    )


class _SimilaritySearch:
    """Similarity search over ``texts``. Each shingle set is assigned a surrogate key, ``id``."""

    def __init__(
        self, texts: DataFrame, config: JaccardJoinConfig, workspace: ScratchWorkspace
    ):
        self.join = config
        self.work = workspace
        self.tasks = get_task_count(texts.sparkSession)
        sets = _shingle_documents(
            texts, config, "size long, digest binary, shingles array<long>"
        )
        self.sets = workspace.table(
            sets.withColumn("id", monotonically_increasing_id())
        )
        self.index = workspace.table(self._signatures())

    def links(self) -> DataFrame:
        """Return enough verified edges between document ids to connect every matching pair."""
        hubs = self.work.table(self._hubs())
        labelled_sets = self.sets.withColumn("label", col("doc_id"))
        build_side = hubs.selectExpr("hub AS block", "hub AS id").distinct()
        hub_edges = self._verified(
            labelled_sets, build_side, hubs.selectExpr("hub AS block", "id")
        )

        labels = self.work.table(
            connected_components(hub_edges, self.join.edges_per_task)
        )
        clustered_sets = lookup_join(self.sets, labels, {"doc_id": "node"})
        clustered_sets = clustered_sets.withColumn(
            "label", coalesce("component", "doc_id")
        )
        members, count = self.work.counted(
            self._unsettled(clustered_sets.select("id", "label"))
        )
        if not count:
            return hub_edges
        build_side, probe_side = self._meetings(
            members.filter("is_outsider"), members, hubs
        )
        return hub_edges.union(self._verified(clustered_sets, build_side, probe_side))

    def pairs(self) -> DataFrame:
        """Return the digests ``a < b`` and shared shingle count of every matching pair of sets."""
        config = self.join

        def verify_tile(tile: pa.Table) -> pa.Table:
            a, b, n_shared = _find_similar_pairs(tile, config)
            return pa.table([a, b, n_shared], ["a", "b", "n_shared"]).filter(a < b)

        labelled_sets = self.sets.withColumn("label", col("id"))
        members = self.work.table(self._unsettled(labelled_sets.select("id", "label")))
        tiles = self._tiles(
            labelled_sets, *self._meetings(members, members, self._hubs())
        )
        pairs = tiles.applyInArrow(verify_tile, "a long, b long, n_shared long")
        for side in "ab":
            pairs = lookup_join(
                pairs, self.sets.selectExpr(f"id {side}", f"digest of_{side}"), side
            )
        pairs = pairs.selectExpr(
            "least(of_a, of_b) a", "greatest(of_a, of_b) b", "n_shared"
        )
        return pairs.filter("a != b").distinct()

    def _meetings(
        self, build_entries: DataFrame, members: DataFrame, hubs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign blocks to ``build_entries`` and their probe-side candidates in ``members``."""
        build_side = self.work.table(self._blocks(build_entries, hubs))
        size_bounds = (
            lookup_join(build_entries, build_side, "id")
            .groupBy("signature", "block")
            .agg(*_size_bound_aggregates())
        )
        probe_side = salted_join(
            members, self.work.table(size_bounds), ["signature"]
        ).filter(_passes_size_filter())
        return build_side, probe_side.select("block", "id").distinct()

    def _signatures(self) -> DataFrame:
        """Return each set's signatures and the maximum size each can match, ``largest_partner``."""
        threshold = self.join.threshold
        class_limits = self.join.class_limits
        numerator = threshold.numerator
        denominator = threshold.denominator

        def generate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_batch_slices(
                    pc.list_value_length(batch["tokens"]), 1 << 19, _COUNT_BATCH_ROWS
                ):
                    ids, sizes = np.asarray(batch["id"][chunk]), np.asarray(
                        batch["size"][chunk]
                    )
                    lists = (
                        batch[name][chunk].to_numpy(False)
                        for name in ("tokens", "counts")
                    )
                    signatures, max_overlaps = zip(
                        *(
                            compute_signatures(
                                tokens, counts, size, threshold, class_limits
                            )
                            for tokens, counts, size in zip(*lists, sizes.tolist())
                        )
                    )
                    set_indices = explode_indices(
                        np.array([len(sigs) for sigs in signatures])
                    )[0]
                    max_sizes = (
                        np.concatenate(max_overlaps)
                        * (numerator + denominator)
                        // numerator
                        - sizes[set_indices]
                    )
                    columns = [
                        np.concatenate(signatures),
                        ids[set_indices],
                        sizes[set_indices],
                        max_sizes,
                    ]
                    yield pa.record_batch(
                        columns, ["signature", "id", "size", "largest_partner"]
                    )

        tokens = self.sets.select("id", "size", explode("shingles").alias("token"))
        counts = tokens.groupBy("token").count().filter("count > 1")
        return (
            lookup_join(tokens, counts, "token", "inner")
            .groupBy("id", "size")
            .agg(collect_list(struct("token", "count")).alias("shared"))
            .filter(self.join.reaches(F.size("shared").cast("long"), col("size")))
            .selectExpr(
                "id", "size", "shared.token AS tokens", "shared.count AS counts"
            )
            .mapInArrow(
                generate_signatures,
                "signature long, id long, size long, largest_partner long",
            )
        )

    def _hubs(self) -> DataFrame:
        """Return each set's most frequent hubs. A bucket's ``hub`` has the most size slack."""
        slack = col("largest_partner") - col("size")
        best_member = F.max(struct(slack, "id", "size", "largest_partner")).alias(
            "best"
        )
        hubs = (
            self.index.groupBy("signature")
            .agg(best_member, F.count("*").alias("members"))
            .filter("members > 1")
            .selectExpr(
                "signature",
                "best.id hub",
                "best.size smallest",
                "best.largest_partner largest",
            )
        )
        frequency_window = Window.partitionBy("id").orderBy(desc("count"), "hub")
        return (
            lookup_join(
                self.index,
                hubs,
                "signature",
                "inner",
                _passes_size_filter() & expr("id != hub"),
            )
            .groupBy("id", "hub")
            .count()
            .withColumn("place", row_number().over(frequency_window))
            .filter(col("place") <= _MAX_HUB_ATTEMPTS)
        )

    def _unsettled(self, labels: DataFrame) -> DataFrame:
        """Return the index entries that could still connect two components.

        ``is_outsider`` flags entries whose label is not the most common one in their bucket.
        """
        members = lookup_join(self.index, labels, "id")
        buckets = (
            members.groupBy("signature", "label")
            .agg(F.count("*").alias("count"), *_size_bound_aggregates())
            .groupBy("signature")
            .agg(
                F.max(struct("count", "label"))["label"].alias("main"),
                F.count("*").alias("labels"),
                *_size_bound_aggregates("smallest", "largest"),
            )
            .filter("labels > 1")
        )
        return lookup_join(
            members, buckets, "signature", "inner", _passes_size_filter()
        ).selectExpr(*self.index.columns, "label != main AS is_outsider")

    def _blocks(self, build_entries: DataFrame, hubs: DataFrame) -> DataFrame:
        """Assign each set a ``block`` by hub, since sets with the same hub share most candidates."""
        sets = build_entries.select("id", "size").distinct()
        sets = lookup_join(sets, hubs.filter("place = 1").select("id", "hub"), "id")
        sets = sets.withColumn("hub", coalesce("hub", "id"))
        with_salt_counts = lookup_join(sets, self._lanes(sets, "hub"), "hub")
        salt = pmod(xxhash64(lit("block"), "id"), "lanes")
        return with_salt_counts.select(xxhash64("hub", salt).alias("block"), "id")

    def _lanes(self, sets: DataFrame, key: str) -> DataFrame:
        """Return how many salts (``lanes``) each ``key`` needs for its sets to fit into tasks."""
        task_load = F.sum(col("size") + _SET_WEIGHT) / self.join.task_shingles
        return sets.groupBy(key).agg(
            least(ceil(task_load), F.count("*")).alias("lanes")
        )

    def _verified(
        self, sets: DataFrame, build_side: DataFrame, probe_side: DataFrame
    ) -> DataFrame:
        """Compare the build and probe sides of each block and return edges between labels."""
        config = self.join

        def verify_tile(tile: pa.Table) -> pa.Table:
            return pa.table(
                list(spanning_forest_edges(*_find_similar_pairs(tile, config)[:2])),
                ["a", "b"],
            )

        tiles = self._tiles(sets, build_side, probe_side)
        return self.work.table(tiles.applyInArrow(verify_tile, "a long, b long"))

    def _tiles(
        self, sets: DataFrame, build_side: DataFrame, probe_side: DataFrame
    ) -> GroupedData:
        """Group sets into bounded tiles: a block's full build side and part of its probe side."""
        probe_side = self.work.table(
            lookup_join(probe_side, self.sets.select("id", "size"), "id")
        )
        salt_counts = self._lanes(probe_side, "block")
        assignments = [
            lookup_join(probe_side, salt_counts, "block").selectExpr(
                "block", "id", "pmod(xxhash64(id), lanes) AS lane", "false AS is_host"
            ),
            lookup_join(build_side, salt_counts, "block", "inner").selectExpr(
                "block",
                "id",
                "explode(sequence(0L, lanes - 1)) AS lane",
                "true AS is_host",
            ),
        ]
        tiled_sets = lookup_join(
            union_all(assignments), sets.select("id", "label", "size", "shingles"), "id"
        )
        return tiled_sets.repartition(self.tasks, "block", "lane").groupBy(
            "block", "lane"
        )


def _find_similar_pairs(
    tile: pa.Table, config: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe label, build label and shared shingle count of each match in a tile."""
    sides = [tile.filter(pc.field("is_host") == is_build) for is_build in (False, True)]
    sizes = [np.asarray(side["size"]) for side in sides]
    probe_sets, build_sets = (
        (explode_indices(size)[0], _flatten_lists(side["shingles"]), len(size))
        for side, size in zip(sides, sizes)
    )
    n_shared = SetIndex(*build_sets).overlaps(*probe_sets)
    matches = np.nonzero(config.reaches(n_shared, np.add.outer(*sizes) - n_shared))
    return (
        *(np.asarray(side["label"])[indices] for side, indices in zip(sides, matches)),
        n_shared[matches],
    )


def _size_bound_aggregates(
    size_col: str = "size", max_size_col: str = "largest_partner"
) -> list[Column]:
    return [F.min(size_col).alias("smallest"), F.max(max_size_col).alias("largest")]


def _passes_size_filter() -> Column:
    """Check that an entry is compatible with the size bounds from :func:`_size_bound_aggregates`."""
    return expr("smallest <= largest_partner AND size <= largest")
