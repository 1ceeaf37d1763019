"""Near-duplicate detection using SetSketch LSH, with matches verified on the full shingle sets.

1. Sketch each text and choose one representative per distinct shingle set.
2. Hash bands of registers to assign the representatives to LSH buckets.
3. Pick each bucket's hub, the member with the most collisions. Compare each document with the two
   hubs it collides with most often, which connects a tight cluster of any size with linear work.
4. In buckets that still span several components, compare members of different components in tiles.
   Where that would be superlinear, as with shared boilerplate or a loose cluster, first split the
   bucket by rare shingles, which provably never separates a matching pair.

Each comparison first estimates a likelihood from the registers and then, unless that rules out a
match, computes the exact similarity. Buckets are never capped or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfshift.llm.memory import release_spare_memory, small_arrow_batches
from shelfshift.llm.setsketch import REGISTER_DTYPE, SetSketch
from shelfshift.llm.text import (
    BATCH_BYTES,
    BATCH_ROWS,
    SHINGLE_WORDS,
    map_texts,
    null_to_empty,
    shingle_sets,
    iter_batch_slices,
    struct_array,
)
from shelfshift.operators.components import EDGES_PER_TASK, connected_components
from shelfshift.operators.joins import broadcast_if_small, lookup_join
from shelfshift.session import ScratchWorkspace, measured, scratch_table, get_task_count

_UNBOUNDED_SIZE = 1 << 62
_MAX_HUB_ATTEMPTS = 2
_ID_BYTES = 16
_PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    ``max_miss`` is the probability that a pair exactly at the threshold shares no LSH band; it drops
    sharply for more similar pairs. The last three settings partition the work and do not affect recall.
    A bucket with more than ``max_outsiders`` members outside its largest component is ``crowded``.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = SHINGLE_WORDS
    sketch: SetSketch = SetSketch()
    max_miss: float = 2e-6
    max_outsiders: int = 2
    tile_rows: int = 256
    edges_per_task: int = EDGES_PER_TASK


def near_duplicate_groups(
    docs: DataFrame, linking: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that document.

    A text that is null or has no words has no shingles and no matches. Rows that share an id count as
    one document with several texts and get the same component. A row with a null id matches nothing,
    has a null component and is kept. Empty input gives empty output; other columns are ignored.
    """
    with ScratchWorkspace(docs.sparkSession) as workspace, small_arrow_batches(
        docs.sparkSession
    ):
        sketches = docs.select("doc_id", _sketch("text", linking).alias("sketch"))
        sketches = workspace.table(sketches.select("doc_id", "sketch.*"))
        eligible = sketches.filter("doc_id IS NOT NULL AND size > 0")
        unique_sets = workspace.table(
            eligible.groupBy("digest", "size", "registers").agg(
                F.min("doc_id").alias("id")
            )
        )
        exact_matches = lookup_join(
            eligible.select("doc_id", "digest"),
            unique_sets.select("digest", "id"),
            "digest",
        )
        edges = _SimilaritySearch(docs, unique_sets, linking, workspace).links()
        edges = edges.unionByName(exact_matches.selectExpr("id AS a", "doc_id AS b"))

        labels = workspace.table(connected_components(edges, linking.edges_per_task))
        min_ids = labels.groupBy("component").agg(F.min("node").alias("first"))
        groups = lookup_join(labels, min_ids, "component").select("node", "first")
        labeled = lookup_join(
            sketches.select("doc_id", "size"), groups, {"doc_id": "node"}
        )
        return scratch_table(
            labeled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(first, doc_id) AS component_id",
                "first IS NULL OR first = doc_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, linking: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each near-duplicate group.

    Ties on that id are broken by the lowest row hash. All rows with a null id are kept.
    """
    duplicates = near_duplicate_groups(docs, linking).groupBy("doc_id", "kept").count()
    duplicates, (num_duplicates, num_tied) = measured(
        scratch_table,
        duplicates.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        array(F.count("*"), count_if("kept")),
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = lookup_join(
        rows,
        broadcast_if_small(duplicates, num_duplicates * _ID_BYTES),
        "doc_id",
        "anti",
    )
    if num_tied:
        tied_ids = broadcast_if_small(duplicates.filter("kept"), num_tied * _ID_BYTES)
        canonical = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduped = deduped.unionByName(
            lookup_join(rows, tied_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(canonical)
        )
    return deduped.select("row.*")


class _SimilaritySearch:
    """Similarity self-join over ``unique_sets``, which has one row per distinct shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        unique_sets: DataFrame,
        linking: NearDuplicateConfig,
        workspace: ScratchWorkspace,
    ):
        self.linking = linking
        self.work = workspace
        self.tasks = get_task_count(docs.sparkSession)
        bands = unique_sets.select(
            "id", explode(_lsh_buckets("registers", linking)).alias("bucket")
        )
        shared_buckets, count = workspace.counted(
            bands.groupBy("bucket").count().filter("count > 1")
        )
        shared_buckets = broadcast_if_small(shared_buckets, 2 * count * _ID_BYTES)
        self.members = workspace.table(
            lookup_join(bands, shared_buckets, "bucket", "inner")
        )
        self.reach, count = workspace.counted(
            self.members.groupBy("id").agg(F.sum("count").alias("reach"))
        )

        # Only documents that share a bucket are compared, so filter out the rest before shuffling.
        candidate_ids = broadcast_if_small(self.reach.select("id"), count * _ID_BYTES)
        sketches = unique_sets.select("id", struct("size", "registers").alias("value"))
        texts = docs.selectExpr("doc_id AS id", "text AS value")
        self.sketches = workspace.table(
            lookup_join(sketches, candidate_ids, "id", "semi")
        )
        self.texts = workspace.table(
            lookup_join(texts, candidate_ids, "id", "semi").distinct()
        )

    def links(self) -> DataFrame:
        """Return enough verified edges ``(a, b)`` to connect every matching pair that shares a bucket."""
        hub = F.max(struct("reach", "id")).alias("hub")
        hubs = lookup_join(self.members, self.reach, "id").groupBy("bucket").agg(hub)
        hub_window = Window.partitionBy("id").orderBy(desc("count"), desc("hub"))
        hub_pairs = (
            lookup_join(self.members, hubs, "bucket")
            .filter("id != hub.id")
            .groupBy("id", "hub")
            .count()
            .withColumn("place", row_number().over(hub_window))
            .filter(col("place") <= _MAX_HUB_ATTEMPTS)
            .selectExpr("hub.id AS a", "id AS b")
        )
        hub_pairs = self._with_values(self.work.table(hub_pairs), self.sketches)
        hub_edges = self._confirmed(
            hub_pairs.filter(_is_candidate_pair("of_a", "of_b", self.linking))
        )

        labels = self.work.table(
            connected_components(hub_edges, self.linking.edges_per_task)
        )
        labeled = lookup_join(self.members, labels, {"id": "node"}).selectExpr(
            "bucket",
            "id",
            "coalesce(component, id) AS label",
            f"{_UNBOUNDED_SIZE}L AS largest_partner",
        )
        unresolved, num_crowded = self._unsettled(self.work.table(labeled))
        if num_crowded:
            crowded_docs = self.work.table(
                unresolved.filter("crowded").select("id", "label").distinct()
            )
            rebucketed, _ = self._unsettled(self._by_rare_shingles(crowded_docs))
            # Rebucketing covers all pairs within crowded_docs, so keep only buckets with other members.
            remaining_buckets = (
                lookup_join(unresolved, crowded_docs, "id", "anti")
                .select("bucket")
                .distinct()
            )
            unresolved = lookup_join(
                unresolved, remaining_buckets, "bucket", "semi"
            ).unionByName(rebucketed)
        return hub_edges.unionByName(self._confirmed(self._likely_in_tiles(unresolved)))

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        pairs, num_pairs = self.work.counted(pairs.select("a", "b").distinct())
        if not num_pairs:
            return pairs
        matches = self._with_values(pairs, self.texts).filter(
            _is_near_duplicate("of_a", "of_b", self.linking)
        )
        return self.work.table(matches.select("a", "b"))

    def _with_values(self, pairs: DataFrame, values: DataFrame) -> DataFrame:
        """Join the ``value`` for both sides of each pair, as ``of_a`` and ``of_b``.

        To avoid skew, hot join keys are salted (``lane``) and their values are replicated per salt.
        """
        num_salts = ceil(F.count("*") / self.linking.tile_rows).alias("lanes")
        endpoints = pairs.select(explode(array("a", "b")).alias("id"))
        hot_keys, num_hot_keys = self.work.counted(
            endpoints.groupBy("id").agg(num_salts).filter("lanes > 1")
        )
        hot_keys = broadcast_if_small(hot_keys, num_hot_keys * _ID_BYTES)
        replicated_values = lookup_join(values, hot_keys, "id").selectExpr(
            "id", "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane", "value"
        )
        for side in ("a", "b"):
            salt = expr("pmod(xxhash64(a, b), coalesce(lanes, 1)) AS lane")
            salted_pairs = lookup_join(pairs, hot_keys, {side: "id"}).select(
                *pairs.columns, salt
            )
            pairs = lookup_join(
                salted_pairs, replicated_values, {side: "id", "lane": "lane"}, "inner"
            )
            pairs = pairs.drop("lane").withColumnRenamed("value", f"of_{side}")
        return pairs

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of buckets with multiple labels, and how many are in ``crowded`` buckets.

        ``main`` is a bucket's most frequent label, and ``outsiders`` counts members with other labels.
        """
        buckets = (
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("members"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                F.max(struct("count", "label"))["label"].alias("main"),
            )
            .filter("outsiders > 0")
            .withColumn("crowded", col("outsiders") > self.linking.max_outsiders)
        )
        unresolved = lookup_join(members, buckets, "bucket", "inner")
        return measured(self.work.table, unresolved, count_if("crowded"))

    def _by_rare_shingles(self, crowded_docs: DataFrame) -> DataFrame:
        """Rebucket documents by shingle, using the positional filter of Xiao et al. (2008).

        Shingles that occur under only one label cannot contribute to a cross-label match. The others
        are ordered from rare to common. If a shingle is the first that two documents share, their
        overlap is at most the suffix length (``rest``), which bounds the size of any matching set
        (``largest_partner``). A document enters a shingle's bucket only if a match is still possible.
        """
        shingle_words = self.linking.shingle_words
        threshold = self.linking.threshold

        def hash_shingles(texts: list[str]) -> pa.Array:
            hashes, offsets = shingle_sets(texts, shingle_words)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )

        texts = lookup_join(self.texts, crowded_docs, "id", "inner")
        shingle_hashes = map_texts("value", hash_shingles, "array<long>").alias("list")
        shingles = self.work.table(
            texts.select("id", "label", xxhash64("value").alias("text"), shingle_hashes)
        )
        shingles = shingles.selectExpr(
            "id", "label", "text", "size(list) AS size", "explode(list) AS bucket"
        )
        shingle_stats = F.count("*").alias("spread"), (
            F.min("label") < F.max("label")
        ).alias("mixed")
        shared_shingles = shingles.groupBy("bucket").agg(*shingle_stats).filter("mixed")

        frequency_window = Window.partitionBy("id", "text").orderBy(
            desc("spread"), desc("bucket")
        )
        numerator = threshold.numerator
        denominator = threshold.denominator
        entries = self.work.table(
            lookup_join(shingles, shared_shingles, "bucket", "inner")
            .withColumn("rest", row_number().over(frequency_window).cast("long"))
            .filter(_meets_threshold(col("rest"), col("size").cast("long"), threshold))
            .withColumn(
                "largest_partner",
                expr(f"rest * {numerator + denominator} DIV {numerator} - size"),
            )
            .select("bucket", "id", "label", "size", "largest_partner")
        )
        size_bounds = entries.groupBy("bucket").agg(
            F.min("size").alias("smallest"), F.max("largest_partner").alias("largest")
        )
        within_bounds = expr("smallest <= largest_partner AND size <= largest")
        return self.work.table(
            lookup_join(entries, size_bounds, "bucket", "semi", within_bounds).drop(
                "size"
            )
        )

    def _likely_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return the cross-label candidate pairs that pass the sketch comparison.

        Each tile compares about ``tile_rows`` of a bucket's ``outsiders`` with as many of its members.
        """
        members = lookup_join(members, self.sketches, "id", "inner")

        def count_blocks(count_col: str) -> Column:
            return ceil(col(count_col) / self.linking.tile_rows)

        def assign_tiles(
            count_col: str, other_count_col: str, is_outsider: bool
        ) -> Column:
            block = pmod(xxhash64("id"), count_blocks(count_col))

            def build_assignment(other_block: Column) -> Column:
                row, column = (
                    (block, other_block) if is_outsider else (other_block, block)
                )
                return struct(
                    (row * count_blocks("members") + column).alias("tile"), side
                )

            side = lit(is_outsider).alias("is_outsider")
            return transform(
                sequence(lit(0), count_blocks(other_count_col) - 1), build_assignment
            )

        member_tiles = assign_tiles("members", "outsiders", False)
        all_tiles = concat(member_tiles, assign_tiles("outsiders", "members", True))
        assignments = members.select(
            "*",
            inline(
                when(col("label") == col("main"), member_tiles).otherwise(all_tiles)
            ),
        )
        is_main = (col("label") == col("main")).alias("is_main")
        entry = struct(
            "id", "label", is_main, "is_outsider", "largest_partner", "value.*"
        )
        tiles = (
            assignments.repartition(self.tasks, "bucket", "tile")
            .groupBy("bucket", "tile")
            .agg(collect_list(entry).alias("entries"))
        )
        return tiles.select("entries").mapInArrow(
            _make_tile_comparator(self.linking), "a long, b long"
        )


def _meets_threshold(intersection, union, threshold: Fraction):
    return intersection * threshold.denominator >= union * threshold.numerator


def _sketch(text: str, linking: NearDuplicateConfig) -> Column:
    def compute_sketches(texts: list[str]) -> pa.StructArray:
        hashes, offsets = shingle_sets(texts, linking.shingle_words)
        return struct_array(
            size=np.diff(offsets),
            digest=[
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            ],
            registers=[
                row.tobytes() for row in linking.sketch.of_sets(hashes, offsets)
            ],
        )

    return map_texts(
        text, compute_sketches, "size long, digest binary, registers binary"
    )


def _lsh_buckets(registers: str, linking: NearDuplicateConfig) -> Column:
    band_width = linking.sketch.band_width(float(linking.threshold), linking.max_miss)
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    bands = range(linking.sketch.registers // band_width)
    hashes = (
        f"xxhash64({i}, substring({registers}, {i * band_bytes + 1}, {band_bytes}))"
        for i in bands
    )
    return expr(f"array({', '.join(hashes)})")


def _unpack_sketches(
    sketches: pa.StructArray, sketch: SetSketch
) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(sketches.field("registers").to_pylist())
    registers = np.frombuffer(data, REGISTER_DTYPE).reshape(-1, sketch.registers)
    return registers, np.array(sketches.field("size"))


def _is_candidate_pair(
    left_col: str, right_col: str, linking: NearDuplicateConfig
) -> Column:
    def compare_sketches(left: pa.Array, right: pa.Array) -> pa.Array:
        (a, a_size), (b, b_size) = _unpack_sketches(
            left, linking.sketch
        ), _unpack_sketches(right, linking.sketch)
        comparison = linking.sketch.compare(a, b, a_size, b_size)
        return pa.array(comparison.may_reach(float(linking.threshold)))

    return arrow_udf(compare_sketches, "boolean")(left_col, right_col)


def _is_near_duplicate(
    left_col: str, right_col: str, linking: NearDuplicateConfig
) -> Column:
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        sizes = pc.add(pc.binary_length(left), pc.binary_length(right))
        for batch_slice in iter_batch_slices(sizes, 2 * BATCH_BYTES, BATCH_ROWS):
            pairs = list(
                zip(left[batch_slice].to_pylist(), right[batch_slice].to_pylist())
            )
            texts = list({text for pair in pairs for text in pair})
            hashes, offsets = shingle_sets(texts, linking.shingle_words)
            shingles = dict(zip(texts, np.split(hashes, offsets[1:-1])))
            for a, b in pairs:
                intersection = len(
                    np.intersect1d(shingles[a], shingles[b], assume_unique=True)
                )
                union = len(shingles[a]) + len(shingles[b]) - intersection
                results.append(
                    intersection > 0
                    and _meets_threshold(intersection, union, linking.threshold)
                )
        release_spare_memory()
        return pa.array(results, pa.bool_())

    return arrow_udf(verify_pairs, "boolean")(
        null_to_empty(left_col), null_to_empty(right_col)
    )


def _make_tile_comparator(linking: NearDuplicateConfig):
    sketch = linking.sketch
    threshold = float(linking.threshold)
    # Prefilter at six standard deviations below the expected number of equal registers for a pair
    # at the threshold. The likelihood test is stricter.
    stddev = math.sqrt(sketch.registers * threshold * (1 - threshold))
    min_equal_registers = sketch.registers * threshold - 6 * stddev

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["entries"].values
            registers, sizes = _unpack_sketches(entries, sketch)
            ids = np.array(entries.field("id"))
            for a, b in _iter_candidate_pairs(
                batch["entries"], registers, min_equal_registers
            ):
                comparison = sketch.compare(
                    registers[a], registers[b], sizes[a], sizes[b]
                )
                is_candidate = comparison.may_reach(threshold)
                low, high = np.sort(
                    [ids[a[is_candidate]], ids[b[is_candidate]]], axis=0
                ).astype(np.int64)
                yield pa.record_batch({"a": low, "b": high})
        release_spare_memory()

    return compare_tiles


def _iter_candidate_pairs(
    tiles: pa.ListArray, registers: np.ndarray, min_equal_registers: float
) -> Iterator[np.ndarray]:
    """Yield batches of candidate index pairs for entries in the same tile with different labels."""
    labels, is_main, is_outsider, sizes, max_match_sizes = (
        np.array(tiles.values.field(name))
        for name in ("label", "is_main", "is_outsider", "size", "largest_partner")
    )
    pairs = []
    for start, stop in pairwise(tiles.offsets.to_pylist()):
        members = start + np.flatnonzero(~is_outsider[start:stop])
        for i in start + np.flatnonzero(is_outsider[start:stop]):
            within_bounds = (sizes[members] <= max_match_sizes[i]) & (
                sizes[i] <= max_match_sizes[members]
            )
            # A pair of non-main entries appears twice, so emit it only from the lower label's side.
            candidates = members[
                within_bounds & (is_main[members] | (labels[members] > labels[i]))
            ]
            equal_counts = (registers[candidates] == registers[i]).sum(
                axis=1, dtype=np.uint16
            )
            pairs += [(i, j) for j in candidates[equal_counts >= min_equal_registers]]
            if len(pairs) >= _PAIRS_PER_BATCH:
                yield np.transpose(pairs)
                pairs = []
    if pairs:
        yield np.transpose(pairs)
