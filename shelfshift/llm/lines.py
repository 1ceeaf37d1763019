"""Line-level deduplication backed by an index that supports incremental adds and deletes.

A line's key is its 128-bit hash after stripping ASCII whitespace and lowercasing A-Z.
The index has three tables:

- ``references`` maps each key to the documents that contain it;
- ``counts`` stores each key's document frequency and its ``owner``, the largest of those doc ids;
- ``filters`` stores the common keys in cuckoo filters, one per shard.

The tables are layered, and the newest layer that contains a row takes precedence. Adding or removing
documents writes a delta layer with only their references, the counts of their keys, and the filters
in which a key became or stopped being common. Layers of similar size are compacted. During cleaning,
lines are prefiltered by their shard's filter, so only a few candidates are joined to the exact counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfshift.llm.cuckoo import CuckooFilter, FilterFullError
from shelfshift.llm.text import map_texts, null_to_empty, struct_array
from shelfshift.operators.joins import broadcast_if_small, lookup_join, union_all
from shelfshift.session import ScratchWorkspace, measured, scratch_table, get_task_count
from shelfshift.sources.outputs import Output

# The high 64 bits of a key select its shard; the low 64 bits are stored in that shard's filter.
_KEY_COLUMNS = ["high", "low"]
_TABLE_KEYS = {
    "references": [*_KEY_COLUMNS, "doc_id"],
    "counts": _KEY_COLUMNS,
    "filters": ["shards", "shard"],
}
_SETTINGS = ("min_chars", "min_docs", "shard_keys", "shards", "common")
_MIN_SHARDS = 16
_PROBES_PER_TASK = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


def _extract_line_keys(
    text_col: str,
    min_chars: int,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Column:
    """The ``line`` number and key of each line that is long enough and ``wanted``."""

    def hash_lines(texts: list[str]) -> pa.Array:
        positions, digests = [], []
        for text_index, text in enumerate(texts):
            for line_number, line in enumerate(
                map(bytes.strip, text.encode().lower().split(b"\n"))
            ):
                if len(line) >= 4 * min_chars or len(line.decode()) >= min_chars:
                    positions += text_index, line_number
                    digests.append(xxhash.xxh3_128_digest(line))
        text_indices, line_numbers = np.array(positions, np.int32).reshape(-1, 2).T
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        mask = predicate(high, low) if predicate else np.ones(len(high), bool)
        offsets = np.searchsorted(text_indices[mask], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        lines = struct_array(line=line_numbers[mask], high=high[mask], low=low[mask])
        return pa.ListArray.from_arrays(offsets, lines)

    return map_texts(
        text_col, hash_lines, "array<struct<line int, high long, low long>>", 1 << 22
    )


def _build_references(docs: DataFrame, min_chars: int) -> DataFrame:
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    lines = docs_with_id.select(
        "doc_id", _extract_line_keys("text", min_chars).alias("lines")
    )
    return (
        lines.select("doc_id", inline("lines"))
        .select(*_KEY_COLUMNS, "doc_id")
        .distinct()
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("docs"), F.max("doc_id").alias("owner")
    )


def _update_filter(key: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Update one shard's filter, rebuilding it from the exact keys if it is full."""
    low, was_common, is_common = (
        np.array(keys[name]) for name in ("low", "before", "now")
    )
    if not stored.num_rows:
        cuckoo = CuckooFilter.of(low[is_common])
    else:
        cuckoo = CuckooFilter(bytearray(stored["slots"][0].as_py()))
        cuckoo.remove(low[was_common & ~is_common])
        try:
            cuckoo.add(low[is_common & ~was_common])
        except FilterFullError:
            cuckoo = CuckooFilter.of(low[is_common])
    return pa.table({"shard": [key[0].as_py()], "slots": [cuckoo.to_bytes()]})


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the lines that match their shard's filter, possibly including false positives."""
    if not (lines.num_rows and stored.num_rows):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(np.array(lines["low"]))
    )


class _IndexLayer(NamedTuple):
    """One layer of the three index tables. ``size`` is its number of reference rows."""

    tables: dict[str, DataFrame]
    size: int


def _get_latest_records(
    layers: Sequence[_IndexLayer], name: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each row in a table, optionally semi-joined to distinct ``keys``."""
    layer_dfs = [
        layer.tables[name].withColumn("age", lit(-i)) for i, layer in enumerate(layers)
    ]
    df = (
        union_all(layer_dfs)
        if keys is None
        else lookup_join(union_all(layer_dfs), keys, keys.columns, "semi")
    )
    if len(layers) > 1:
        latest = min_by(struct("*"), "age").alias("row")
        df = df.groupBy(*_TABLE_KEYS[name]).agg(latest).select("row.*")
    return df.drop("age")


def _compact_layers(
    layers: tuple[_IndexLayer, ...], keep: Materializer
) -> tuple[_IndexLayer, ...]:
    """Find the oldest layer no larger than all newer layers combined, and merge it with them."""
    for i, layer in enumerate(layers[:-1]):
        merged_size = sum(other.size for other in layers[i:])
        if 2 * layer.size <= merged_size:
            tables = {
                name: keep(_get_latest_records(layers[i:], name))
                for name in _TABLE_KEYS
            }
            return (*layers[:i], _IndexLayer(tables, merged_size))
    return layers


@dataclass(frozen=True)
class LineIndex:
    """An index of document lines. A key is ``common`` if at least ``min_docs`` documents contain it.

    The index is immutable; :meth:`add` and :meth:`remove` return a new one. Rows that share an id
    count as one document, so adding a row is idempotent. Rows with a null id are not indexed.
    """

    layers: tuple[_IndexLayer, ...]
    min_chars: int
    min_docs: int
    shard_keys: int
    shards: int = 0
    common: int = 0

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 20,
        min_docs: int = 3,
        shard_keys: int = 200_000,
        keep: Materializer = scratch_table,
    ) -> LineIndex:
        """Index the lines of ``docs`` that have at least ``min_chars`` code points once normalized.

        The number of shards doubles whenever they hold more than ``shard_keys`` keys on average.
        ``keep`` materializes the index tables.
        """
        references = _build_references(docs, min_chars).withColumn("held", lit(True))
        references, size = measured(keep, references, count("*"))
        counts = _count_references(references).withColumn("before", lit(0).cast("long"))
        return cls((), min_chars, min_docs, shard_keys)._with(
            references, size, counts, keep
        )

    def references(self, keys: DataFrame | None = None) -> DataFrame:
        return _get_latest_records(self.layers, "references", keys).filter("held")

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        return _get_latest_records(self.layers, "counts", keys).filter("docs > 0")

    def filters(self, keys: DataFrame | None = None) -> DataFrame:
        return _get_latest_records(self.layers, "filters", keys).filter(
            col("shards") == self.shards
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """Return a new index that also includes ``docs``. To replace a document, remove it first."""
        existing = self.references(scratch_table(docs.select("doc_id").distinct()))
        added = _build_references(docs, self.min_chars).join(
            existing, _TABLE_KEYS["references"], "anti"
        )
        added, size = measured(
            scratch_table, added.withColumn("held", lit(True)), count("*")
        )
        old_counts = self.counts(added.select(*_KEY_COLUMNS).distinct()).withColumn(
            "before", col("docs")
        )
        sums = (zeroifnull(F.sum(name)).alias(name) for name in ("docs", "before"))
        by_key = union_all([old_counts, _count_references(added)]).groupBy(
            *_KEY_COLUMNS
        )
        return self._with(added, size, by_key.agg(*sums, F.max("owner").alias("owner")))

    def remove(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the documents whose ``doc_id`` appears in ``docs``."""
        ids = scratch_table(docs.select("doc_id").distinct())
        tombstones = self.references(ids).withColumn("held", lit(False))
        tombstones, size = measured(scratch_table, tombstones, count("*"))
        removals = tombstones.groupBy(*_KEY_COLUMNS).count()
        remaining = _count_references(
            lookup_join(self.references(removals.drop("count")), ids, "doc_id", "anti")
        )
        counts = removals.join(remaining, _KEY_COLUMNS, "left").fillna(0, ["docs"])
        return self._with(
            tombstones, size, counts.withColumn("before", expr("docs + count"))
        )

    def _with(
        self,
        references: DataFrame,
        size: int,
        counts: DataFrame,
        keep: Materializer = scratch_table,
    ) -> LineIndex:
        """Append a layer. ``counts`` covers the affected keys, with previous counts in ``before``."""
        was_common, is_common = (
            col(name) >= self.min_docs for name in ("before", "docs")
        )
        counts, common_delta = measured(
            keep, counts, count_if(is_common) - count_if(was_common)
        )
        num_common = self.common + common_delta
        num_shards = max(
            self.shards, _MIN_SHARDS, 1 << (num_common // self.shard_keys).bit_length()
        )
        tables = {
            "references": references,
            "counts": counts.select(*_KEY_COLUMNS, "docs", "owner"),
        }

        shard = pmod("high", lit(num_shards)).alias("shard")
        keys = counts.filter(was_common | is_common)
        stored = references.sparkSession.range(0).selectExpr(
            "id AS shard", "X'' AS slots"
        )
        if self.layers:
            unchanged = (
                self.counts().filter(is_common).join(counts, _KEY_COLUMNS, "anti")
            )
            keys = union_all([keys, unchanged.withColumn("before", col("docs"))])
        keys = keys.select(
            shard, "low", was_common.alias("before"), is_common.alias("now")
        )
        if num_shards == self.shards:
            changed_shards = keep(
                counts.filter(was_common != is_common).select(shard).distinct()
            )
            keys = lookup_join(keys, changed_shards, "shard", "semi")
            stored = self.filters(changed_shards)
        filters = keys.groupBy("shard").cogroup(stored.groupBy("shard"))
        filters = filters.applyInArrow(_update_filter, "shard long, slots binary")
        tables["filters"] = keep(filters.withColumn("shards", lit(num_shards)))
        layers = _compact_layers((*self.layers, _IndexLayer(tables, size)), keep)
        return replace(self, layers=layers, shards=num_shards, common=num_common)

    def save(self, path: str | os.PathLike) -> None:
        """Compact the index into a single layer and publish it as the next version under ``path``."""
        tables = {name: getattr(self, name)() for name in _TABLE_KEYS}
        settings = {name: getattr(self, name) for name in _SETTINGS}
        settings["size"] = sum(layer.size for layer in self.layers)
        spark = tables["counts"].sparkSession
        settings_df = spark.range(1).select(
            *(lit(value).alias(name) for name, value in settings.items())
        )
        Output(spark, path).publish({**tables, "settings": settings_df})

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> LineIndex:
        """Load the latest version of the index saved under ``path``."""
        output = Output(spark, path)
        settings = output.read("settings").first().asDict()
        layer = _IndexLayer(
            {name: output.read(name) for name in _TABLE_KEYS}, settings.pop("size")
        )
        return cls((layer,), **settings)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove lines with a common key from each ``text``, unless the document owns that key.

        Adds or overwrites ``n_lines`` (the line count before removal) and ``n_dropped``. A null or
        empty text counts as one empty line and is left unchanged; a text with every line removed
        becomes empty. Returns one row per input row, including duplicates, so empty input gives empty
        output. A row with a null id owns no keys. Evaluating the result does not re-read the index.
        """
        rows = docs.select(
            struct("*").alias("row"),
            struct(col("doc_id"), xxhash64("text").alias("hash")).alias("version"),
        )
        keyed = rows.withColumn("lines", _extract_line_keys("row.text", self.min_chars))
        with ScratchWorkspace(docs.sparkSession) as workspace:
            lines, num_lines = workspace.counted(
                keyed.select("version", inline("lines"))
            )
            candidates = workspace.table(
                self._through_filters(lines, num_lines, workspace)
            )
            counts = self.counts(
                candidates.select(*_KEY_COLUMNS).distinct() if self.layers[1:] else None
            )
            lines_to_drop = (
                lookup_join(
                    candidates,
                    counts.filter(col("docs") >= self.min_docs),
                    _KEY_COLUMNS,
                    "inner",
                )
                .filter("NOT version.doc_id <=> owner")
                .groupBy("version")
                .agg(collect_set("line").alias("dropped"))
            )
            lines_to_drop, size_bytes = measured(
                scratch_table, lines_to_drop, F.sum(96 + 4 * F.size("dropped"))
            )

        lines = split(null_to_empty("row.text"), "\n")
        joined = lookup_join(
            rows, broadcast_if_small(lines_to_drop, size_bytes or 0), "version"
        )
        retained_indices = array_except(
            sequence(lit(0), F.size("lines") - 1), "dropped"
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda i: col("lines")[i]), "\n"
        )
        updates = {
            "text": when(isnull("dropped"), col("row.text")).otherwise(cleaned_text),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
        }
        row = col("row")
        for name, value in updates.items():
            row = row.withField(name, value)
        return (
            joined.withColumn("lines", lines).select(row.alias("row")).select("row.*")
        )

    def _through_filters(
        self, lines: DataFrame, num_lines: int, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Probe the cuckoo filters and return the lines that may be common.

        Each shard's lines are salted (``lane``) and its filter is replicated per salt. The number of
        salts follows the shard's actual row count, which handles skew even if one line dominates.
        """
        lines = lines.withColumn("shard", pmod("high", lit(self.shards)))
        rows_per_salt = min(
            _PROBES_PER_TASK, 1 + num_lines // get_task_count(lines.sparkSession)
        )
        salt_counts = lines.groupBy("shard").agg(
            ceil(count("*") / rows_per_salt).alias("lanes")
        )
        salt_counts = broadcast_if_small(workspace.table(salt_counts), 16 * self.shards)
        salt = pmod(xxhash64("version", "line"), "lanes").alias("lane")
        salted_lines = lookup_join(lines, salt_counts, "shard").select(
            *lines.columns, salt
        )
        replicated_filters = lookup_join(
            self.filters(), salt_counts, "shard", "inner"
        ).selectExpr("shard", "explode(sequence(0L, lanes - 1)) AS lane", "slots")
        cogrouped = salted_lines.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filter, salted_lines.schema).drop(
            "shard", "lane"
        )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Build an index from ``docs`` and remove their common lines; see :meth:`LineIndex.clean`."""
    with ScratchWorkspace(docs.sparkSession) as workspace:
        return LineIndex.build(docs, min_chars, min_docs, keep=workspace.table).clean(
            docs
        )
