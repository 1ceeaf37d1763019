"""Publish a job's tables atomically, so that readers see all of them or none.

    <output folder>/[<first>-]<version>-<attempt>/<table>.parquet
    <output folder>/[<first>-]<version>-<attempt>/_PUBLISHED
    <output folder>/_APPENDED_<table>

Each attempt writes to its own folder and creates the commit marker last. Readers ignore folders
without it. Nothing is overwritten, renamed or deleted, so this also works on object stores, and an
interrupted run leaves the previous version intact. An output folder supports one writer at a time.

A version with a ``first`` prefix supersedes all earlier versions from ``first`` onward. Each version
holds a full snapshot of a table, unless it is marked as appended: then readers union all versions.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from shelfshift.model import SCHEMAS
from shelfshift.session import new_shared_path, side_by_side
from shelfshift.sources.layouts import (
    PARTITION_COLUMNS,
    KEY_SORTED_LAYOUTS,
    Layout,
    write_table,
)
from shelfshift.sources.tables import (
    Database,
    Source,
    open_database,
    table_path,
    escaped_table_path,
)

MERGE_RATIO = 3
_PUBLISHED_MARKER = "_PUBLISHED"
_APPENDED_MARKER_PREFIX = "_APPENDED_"
_VERSION_FOLDER = re.compile(r"(?:(\d+)-)?(\d+)-[0-9a-f]{32}")


@dataclass(frozen=True, order=True)
class Version:
    """One published set of tables, laid out like an input folder."""

    number: int
    folder: str


@dataclass(frozen=True)
class GatedFolder:
    """An output folder with a pre-write hook, ``gate``, that receives each version's tables.

    The hook returns the tables to write, or raises to abort and leave the folder unchanged.
    """

    path: str | os.PathLike
    gate: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]

    def __fspath__(self) -> str:
        return os.fspath(self.path)


class Output:
    """A job's versioned output folder. Defaults to a new path in the shared folder.

    ``layouts`` maps table names to the layout applied on every write. Stored tables without one
    are sorted by their lookup key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ):
        self.spark = spark
        self.layouts = {**KEY_SORTED_LAYOUTS, **(layouts or {})}
        self._gate = folder.gate if isinstance(folder, GatedFolder) else None
        self.folder = os.fspath(folder or new_shared_path(spark, "output")).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(self.folder).getFileSystem(hadoop_conf)
        self._schemas: dict[str, StructType] = {}
        self.versions: list[Version] = []
        matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, self._names_in(self.folder))
        )
        superseded_from = math.inf
        for match in sorted(matches, key=lambda match: -int(match[2])):
            version = Version(int(match[2]), f"{self.folder}/{match[0]}")
            marker = self._path(f"{version.folder}/{_PUBLISHED_MARKER}")
            if version.number < superseded_from and self._files.exists(marker):
                self.versions.insert(0, version)
                superseded_from = int(match[1] or match[2])

    def _names_in(self, folder: str) -> list[str]:
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    @property
    def latest(self) -> Version:
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.versions[-1]

    def table_names(self) -> list[str]:
        """Return the names of the tables in the latest version."""
        names = self._names_in(self.latest.folder)
        return sorted(
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        )

    def publish(
        self,
        tables: dict[str, DataFrame],
        number: int | None = None,
        replacing: Sequence[Version] = (),
    ) -> Output:
        """Publish ``tables`` as the next version, or under a given higher version ``number``.

        ``replacing`` lists the most recent versions to supersede, which readers then ignore.
        """
        if self._gate:
            tables = self._gate(tables)
        if number is None:
            number = self.latest.number + 1 if self.versions else 0
        retained = [version for version in self.versions if version not in replacing]
        prefix = (
            f"{retained[-1].number + 1 if retained else 0:06d}-" if replacing else ""
        )
        version = Version(
            number, f"{self.folder}/{prefix}{number:06d}-{uuid.uuid4().hex}"
        )

        def write(name: str) -> None:
            path = table_path(version.folder, name)
            layout = self.layouts.get(name)
            write_table(tables[name], path, layout)
            if layout and all(entry[0] in "._" for entry in self._names_in(path)):
                # An empty partitioned table has no data files, but readers need one for the schema.
                tables[name].limit(0).write.mode("append").parquet(path)

        side_by_side(self.spark, write, tables)
        self._files.create(
            self._path(f"{version.folder}/{_PUBLISHED_MARKER}"), False
        ).close()
        self._schemas.update({name: table.schema for name, table in tables.items()})
        self.versions = [*retained, version]
        return self

    def append(
        self,
        added: dict[str, DataFrame],
        whole: dict[str, DataFrame] | None = None,
        number: int | None = None,
        replacing: Sequence[Version] = (),
        compact: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> Output:
        """Publish ``added`` as appended rows and ``whole`` as full table snapshots.

        Recent versions of similar size are merged into the new version, which supersedes them.
        The ``compact`` functions then drop stale rows from the merged tables.
        """
        retained = [version for version in self.versions if version not in replacing]
        if to_merge := self._outgrown(retained):
            added = {
                n: self.read(n, to_merge).unionByName(df) for n, df in added.items()
            }
            added |= {
                name: compact_fn(added[name])
                for name, compact_fn in (compact or {}).items()
            }
        for name in added:
            self._files.createNewFile(
                self._path(f"{self.folder}/{_APPENDED_MARKER_PREFIX}{name}")
            )
        return self.publish(added | (whole or {}), number, [*to_merge, *replacing])

    def _outgrown(self, versions: list[Version]) -> list[Version]:
        """Select the versions to merge for size-tiered compaction.

        Returns the oldest version whose successors total at least ``MERGE_RATIO`` times its size,
        along with those successors. Version sizes therefore decrease geometrically, and both read
        and write amplification grow only logarithmically with the history.
        """
        sizes = [
            self._files.getContentSummary(self._path(v.folder)).getLength()
            for v in versions
        ]
        for index, size in enumerate(sizes[:-1]):
            if MERGE_RATIO * size <= sum(sizes[index + 1 :]):
                return versions[index:]
        return []

    def read(self, name: str, versions: list[Version] | None = None) -> DataFrame:
        """Read a table from the latest version, or from all of the given ``versions``."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        paths = (
            escaped_table_path(version.folder, name)
            for version in versions or [self.latest]
        )
        return reader.parquet(*paths).drop(*PARTITION_COLUMNS)

    def read_all(self, name: str) -> DataFrame:
        """Read an appended table across all versions."""
        return self.read(name, self.versions)

    def input_tables(self) -> dict[str, DataFrame]:
        """Return the published tables that can be used as inputs, with their declared schemas.

        Tables with a lookup layout keep their partition columns for pruning. Appended tables are
        read across all versions, and rows from ``<table>_updates`` are upserted by id.
        """
        names = self.table_names()
        markers = self._names_in(self.folder)
        tables = {}
        for name in SCHEMAS.keys() & names:
            versions = (
                self.versions
                if _APPENDED_MARKER_PREFIX + name in markers
                else [self.latest]
            )
            paths = (escaped_table_path(version.folder, name) for version in versions)
            tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
            if f"{name}_updates" in names:
                tables[name] = apply_latest_updates(
                    tables[name], self.read(f"{name}_updates", versions)
                )
        if not tables:
            raise FileNotFoundError(
                f"{self.folder} holds no table that another job can read"
            )
        return tables


def apply_latest_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the update with the highest ``version`` for each key (the table's first column)."""
    key, *value_columns = table.columns
    # Keep the key outside the struct so that filters on it are also pushed down to the updates scan.
    latest = updates.groupBy(key).agg(
        max_by(struct(*value_columns), "version").alias("row")
    )
    return table.join(updates, key, "anti").union(latest.select(key, "row.*"))


def open_published(spark: SparkSession, source: Source) -> Database:
    """Open ``source`` like :func:`open_database`, also accepting a job's output folder."""
    if (
        isinstance(source, (str, os.PathLike))
        and (output := Output(spark, source)).versions
    ):
        source = output.input_tables()
    return open_database(spark, source)
