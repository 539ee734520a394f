"""Versioned Parquet tables: append-only tables, keyed tables and the feed event log.

Each change is written to a new version directory and is committed by Spark's ``_SUCCESS`` marker.
Interrupted writes are therefore invisible, rewriting a committed version is a no-op, and a
DataFrame read earlier keeps its snapshot of the table. Nothing is ever deleted. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, unix_date
from pyspark.sql.types import StructType

from prefspark.operators.ordering import top_k_per_group
from prefspark.operators.sizing import fits_broadcast_threshold
from prefspark.sources import filesystem
from prefspark.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    to_struct_type,
    create_local_df,
)

_VERSION_FOLDER = re.compile(r"/version=(\d+)/attempt=\w+$")


class AppendTable:
    """An append-only table of versioned batches. Each write attempt uses its own directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = to_struct_type(schema)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders())

    def read(
        self, versions: Sequence[int] | None = None, with_version: bool = False
    ) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = [
            path
            for version, path in self._folders().items()
            if versions is None or version in versions
        ]
        schema = (
            StructType([*self.schema]).add("version", "long").add("attempt", "string")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*paths) if paths else create_local_df(self.spark, [], schema)
        )
        return df.select(*self.schema.names, *(["version"] if with_version else []))

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as batch ``version``, unless that version is already committed."""
        if not self._folders(version):
            typed = df.select(
                *(col(field.name).cast(field.dataType) for field in self.schema)
            )
            writer = typed.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
                *self.partition_by
            )
            writer.parquet(f"{self.path}/version={version}/attempt={uuid.uuid4().hex}")

    def _folders(self, version: int | str = "*") -> dict[int, str]:
        committed_paths = filesystem.list_completed_folders(
            self.spark, f"{self.path}/version={version}/attempt=*"
        )
        return {
            int(_VERSION_FOLDER.search(path).group(1)): path for path in committed_paths
        }


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts append rows without reading existing data.

    Rows with the same key are merged at read time; by default the latest version is kept.
    After ``max_changes`` upserts the next one writes a full snapshot, which keeps reads cheap.
    Directories older than the latest snapshot are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_changes: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.max_changes = max_changes
        self.keys = list(keys)
        self.schema = to_struct_type(schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", self.schema)

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        snapshot_version = self._latest_snapshot()
        return max(
            [snapshot_version, *self._changes_after(snapshot_version).versions()]
        )

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent changes."""
        snapshot_version = self._latest_snapshot()
        snapshot = self._snapshots.read([snapshot_version], with_version=True)
        changelog = self._changes_after(snapshot_version)
        if not changelog.versions():
            return snapshot.drop("version")
        updates = changelog.read(with_version=True)
        if not fits_broadcast_threshold(updates.select(*self.keys)):
            return self.combine(snapshot.union(updates))
        matched, unmatched = (
            snapshot.join(broadcast(updates), self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return self.combine(updates.unionByName(matched)).unionByName(
            unmatched.drop("version")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge ``df``, which must have a ``version`` column, into one row per key."""
        return top_k_per_group(df, self.keys, [desc("version")], 1, "_age").drop(
            "version", "_age"
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows as version 0. This is a no-op if the table already exists."""
        self.upsert(df, version=0)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Versions that were already applied are skipped."""
        latest_version = self.version()
        changelog = self._changes_after(self._latest_snapshot())
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        (changelog if latest_version >= 0 else self._snapshots).append(df, version)
        if len(changelog.versions()) > self.max_changes:
            self._snapshots.append(self.read(), version)

    def _latest_snapshot(self) -> int:
        return max(self._snapshots.versions(), default=-1)

    def _changes_after(self, snapshot_version: int) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/changes/after-{snapshot_version}", self.schema
        )


class AdditiveTable(KeyedTable):
    """A keyed table that sums the upserted values for each key."""

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*sums).select(*self.schema.names)


class MaxRowTable(KeyedTable):
    """A keyed table that keeps the maximum row per key, comparing columns in schema order with nulls lowest."""

    def combine(self, df: DataFrame) -> DataFrame:
        order_by = [desc(name) for name in self.schema.names if name not in self.keys]
        return top_k_per_group(df, self.keys, order_by, 1, "_rank").drop(
            "version", "_rank"
        )


class EventLog:
    """A deduplicated log that stores each feed event under its first batch. Batches are numbered consecutively from 1.

    A duplicate may arrive arbitrarily late, so no watermark could safely evict an id from
    streaming state. Duplicates share the original's ``received_at``, so the log is partitioned by
    week and each batch is deduplicated only against the weeks that it contains.

    Every ``fan_in`` directories at one level are compacted into one at the next. Only the open group
    of each level is listed or read, so the directories scanned grow logarithmically with the batch count.
    """

    N_LEVELS = 4

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, fan_in: int = 16
    ):
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        self._schema = StructType([*schema]).add("batch", "long").add("week", "integer")

    def version(self) -> int:
        """Return the latest batch number, or 0 if the log is empty."""
        return self._open_groups()[1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the events of batch ``version``, or of all batches by default."""
        groups, _ = self._open_groups()
        if version is None:
            events = _union_tables(groups)
        elif version - 1 in groups[0].versions():
            events = groups[0].read([version - 1])
        else:
            events = _union_tables(groups[1:]).filter(col("batch") == version)
        return events.drop("batch", "week")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct events in ``batch_df`` that are not yet in the log."""
        (groups, latest_version), events = self._open_groups(), batch_df.distinct()
        if not latest_version:
            return events
        weeks = [
            week for (week,) in batch_df.select(_received_week()).distinct().collect()
        ]
        existing = (
            _union_tables(groups)
            .filter(col("week").isin(weeks))
            .join(events, "event_id", "left_semi")
        )
        return events.join(existing, "event_id", "left_anti")

    def record(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Append the new events as the next batch, unless ``version`` is already committed, and return that batch."""
        latest_version = self.version()
        if version > latest_version + 1:
            raise ValueError(f"Batch {version} cannot follow batch {latest_version}")
        if version > latest_version:
            self._compact()
            events = self.unseen(batch_df).withColumns(
                {"batch": lit(version), "week": _received_week()}
            )
            self._open_groups()[0][0].append(events, version - 1)
        return self.read(version)

    def _open_groups(self) -> tuple[list[AppendTable], int]:
        """Return the open (uncompacted) group of each level, lowest first, and the total batch count."""
        groups, n_dirs = [], 0
        for level in reversed(range(self.N_LEVELS)):
            group = AppendTable(
                self._spark,
                f"{self._path}/level-{level}/group-{n_dirs}",
                self._schema,
                ["week"],
            )
            groups.insert(0, group)
            n_dirs = n_dirs * self._fan_in + len(group.versions())
        return groups, n_dirs

    def _compact(self) -> None:
        groups, _ = self._open_groups()
        for group, parent in zip(groups, groups[1:]):
            if len(versions := group.versions()) == self._fan_in:
                parent.append(
                    group.read().hint("rebalance", "week"), versions[0] // self._fan_in
                )


def _received_week() -> Column:
    return floor(unix_date(col("received_at").cast("date")) / 7)


def _union_tables(tables: Sequence[AppendTable]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [table.read() for table in tables if table.versions()] or [tables[0].read()],
    )
