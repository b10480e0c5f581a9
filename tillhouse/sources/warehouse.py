"""The warehouse: partitioned Parquet tables with atomic multi-table commits.

A load writes new folders under ``data/`` and then adds a manifest to ``commits/`` that lists the
current folder of every table or date partition. Readers use the latest manifest, so a failed
load leaves the tables unchanged, and fact rows are never visible without their batch log
entries. Data folders are immutable and never deleted. Only one writer at a time is supported.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_by_key_hash, union_by_name
from tillhouse.operators.sieve import build_duplicate_key_filter
from tillhouse.operators.skew import is_broadcastable
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.frames import PARQUET_CODEC, read_parquet
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.tables import STORED_TABLES, Table

# Placeholder partition value for an unpartitioned table, or for an export that seeded a table.
UNPARTITIONED = "whole"

# To avoid a shuffle, a write may produce one extra file per this many rows, up to a limit.
_ROWS_PER_EXTRA_FILE = 5_000
_MAX_EXTRA_FILES = 5_000

type Folders = dict[str, str]
type Combine = Callable[[DataFrame, DataFrame], DataFrame]
type Insert = Callable[[DataFrame], DataFrame]


class Snapshot:
    """A view of the tables as of the latest commit, isolated from later commits.

    ``folders`` maps each table to its folders by partition, and ``progress`` maps each streaming
    query to its last committed micro-batch ID.
    """

    def __init__(
        self,
        root: Folder,
        version: int,
        folders: dict[str, Folders],
        progress: dict[str, int],
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.folders = folders
        self.progress = progress

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def folders_of(self, table: Table) -> Folders:
        """Return the full path of each partition.

        Manifests store internal paths relative to the root, so that the warehouse can be moved.
        """
        return {
            partition: self.root.child(path) if path.startswith("data/") else path
            for partition, path in self.folders.get(table.name, {}).items()
        }

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. A table that was never written is empty."""
        folders = self.folders_of(table)
        selected = sorted(folders if partitions is None else partitions)
        return read_parquet(
            self.spark, table, [folders[partition] for partition in selected]
        )


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers.

    Each table may be written once, and different tables may be written from different threads.
    ``scratch`` lasts until the commit, and ``merged`` holds the rows each `merge` removed and added.
    """

    def __init__(self, base: Snapshot, scratch: ScratchFolder):
        super().__init__(
            base.root, base.version + 1, dict(base.folders), dict(base.progress)
        )
        self.base = base
        self.scratch = scratch
        self.merged: dict[str, tuple[DataFrame, DataFrame]] = {}

    def point(self, table: Table, folders: Folders) -> None:
        """Register existing Parquet data as the table's full contents, without copying it."""
        self.folders[table.name] = folders

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.point(table, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, writing them to a new folder."""
        new_folders = {
            str(self.version): self._write(table, df.hint("rebalance"))[UNPARTITIONED]
        }
        self.point(table, self.folders.get(table.name, {}) | new_folders)

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        merge_fn: Combine,
        insert_fn: Insert | None = None,
        is_kept: bool = False,
    ) -> None:
        """Merge ``source_df`` by key, rewriting only partitions that contain or receive its keys.

        Args:
            merge_fn: Takes target and source rows, including every row that shares a key with one
                of those source rows. It returns the rows that replace both inputs, and must leave
                rows with other keys unchanged.
            insert_fn: The equivalent of ``merge_fn`` for source rows whose key is unique across
                source and target. If given, a large merge avoids shuffling these rows by key.
            is_kept: Whether ``source_df`` is deterministic and cheap to reread, so that it does
                not need to be materialized first.
        """
        target_df = self.read(table)
        folders = self.folders.get(table.name)
        if not (table.partitioned_by and folders):
            self.replace(table, merge_fn(target_df, source_df))
            self.merged[table.name] = target_df, self.read(table)
            return

        def find_existing_partitions(df: DataFrame) -> set[str]:
            if UNPARTITIONED in folders:
                return {UNPARTITIONED}
            return {
                date
                for (date,) in df.select(_partition_value(table)).distinct().collect()
            } & set(folders)

        materialize = self.scratch.keep
        columns = list(table.columns)
        source_df = source_df if is_kept else materialize(source_df)
        if is_broadcastable(source_df):
            affected_partitions = find_existing_partitions(
                filter_by_key_hash(target_df, source_df, table.key, "left_semi")
            )
            removed_df = filter_by_key_hash(
                self.read(table, affected_partitions), source_df, table.key, "left_semi"
            )
            added_df = materialize(merge_fn(removed_df, source_df))
            affected_partitions |= find_existing_partitions(added_df)
            affected_df = self.read(table, affected_partitions)
            rebalance_dfs = [added_df]
            direct_write_candidates = [
                (
                    filter_by_key_hash(affected_df, source_df, table.key, "left_anti"),
                    affected_df,
                )
            ]
        else:
            key_filter = build_duplicate_key_filter(
                target_df, source_df, table.key, materialize
            )
            affected_partitions = find_existing_partitions(
                key_filter.checked(target_df, [table.partitioned_by], "_met").filter(
                    "_met"
                )
            )
            candidates_df = materialize(
                key_filter.checked(
                    self.read(table, affected_partitions), columns, "_met"
                )
            )
            removed_df = candidates_df.filter("_met").select(*columns)
            merged_df = materialize(
                merge_fn(
                    removed_df, key_filter.likely(source_df) if insert_fn else source_df
                )
            )
            insert_dfs = (
                [insert_fn(key_filter.unrelated(source_df))] if insert_fn else []
            )
            added_df = union_by_name(
                df.select(*columns) for df in (merged_df, *insert_dfs)
            )
            insert_only_partitions = (
                find_existing_partitions(added_df) - affected_partitions
            )
            affected_partitions |= insert_only_partitions
            affected_df = self.read(table, affected_partitions)
            rebalance_dfs = [
                merged_df,
                candidates_df.filter("NOT _met"),
                key_filter.likely(self.read(table, insert_only_partitions)),
            ]
            direct_write_candidates = [
                (key_filter.unrelated(affected_df), affected_df),
                *((insert_df, source_df) for insert_df in insert_dfs),
            ]

        clustered_dfs = []
        for df, parent_df in direct_write_candidates:
            (
                clustered_dfs
                if _is_clustered_by_date(table, parent_df)
                else rebalance_dfs
            ).append(df)
        new_folders = self._write(
            table,
            union_by_name(df.select(*columns) for df in rebalance_dfs),
            *clustered_dfs,
        )
        self.point(
            table,
            {date: folders[date] for date in folders.keys() - affected_partitions}
            | new_folders,
        )
        self.merged[table.name] = removed_df, added_df

    def _write(self, table: Table, df: DataFrame, *clustered_dfs: DataFrame) -> Folders:
        """Write ``df``, rebalanced by date if partitioned, and ``clustered_dfs`` without a shuffle."""
        data_dir = f"data/{table.name}/{self.version:010d}-{uuid4().hex[:12]}"
        casts = [
            f"CAST({column} AS {type_}) AS {column}"
            for column, type_ in table.columns.items()
        ]
        typed_dfs = [input_df.selectExpr(*casts) for input_df in (df, *clustered_dfs)]
        if not table.partitioned_by:
            union_by_name(typed_dfs).write.parquet(
                self.root.child(data_dir), compression=PARQUET_CODEC
            )
            return {UNPARTITIONED: data_dir}
        rebalance_df, *direct_write_dfs = (
            input_df.withColumn("date", _partition_value(table))
            for input_df in typed_dfs
        )
        output_df = union_by_name(
            [rebalance_df.hint("rebalance", "date"), *direct_write_dfs]
        )
        output_df.write.partitionBy("date").parquet(
            self.root.child(data_dir), compression=PARQUET_CODEC
        )
        return {
            subdir.removeprefix("date="): f"{data_dir}/{subdir}"
            for subdir in self.root.subfolders(data_dir)
        }


class Warehouse:
    """The tables under ``root``. In a new warehouse, the three stored tables start empty."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = Folder(spark, self.root.child("commits"))

    def snapshot(self) -> Snapshot:
        if manifest_name := self._commits.last_name("*.json"):
            return Snapshot(
                self.root, **json.loads(self._commits.read_text(manifest_name))
            )
        return Snapshot(self.root, 0, {table.name: {} for table in STORED_TABLES}, {})

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically, unless the block raises or changes nothing."""
        base = self.snapshot()
        with ScratchFolder(self.spark) as scratch:
            txn = Transaction(base, scratch)
            yield txn
        if (txn.folders, txn.progress) == (base.folders, base.progress):
            return
        manifest = {
            "version": txn.version,
            "folders": txn.folders,
            "progress": txn.progress,
        }
        temp_name = f"_commit-{uuid4().hex}"
        self.root.write_text(temp_name, json.dumps(manifest, indent=1, sort_keys=True))
        self._commits.move_in(self.root.child(temp_name), f"{txn.version:010d}.json")


def _is_clustered_by_date(table: Table, df: DataFrame) -> bool:
    """Return whether ``df`` is large and would produce few files if written without a shuffle.

    Data fragmented into many files by earlier merges fails this check and is compacted again.
    """
    if is_broadcastable(df):
        return False
    layout_df = df.select(
        _partition_value(table).alias("date"), F.spark_partition_id().alias("task")
    )
    file_count, date_count, task_count, row_count = (
        layout_df.groupBy("date", "task")
        .count()
        .agg(
            F.count("*"),
            F.size(F.collect_set("date")),
            F.max("task") + 1,
            F.sum("count"),
        )
        .first()
    )
    if not file_count:
        return False
    return file_count <= 2 * (date_count + task_count) + min(
        row_count // _ROWS_PER_EXTRA_FILE, _MAX_EXTRA_FILES
    )


def _partition_value(table: Table) -> Column:
    return F.coalesce(F.col(table.partitioned_by).cast("string"), F.lit("none"))
