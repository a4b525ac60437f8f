"""A namespace of Parquet tables with atomic multi-table commits.

Plain Parquet directories support neither in-place updates nor atomic swaps across tables. Each
change is therefore written to a new directory, and a small versioned manifest lists the files in
each table. Writing the next manifest commits the changes. Nothing is ever overwritten or deleted.
"""

import json
import operator
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.filesystem import FilePath
from vestline.scaling import (
    MAX_ROWS_PER_TASK,
    Measured,
    filter_by_keys,
    checkpoint_with_metrics,
    sort_into_bounded_partitions,
)
from vestline.session import scratch_folder
from vestline.sources.parquet import TableFolder, read_parquet
from vestline.tables import Table

# With dictionary encoding disabled, Parquet v2 uses delta encoding for integers and decimals.
_MONTHLY_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ConcurrentCommitError(RuntimeError):
    """Another writer changed a table that this writer used. Reopen the store and rerun the job."""


class MissingTableError(LookupError):
    """A required table has not been loaded into the store."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a table's contents with ``rows``."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing existing rows that match their keys, or ``replacing`` if given."""

    table: Table
    rows: DataFrame
    replacing: DataFrame | Measured | None = None


@dataclass(frozen=True)
class StagedWrite:
    """The next version of a table, written but not visible to readers until it is published."""

    table: Table
    kept: Sequence[str] = ()
    added: Sequence[str] = ()

    @property
    def entry(self) -> dict:
        return {
            "columns": self.table.stored_columns,
            "paths": [*self.kept, *self.added],
        }


Change = Append | Replace | Upsert | StagedWrite


class Store:
    """A snapshot of the tables under ``root``, taken on open and updated on each commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = FilePath(spark, root)
        self.version, self._tables = self._latest()
        self._used: set[str] = set()

    def __contains__(self, table: Table) -> bool:
        self._used.add(table.name)
        return table.name in self._tables

    @property
    def root(self) -> str:
        return str(self._root)

    def reopen(self) -> "Store":
        """Open the latest snapshot of this store, including other writers' commits."""
        return Store(self.spark, self.root)

    def read(self, table: Table, bookkeeping: bool = False) -> DataFrame:
        """Read a table snapshot that later commits do not affect. A missing table is empty."""
        columns = table.stored_columns if bookkeeping else table.columns
        return read_parquet(self.spark, columns, self._paths(table))

    def require(self, table: Table) -> DataFrame:
        """Read a required table, e.g. settings. Raise if missing to avoid silently wrong output."""
        if table not in self:
            raise MissingTableError(f"the store {self.root} has no table {table.name}")
        return self.read(table)

    def create_views(self) -> list[str]:
        """Register every table as a Spark SQL temporary view and return the view names."""
        for name, entry in self._tables.items():
            read_parquet(
                self.spark, entry["columns"], entry["paths"]
            ).createOrReplaceTempView(name)
        return list(self._tables)

    def create(self, *tables: Table) -> None:
        """Create the namespace and the given tables if they do not exist."""
        self.publish(*(StagedWrite(table) for table in tables if table not in self))

    def commit(self, *changes: Change) -> None:
        """Apply changes atomically, with at most one change per table."""
        self.publish(*self.draft(*changes))

    def draft(self, *changes: Change) -> list[StagedWrite]:
        """Stage changes in parallel without committing them."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        return [future.result() for future in futures]

    def publish(self, *staged_writes: StagedWrite) -> None:
        """Commit staged writes atomically."""
        if not staged_writes:
            return
        updates = {write.table.name: write.entry for write in staged_writes}
        if len(updates) < len(staged_writes):
            raise ValueError("a commit may change each table only once")
        self._used |= updates.keys()
        while not self._manifest(self.version + 1).create_text(
            json.dumps(self._tables | updates)
        ):
            self._catch_up()
        self._tables |= updates
        self.version += 1

    def _catch_up(self) -> None:
        """Advance to the latest version, or raise if a table this instance used has changed."""
        version, tables = self._latest()
        stale = sorted(
            name for name in self._used if tables.get(name) != self._tables.get(name)
        )
        if stale:
            raise ConcurrentCommitError(
                f"another writer changed {', '.join(stale)} in {self.root}"
            )
        self.version, self._tables = version, tables

    def _write(self, change: Change) -> StagedWrite:
        if isinstance(change, StagedWrite):
            return change
        table = change.table
        df = _conform_to_schema(change.table, change.rows)
        retained_paths = [] if isinstance(change, Replace) else self._paths(table)
        if isinstance(change, Upsert) and (retained_paths or table.clustered):
            retained_paths, df = self._merge(table, df, change.replacing)
        output_dir = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        writer = df.write.options(**(_MONTHLY_WRITE_OPTIONS if table.monthly else {}))
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_TASK).parquet(output_dir)
        return StagedWrite(table, retained_paths, [output_dir])

    def _merge(
        self, table: Table, df: DataFrame, keys: DataFrame | Measured | None
    ) -> tuple[list[str], DataFrame]:
        """Return the unchanged paths and the rows to write for a copy-on-write upsert."""
        if keys is None or table.clustered:
            incoming = checkpoint_with_metrics(df)
            df = incoming.rows
            keys = incoming.select(*table.key) if keys is None else keys
        if isinstance(keys, DataFrame):
            keys = checkpoint_with_metrics(keys)
        affected_files = (
            self._files_holding(table, keys)
            if self._paths(table) and keys.n_rows
            else []
        )
        existing_df = read_parquet(self.spark, table.stored_columns, affected_files)
        if affected_files:
            key_cols = keys.rows.columns
            delete_keys_df = (
                keys.dealt_for(existing_df)
                .for_join()
                .toDF(*(f"doomed_{name}" for name in key_cols))
            )
            equal = F.equal_null if table.nullable_key else operator.eq
            join_condition = [
                equal(F.col(name), F.col(f"doomed_{name}")) for name in key_cols
            ]
            df = existing_df.join(
                delete_keys_df, join_condition, "left_anti"
            ).unionByName(df)
        if table.clustered:
            n_rows = incoming.n_rows + (existing_df.count() if affected_files else 0)
            df = sort_into_bounded_partitions(df, table.sort_order, n_rows)
        return self._paths_without(table, affected_files), df

    def _files_holding(self, table: Table, keys: Measured) -> list[str]:
        file_keys_df = self.read(table).select(
            *keys.rows.columns, "_metadata.file_path"
        )
        if not table.nullable_key:
            file_keys_df = filter_by_keys(file_keys_df, keys.dealt_for(file_keys_df))
        return [
            unquote(uri)
            for (uri,) in file_keys_df.select("file_path").distinct().collect()
        ]

    def _paths_without(self, table: Table, excluded_files: list[str]) -> list[str]:
        """Return table paths minus ``excluded_files``, expanding affected directories to files."""
        dir_names = {basename(dirname(path)) for path in excluded_files}
        excluded_names = dir_names | {basename(path) for path in excluded_files}
        paths = self._paths(table)
        affected_dirs = [path for path in paths if basename(path) in dir_names]
        files = map(
            unquote, read_parquet(self.spark, table.columns, affected_dirs).inputFiles()
        )
        return [
            path for path in [*paths, *files] if basename(path) not in excluded_names
        ]

    def _paths(self, table: Table) -> list[str]:
        self._used.add(table.name)
        return self._tables.get(table.name, {}).get("paths", [])

    def _manifest(self, version: int) -> FilePath:
        return self._root / f"_versions/{version:010d}.json"

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest.

        Versions are consecutive from 1, so an exponential search avoids a full directory listing.
        """
        upper = 1
        while self._manifest(upper).exists():
            upper *= 2
        version = bisect_left(
            range(1, upper), True, key=lambda n: not self._manifest(n).exists()
        )
        return version, (
            json.loads(self._manifest(version).read_text()) if version else {}
        )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a single store snapshot, or as plain Parquet if there is no manifest."""
    store = Store(spark, location)
    if not store.version:
        return [TableFolder(spark, location).read(table) for table in tables]
    return [store.require(table) for table in tables]


def create_scratch_store(source: TableFolder, *tables: Table) -> Store:
    """Create a temporary store with shallow (zero-copy) clones of tables in ``source``.

    Jobs can run end to end against it without modifying the source directory.
    """
    store = Store(source.spark, scratch_folder(source.spark))
    store.publish(*(StagedWrite(table, [source.path(table)]) for table in tables))
    return store


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    missing_cols = {
        name: F.lit(None) for name in table.bookkeeping if name not in df.columns
    }
    typed_cols = [
        F.col(name).cast(data_type) for name, data_type in table.stored_columns.items()
    ]
    return df.withColumns(missing_cols).select(*typed_cols)
