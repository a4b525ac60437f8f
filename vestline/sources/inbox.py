"""Landing locations for delivered files.

Jobs read deliveries as numbered lines, ``(file_id, arrived_at, line_no, line)``, where a higher
``file_id`` means a later delivery. Inboxes are read-only. Both batch and streaming jobs use their
delivery log to determine which deliveries are new.
"""

import posixpath
import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from vestline.scaling import (
    Measured,
    broadcast_if_small,
    filter_by_keys,
    checkpoint_with_metrics,
    scalar,
    repartition_lines,
)
from vestline.session import materialize, temporary_settings
from vestline.sources.parquet import literal_path, empty_dataframe
from vestline.tables import (
    DELIVERY_COLUMNS,
    LINE_COLUMNS,
    LOADED,
    PROVISIONAL_STATUSES,
    to_ddl,
)

_PATH_COLUMNS = {"file_id": "bigint", "path": "string"}
_FILE_COLUMNS = {"path": "string", "arrived_at": "timestamp_ntz", "file_id": "bigint"}

_FILES_PER_TASK = 1_000
_BYTES_PER_TASK = 32 * 2**20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Streams share a session, so only one at a time may change its settings.
_LISTING_LOCK = threading.Lock()


class DeliveryExtendedError(RuntimeError):
    """Raised when additional lines arrive for a delivery that has already been loaded."""


class Arrivals(NamedTuple):
    """The lines of a batch of deliveries, and ``(file_id, path)`` for the file-based ones."""

    lines: DataFrame
    paths: DataFrame

    @classmethod
    def none(cls, spark: SparkSession) -> "Arrivals":
        return cls(
            empty_dataframe(spark, LINE_COLUMNS), empty_dataframe(spark, _PATH_COLUMNS)
        )


@dataclass(frozen=True)
class Inbox(ABC):
    """A landing location for deliveries."""

    spark: SparkSession
    location: str

    @abstractmethod
    def unread(self, log_df: DataFrame | None) -> Arrivals | None:
        """Read and materialize a job's pending deliveries in full, if there are any.

        ``log_df`` is the job's delivery log, or None before its first run.
        """

    @abstractmethod
    def everything(self) -> Arrivals:
        """Return all deliveries, whether or not a job has processed them."""


@dataclass(frozen=True)
class LineTable(Inbox):
    """An inbox of Parquet files containing lines that were numbered upstream.

    A delivery may span several Parquet files, as long as they appear together. A rejected delivery
    is revalidated when its arrival time or line count changes. If ``announced`` is set, only
    deliveries whose ``file_id`` it contains are considered.
    """

    announced: Measured | None = None

    def unread(self, log_df: DataFrame | None) -> Arrivals | None:
        lines_df, file_ids = self._lines(), self.announced
        if log_df is not None:
            file_ids = self._due(
                lines_df if file_ids is None else filter_by_keys(lines_df, file_ids),
                log_df,
            )
            if not file_ids.n_rows:
                return None
        lines_df = repartition_lines(lines_df)
        lines_df = lines_df if file_ids is None else filter_by_keys(lines_df, file_ids)
        return Arrivals(
            materialize(lines_df), empty_dataframe(self.spark, _PATH_COLUMNS)
        )

    def _due(self, lines_df: DataFrame, log_df: DataFrame) -> Measured:
        """Return the file IDs pending validation, without scanning the ``line`` column."""
        file_stats_df = lines_df.groupBy("file_id").agg(
            F.count("*").alias("n_present"), F.max("arrived_at").alias("last_arrival")
        )
        status = F.col("status")
        n_present = F.col("n_present")
        changed = (n_present != F.col("n_lines")) | (
            F.col("last_arrival") != F.col("arrived_at")
        )
        is_pending = F.when(status == LOADED, n_present > F.col("n_lines")).otherwise(
            status.isNull() | status.isin(*PROVISIONAL_STATUSES) | changed
        )
        pending = (
            file_stats_df.join(log_df, "file_id", "left")
            .where(is_pending)
            .select("file_id", "status")
        )
        pending = checkpoint_with_metrics(
            pending, grown=F.min(F.when(status == LOADED, F.col("file_id")))
        )
        if (extended_id := pending.figures["grown"]) is not None:
            raise DeliveryExtendedError(
                f"delivery {extended_id} in {self.location} has more lines than were loaded; remove"
                " them and send the whole file under a new id"
            )
        return pending.select("file_id")

    def everything(self) -> Arrivals:
        return Arrivals(
            repartition_lines(self._lines()), empty_dataframe(self.spark, _PATH_COLUMNS)
        )

    def watch(self, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of each new line's ``file_id``, for ``narrowed_to``."""
        reader = self.spark.readStream.schema(to_ddl(LINE_COLUMNS))
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        parent, name = posixpath.split(str(self.location).rstrip("/"))
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(posixpath.join(parent, f"{{{name}}}")).select("file_id")

    def narrowed_to(self, batch_df: DataFrame) -> "LineTable":
        """Restrict the inbox to a micro-batch's deliveries, including lines outside the batch."""
        return replace(self, announced=checkpoint_with_metrics(batch_df.distinct()))

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(str(self.location))


@dataclass(frozen=True)
class TextFolder(Inbox):
    """A directory of UTF-8 CSV files, ordered by modification time and then path.

    A delivery is identified by its path and modification time, so overwriting a file creates a new
    delivery. This is also how a rejected file is corrected. If ``file_name`` (a name or glob
    pattern) is set, the directory is searched recursively for matching files. If ``limit`` is
    set, each read returns at most that many unprocessed files, oldest first.
    """

    file_name: str | None = None
    limit: int | None = None

    def unread(self, log_df: DataFrame | None) -> Arrivals | None:
        log_df = (
            empty_dataframe(self.spark, DELIVERY_COLUMNS) if log_df is None else log_df
        )

        # Collect only file metadata; the driver needs the paths to plan a scan anyway.
        def list_new_files() -> pa.Table:
            return (
                self._listing()
                .join(log_df, ["path", "arrived_at"], "left_anti")
                .toArrow()
            )

        cutoff = pc.max(list_new_files()["arrived_at"])
        if not cutoff.is_valid:
            return None
        # A listing may include a file but miss a slightly earlier one, so list again to get both.
        eligible = list_new_files().filter(pc.field("arrived_at") <= cutoff)
        batch = eligible.sort_by([("arrived_at", "ascending"), ("path", "ascending")])[
            : self.limit
        ]
        if not batch.num_rows:
            return None
        next_id = scalar(log_df, F.coalesce(F.max("file_id") + 1, F.lit(0)))
        file_ids = pa.array(range(next_id, next_id + batch.num_rows))
        batch_with_ids = batch.append_column("file_id", file_ids).select(
            [*_FILE_COLUMNS]
        )
        files_df = self.spark.createDataFrame(batch_with_ids, to_ddl(_FILE_COLUMNS))
        paths = [literal_path(unquote(uri)) for uri in batch["path"].to_pylist()]
        lines_df = self._numbered_lines(
            paths, files_df, pc.sum(batch["length"]).as_py()
        )
        return Arrivals(lines_df, files_df.select(*_PATH_COLUMNS))

    def everything(self) -> Arrivals:
        return replace(self, limit=None).unread(None) or Arrivals.none(self.spark)

    def _listing(self) -> DataFrame:
        # Since ``content`` is not selected, this lists the files without opening them.
        reader = self.spark.read.format("binaryFile").option("ignoreMissingFiles", True)
        if self.file_name is not None:
            reader = reader.options(
                recursiveFileLookup=True, pathGlobFilter=self.file_name
            )
        arrived_at = _to_utc_ntz("_metadata.file_modification_time").alias("arrived_at")
        return self._scan(reader, [str(self.location)], [arrived_at, "length"])

    def _scan(
        self,
        reader: DataFrameReader,
        paths: list[str],
        columns: list[Column | str],
        n_bytes: int = 0,
    ) -> DataFrame:
        """Read ``path`` and ``columns`` from files, using as few tasks as the input size allows.

        By default, Spark uses one listing task per path and one read task for every few files.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = max(
            n_cores, len(paths) // _FILES_PER_TASK, n_bytes // _BYTES_PER_TASK
        )
        with _LISTING_LOCK, temporary_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}
        ):
            df = reader.load(paths)
        return df.select(F.col("_metadata.file_path").alias("path"), *columns).coalesce(
            n_tasks
        )

    def _numbered_lines(
        self, paths: list[str], files_df: DataFrame, n_bytes: int
    ) -> DataFrame:
        """Assign line numbers using per-split offsets, so large files can be read in parallel."""
        split_key = ["path", "file_block_start"]
        columns = ["_metadata.file_block_start", F.col("value").alias("line")]
        lines_df = self._scan(self.spark.read.format("text"), paths, columns, n_bytes)
        lines_df = materialize(
            lines_df.withColumn("serial", F.monotonically_increasing_id())
        )
        running_total = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy("file_block_start")
        )
        offsets_df = (
            lines_df.groupBy(*split_key)
            .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
            .select(*split_key, (running_total - F.col("last_serial")).alias("shift"))
        )
        line_no = (F.col("serial") + F.col("shift")).cast("int").alias("line_no")
        return lines_df.join(
            broadcast_if_small(offsets_df.join(files_df, "path")), split_key
        ).select("file_id", "arrived_at", line_no, "line")


def _to_utc_ntz(timestamp_col: str) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp_col),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
