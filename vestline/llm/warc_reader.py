"""Read WARC files in parallel splits without an index.

A task that starts mid-file cannot distinguish a top-level record from an archive embedded in a
payload. Each task therefore only reports *candidates*: offsets at which a record parses, along with
the offset of the next record. The valid records are those reachable from the start of the file.
They are found by pointer jumping, first within each split and then across splits.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vestline.llm.frames import join_group_aggregates, staged
from vestline.llm.warc_records import ArchiveReader
from vestline.scaling import target_parallelism
from vestline.sources.parquet import literal_path

# Approximate total input size per task. A task holds only one split in memory at a time.
_BYTES_PER_TASK = 2**30
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of a file."""


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 2**23, salvage: bool = False
) -> DataFrame:
    """Read a directory of uncompressed or per-record gzipped WARC files, one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` (keyed by lowercase name) and ``payload``. Missing headers are null, and empty files
    or directories produce no rows. A broken record chain raises ``CorruptArchiveError`` unless
    ``salvage`` is set, in which case the records before the corruption are returned.
    ``split_bytes`` does not affect the result.
    """
    listing = spark.read.format("binaryFile").load(literal_path(input_dir))
    files = staged(listing.select(F.col("_metadata.file_path").alias("path"), "length"))
    files = files.where("length > 0").withColumn(
        "n_splits", F.ceil(F.col("length") / split_bytes)
    )
    file_stats = files.agg(
        F.sum("n_splits"), F.max("n_splits"), F.sum("length")
    ).first()
    n_splits, max_splits_per_file, n_bytes = (value or 1 for value in file_stats)
    n_tasks = min(
        n_splits,
        max(2 * target_parallelism(spark), math.ceil(n_bytes / _BYTES_PER_TASK)),
    )

    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.select("path", F.explode(split_offsets).alias("offset"))
    candidates = staged(
        _find_candidate_records(splits.repartition(n_tasks), split_bytes)
    )
    entries = _find_split_entries(candidates, max_splits_per_file)
    if not salvage:
        _validate_record_chains(files, entries)

    headers = F.col("headers")
    return _read_records(
        entries.select("path", "offset").repartition(n_tasks), split_bytes
    ).select(
        "path",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "headers",
        "payload",
    )


def with_originals(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the record each revisit refers to.

    It is null for non-revisit records and unresolved references. Scans ``records`` three times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = join_group_aggregates(revisits, originals, ["refers_to"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, ArchiveReader, int, int]]:
    """Yield the path, an open reader, the offset and the split end for each ``(path, offset)``."""
    for batch in batches:
        for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
            with closing(ArchiveReader(path)) as reader:
                yield path, reader, offset, (offset // split_bytes + 1) * split_bytes


def _find_candidate_records(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate and its ``exit``, the offset where its chain leaves the split or breaks."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, reader, start, end in _open_splits(batches, split_bytes):
            offsets = reader.magic_offsets(start, end)
            links = [
                (pos, record.successor)
                for pos in offsets
                if (record := reader.record_at(pos))
            ]
            if links:
                offset, successor = np.array(links).T
                columns = [
                    [path] * len(links),
                    offset,
                    _resolve_chain_ends(offset, successor),
                ]
                yield pa.record_batch(columns, ["path", "offset", "exit"])

    return splits.mapInArrow(scan_splits, "path string, offset long, exit long")


def _resolve_chain_ends(offsets: np.ndarray, targets: np.ndarray) -> np.ndarray:
    while True:
        target_idx = np.searchsorted(offsets, targets).clip(max=len(offsets) - 1)
        has_next = offsets[target_idx] == targets
        if not has_next.any():
            return targets
        targets = np.where(has_next, targets[target_idx], targets)


def _find_split_entries(candidates: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Find the first valid record of each split. Each iteration doubles the splits a jump spans."""
    exits = candidates.select("path", F.col("exit").alias("offset"))
    entry_offsets = exits.union(
        candidates.where("offset = 0").select("path", "offset")
    ).distinct()
    pointers = candidates.join(
        entry_offsets, ["path", "offset"], "left_semi"
    ).withColumns({"jump": F.col("exit"), "is_reached": F.col("offset") == 0})
    pointers = staged(pointers)
    for _ in range((max_splits_per_file - 1).bit_length()):
        reachable = pointers.where("is_reached").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_pointers = pointers.selectExpr(
            "path", "offset AS jump", "jump AS next_jump"
        )
        pointers = staged(
            pointers.join(reachable, ["path", "offset"], "left")
            .join(next_pointers, ["path", "jump"], "left")
            .withColumns(
                {
                    "jump": F.col("next_jump"),
                    "is_reached": F.nvl("landed", "is_reached"),
                }
            )
            .select(*pointers.columns)
        )
    return pointers.where("is_reached")


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("end"))
    corrupt_file = (
        files.join(chain_ends, "path", "left")
        .where(F.zeroifnull("end") != F.col("length"))
        .first()
    )
    if corrupt_file:
        raise CorruptArchiveError(
            f"no whole record at byte {corrupt_file.end or 0} of {corrupt_file.path}"
        )


def _read_records(entries: DataFrame, split_bytes: int) -> DataFrame:
    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, reader, offset, end in _open_splits(batches, split_bytes):
            rows = []
            while offset < end and (record := reader.record_at(offset)):
                if record.headers:
                    values = path, offset, record.headers, record.payload()
                    rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
                offset = record.successor
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return entries.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))
