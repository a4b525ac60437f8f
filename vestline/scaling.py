"""Partitioning, join and window utilities that stay parallel on large or skewed inputs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from vestline.session import is_local, materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_ROWS_PER_WINDOW = 1_000_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 10_000_000
MAX_ROWS_HELD = 1_000_000

_LINES_PER_CHUNK = 256
_STRING_ARRAY_TYPE = "array<string>"
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to re-read, with statistics collected in a single pass.

    ``ranges`` holds the min and max of each integer and date column, as strings. After ``where``
    and ``select``, the sizes and ranges remain valid as bounds.
    """

    rows: DataFrame
    n_rows: int
    column_bytes: Mapping[str, int]
    ranges: Mapping[str, Sequence[str | None]]
    figures: Mapping[str, Any]

    def where(self, condition: Column) -> "Measured":
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str, **aliases: str) -> "Measured":
        """Select columns, renaming those passed as ``new_name="old_name"``."""
        col_map = {name: name for name in columns} | aliases
        return replace(
            self,
            rows=self.rows.select(*col_map.values()).toDF(*col_map),
            column_bytes={new: self.column_bytes[old] for new, old in col_map.items()},
            ranges={
                new: self.ranges[old]
                for new, old in col_map.items()
                if old in self.ranges
            },
        )

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return 16 * self.n_rows + sum(self.column_bytes.values()) <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a merge hint otherwise.

        Above ``MAX_BROADCAST_BYTES``, a sort-merge join lets adaptive execution handle skewed keys.
        Choosing up front avoids shuffling the other side whenever this side is small.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def dealt_for(self, other: DataFrame, keys: Sequence[str] = ()) -> "Measured":
        """Repartition for a join with ``other`` on ``keys``, or on all columns by default.

        If this side is too large to broadcast, it gets enough partitions to bound their size on
        both sides, and ``other`` is shuffled to match. Repartitioning ``other`` would not work:
        Spark pushes a semi or anti join below a repartition of its left side, so the join falls
        back to the session's shuffle partition count.
        """
        if self.is_small:
            return self
        n_rows = self.n_rows + other.count()
        return replace(
            self, rows=repartition_by_size(self.rows, keys or self.rows.columns, n_rows)
        )


def checkpoint_with_metrics(rows: DataFrame, **aggregates: Column) -> Measured:
    """Checkpoint ``rows``, collecting statistics and ``aggregates`` in the same pass."""
    # Collect ranges as strings, because very old dates do not round-trip through Python.
    range_cols = [
        name
        for name, data_type in rows.dtypes
        if data_type in ("int", "bigint", "date")
    ]
    metrics = {
        "n_rows": F.count("*"),
        **{
            f"{c.name}_bytes": F.sum(_bytes(F.col(c.name), c.dataType))
            for c in rows.schema
        },
        **{
            f"{name}_range": F.array(F.min(name), F.max(name)).cast(_STRING_ARRAY_TYPE)
            for name in range_cols
        },
        **aggregates,
    }
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    rows, observed = (
        materialize(rows.observe(observation, *metric_exprs)),
        observation.get,
    )
    ranges = {name: observed[f"{name}_range"] for name in range_cols}
    aggregate_values = {name: observed[name] for name in aggregates}
    column_bytes = {name: observed[f"{name}_bytes"] or 0 for name in rows.columns}
    return Measured(rows, observed["n_rows"], column_bytes, ranges, aggregate_values)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it only if it is within the threshold."""
    return checkpoint_with_metrics(rows).for_join()


def filter_by_key_ranges(rows: DataFrame, keys: Measured) -> DataFrame:
    """Filter rows to the min/max ranges of ``keys``, enabling data skipping on long histories."""
    dtypes = dict(keys.rows.dtypes)
    for name, bounds in keys.ranges.items():
        rows = rows.where(
            F.col(name).between(*(F.lit(bound).cast(dtypes[name]) for bound in bounds))
        )
    return rows


def filter_by_keys(rows: DataFrame, keys: DataFrame | Measured) -> DataFrame:
    """Semi-join ``rows`` with ``keys``, pushing the key ranges down to the scan."""
    keys = keys if isinstance(keys, Measured) else checkpoint_with_metrics(keys)
    return filter_by_key_ranges(rows, keys).join(
        keys.for_join(), keys.rows.columns, "left_semi"
    )


def _bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        n_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        n_bytes = sum(_bytes(value[field.name], field.dataType) for field in data_type)
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        n_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _bytes(x, element_type)
        )
    else:
        return F.lit(8)
    return 16 + F.coalesce(n_bytes, F.lit(0))


def scalar(rows: DataFrame, aggregate: Column):
    """Eagerly compute one aggregate, so later queries can push it down to scans as a literal."""
    return rows.agg(aggregate).first()[0]


def target_parallelism(spark: SparkSession) -> int:
    """Return the task count that uses all cores, or possibly more as a cluster may scale up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def num_tasks_for_output(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for producing ``n_rows`` rows, in full waves unless output is small."""
    parallelism = target_parallelism(spark)
    n_waves = math.ceil(n_rows / MAX_ROWS_PER_TASK / parallelism)
    return max(1, min(n_waves * parallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)))


def num_tasks_for_shuffle(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for sorting or grouping ``n_rows`` rows so partitions fit in memory."""
    return max(num_tasks_for_output(spark, n_rows), math.ceil(n_rows / MAX_ROWS_HELD))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into bounded-size partitions for a window, join or aggregation.

    The session's shuffle partition count does not scale with table size. If ``n_rows`` is omitted,
    the rows are counted, which for a Parquet table only reads the footers.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return rows.repartition(num_tasks_for_shuffle(rows.sparkSession, n_rows), *keys)


def repartition_for_compute(
    rows: DataFrame, *keys: str, n_results: int = 0
) -> DataFrame:
    """Repartition a small DataFrame before a compute-intensive step.

    Adaptive execution sizes partitions by bytes and would coalesce this input into a few tasks.
    If the work scales with the data, pass the potential output row count as ``n_results``.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(target_parallelism(spark), num_tasks_for_output(spark, n_results)), *keys
    )


def repartition_scan(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a scan that is expensive to parse, unless it already has enough partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines in chunks, so small files stay together and large files are split."""
    return repartition_scan(
        lines, "file_id", F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    )


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed down below ``rows``.

    Spark would otherwise inline a column's parsing expression into every predicate that uses it.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order``.

    Unlike a ranking window, this uses partial aggregation, so skewed keys add no extra cost.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*")


def sort_into_partitions(
    rows: DataFrame, n_partitions: int, order: Sequence[str]
) -> DataFrame:
    """Sort rows across a fixed number of partitions."""
    return rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)


def sort_into_bounded_partitions(
    rows: DataFrame, order: Sequence[str], n_rows: int
) -> DataFrame:
    """Sort up to ``n_rows`` rows into bounded-size partitions.

    Input that fits in a single partition uses the session's default partitioning.
    """
    if n_rows <= MAX_ROWS_HELD:
        return rows.orderBy(*order)
    return sort_into_partitions(
        rows, num_tasks_for_shuffle(rows.sparkSession, n_rows), order
    )


def number_rows(sorted_rows: DataFrame, name: str, first: int = 0) -> DataFrame:
    """Number sorted rows consecutively without shuffling them into a single partition.

    Each number is the row's index within its partition, offset by the sizes of the preceding
    partitions. The rows are checkpointed first, so the numbering is stable across actions.
    """
    with_ids = materialize(
        sorted_rows.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [first]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return with_ids.withColumn(name, offset + F.col(name) % 2**_ROW_BITS)


def with_neighbours(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, lag ``before`` and lead ``after``.

    ``before`` and ``after`` are structs of ``value_cols``. ``key`` must not contain nulls,
    ``order`` must be unique within a key, and ``rows`` should be cheap to re-read. The number of
    distinct ``order`` values bounds the rows per key. If that is too many for one task, each series
    is split into blocks, and positions, lags and leads are then resolved across block boundaries.
    """
    order_values = rows.select(F.struct(*order).alias("step")).distinct()
    payload = F.struct(*value_cols)
    if order_values.count() <= MAX_ROWS_PER_WINDOW:
        return _with_neighbours_in_group(rows, key, order, payload)

    blocks = number_rows(order_values.orderBy("step"), "block")
    blocks = blocks.withColumn("block", F.floor(F.col("block") / MAX_ROWS_PER_WINDOW))
    with_blocks = rows.withColumn("step", F.struct(*order)).join(
        broadcast_if_small(blocks), "step"
    )
    block_window = Window.partitionBy(*key).orderBy("block")
    boundaries = (
        with_blocks.groupBy(*key, "block")
        .agg(
            F.count("*").alias("size"),
            F.min_by(payload, "step").alias("head"),
            F.max_by(payload, "step").alias("tail"),
        )
        .select(
            *key,
            "block",
            (F.sum("size").over(block_window) - F.col("size")).alias("offset"),
            F.lag("tail").over(block_window).alias("before_block"),
            F.lead("head").over(block_window).alias("after_block"),
        )
    )
    return (
        _with_neighbours_in_group(with_blocks, [*key, "block"], order, payload)
        .join(boundaries, [*key, "block"])
        .select(
            *rows.columns,
            (F.col("offset") + F.col("position")).alias("position"),
            F.coalesce("before", "before_block").alias("before"),
            F.coalesce("after", "after_block").alias("after"),
        )
    )


def _with_neighbours_in_group(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    payload: Column,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.lag(payload).over(window).alias("before"),
        F.lead(payload).over(window).alias("after"),
    )
