"""DataFrame and column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.session import scratch_folder, temporary_settings
from vestline.sources.parquet import literal_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STAGING_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, as text batches are held off-heap in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory and read them back.

    The data survives executor loss. Unlike a checkpoint, a Parquet table supports column pruning
    and has a known size, which Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    with temporary_settings(spark, _STAGING_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates while allowing AQE to split skewed partitions.

    AQE only handles skew when both sides of a join are shuffled. Recomputing the join keys hides
    the aggregate's existing partitioning and forces that shuffle. The merge hint prevents a
    broadcast: Spark estimates exploded data at its pre-explode row count and would collect
    millions of rows.
    """
    aggregates = aggregates.withColumns({key: F.greatest(key, key) for key in keys})
    return rows.join(aggregates.hint("merge"), [*keys], how)


def row_key(docs: DataFrame) -> Column:
    """Build a join key for ``docs`` that works even if ``doc_id`` is null or not unique."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def select_key_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as UTF-8 bytes, so tasks can skip decoding."""
    return docs.select(
        row_key(docs).alias("key"), docs["text"].cast("binary").alias("text")
    )


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_cols))


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``pack_columns`` and add ``result_cols``, replacing input columns of the same name."""
    return rows.select(_with_fields(F.col("row"), result_cols).alias("row")).select(
        "row.*"
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _with_fields(struct: Column, fields: Mapping[str, Column]) -> Column:
    for name, value in fields.items():
        struct = struct.withField(name, value)
    return struct


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*_alias_columns(fields))


def make_nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element re-evaluation."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def scan_step(sums: Column, stride: Column) -> Column:
        updated = F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), updated).otherwise(sums)

    return F.aggregate(
        make_nested_literal([2**bit for bit in range(31)], "array<int>"),
        values,
        scan_step,
    )
