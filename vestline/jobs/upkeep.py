"""Store initialization and table maintenance."""

from collections.abc import Iterable, Mapping
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.filesystem import FilePath
from vestline.functions.codes import is_regulator_curve
from vestline.functions.columns import any_null
from vestline.scaling import (
    repartition_by_size,
    broadcast_if_small,
    sort_into_bounded_partitions,
)
from vestline.sources.parquet import literal_path, empty_dataframe, read_parquet
from vestline.sources.store import Append, Change, StagedWrite, Replace, Store
from vestline.tables import CORE_TABLES, CURVE_HEADERS, CURVE_POINTS, Table

_EXAMPLES_SHOWN = 5


class KeyConstraintError(ValueError):
    """Raised when rows are rejected because of null or duplicate keys."""


def initialize_tables(store: Store, initial_data: Mapping[Table, DataFrame]) -> None:
    """Create any missing core tables and import ``initial_data`` unchanged.

    Keys that are already stored are skipped, so initialization is idempotent. If any remaining
    row has a null or duplicate key, no rows are imported.
    """
    store.create(*CORE_TABLES)
    row_counts = {table: df.count() for table, df in initial_data.items()}
    new_data = {
        table: _filter_new_rows(store, table, df, row_counts[table])
        for table, df in initial_data.items()
    }
    headers = store.read(CURVE_HEADERS)
    headers = headers.unionByName(new_data.get(CURVE_HEADERS, headers.limit(0)), True)
    appends = [
        Append(table, _sort_for_write(table, df, row_counts[table], headers))
        for table, df in new_data.items()
    ]
    _validate_keys_and_commit(store, appends)


def replace_settings(store: Store, settings: Mapping[Table, DataFrame]) -> None:
    """Overwrite the stored curve pairs or mortality basis."""
    _validate_keys_and_commit(
        store, [Replace(table, df) for table, df in settings.items()]
    )


def compute_table_counts(
    store: Store, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Count the rows, distinct keys and rows containing nulls in each table."""

    def count_table(table: Table) -> DataFrame:
        key_cols = table.key or list(table.columns)
        df = store.read(table).select(
            *key_cols, any_null(table.columns).alias("has_null")
        )
        counts_per_key = (
            repartition_by_size(df, key_cols)
            .groupBy(*key_cols)
            .agg(F.count("*").alias("n"), F.count_if("has_null").alias("n_null"))
        )
        return counts_per_key.agg(
            F.lit(table.name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.coalesce(F.sum("n_null"), F.lit(0)).alias("n_incomplete"),
        )

    return reduce(DataFrame.union, map(count_table, tables))


def compact_table(store: Store, table: Table) -> None:
    """Compact a table's small files, sorting the rows so that scans can skip files."""
    df = store.read(table, bookkeeping=True)
    store.commit(
        Replace(
            table, _sort_for_write(table, df, df.count(), store.read(CURVE_HEADERS))
        )
    )


def find_orphan_files(store: Store, table: Table) -> DataFrame:
    """Return the ``path`` and ``length`` of each file left by old table versions or failed runs.

    Nothing is deleted. The files are safe to remove once all earlier jobs and readers have finished.
    """
    spark = store.spark
    table_dir = f"{store.root}/{table.name}"
    if not FilePath(spark, table_dir).exists():
        return empty_dataframe(spark, {"path": "string", "length": "bigint"})
    active_files = [(basename(uri),) for uri in store.read(table).inputFiles()]
    return (
        spark.read.load(
            literal_path(table_dir), format="binaryFile", recursiveFileLookup=True
        )
        .select("path", "length", F.col("_metadata.file_name").alias("name"))
        .join(spark.createDataFrame(active_files, "name string"), "name", "left_anti")
        .drop("name")
    )


def _filter_new_rows(
    store: Store, table: Table, df: DataFrame, n_rows: int
) -> DataFrame:
    """Return the rows whose keys are not yet stored.

    Forces a sort-merge join, because sorted keys compress so well that Spark would broadcast them.
    """
    stored_keys = store.read(table).select(*table.key)
    stored_keys = repartition_by_size(
        stored_keys, table.key, n_rows + stored_keys.count()
    )
    return df.join(stored_keys.hint("merge"), table.key, "left_anti")


def _sort_for_write(
    table: Table, df: DataFrame, n_rows: int, headers: DataFrame
) -> DataFrame:
    """Sort rows for writing. Only published curve points are updated, so they get separate files."""
    if table is not CURVE_POINTS:
        return sort_into_bounded_partitions(df, table.sort_order, n_rows)
    published_ids = broadcast_if_small(
        headers.where(is_regulator_curve()).select("projection_id")
    )
    subsets = (
        df.join(published_ids, "projection_id", how)
        for how in ("left_anti", "left_semi")
    )
    fitted_points, published_points = (
        sort_into_bounded_partitions(subset, table.sort_order, n_rows)
        for subset in subsets
    )
    return fitted_points.union(published_points)


def _validate_keys_and_commit(store: Store, changes: list[Change]) -> None:
    """Validate keys on the staged files before committing, so the source is read only once."""
    if not changes:
        return
    staged_writes = store.draft(*changes)
    invalid_keys = reduce(
        DataFrame.union,
        (_find_invalid_keys(store, staged_write) for staged_write in staged_writes),
    )
    examples = invalid_keys.orderBy("key").take(_EXAMPLES_SHOWN)
    if examples:
        raise KeyConstraintError(
            "null or repeated keys: " + "; ".join(row.key for row in examples)
        )
    store.publish(*staged_writes)


def _find_invalid_keys(store: Store, staged_write: StagedWrite) -> DataFrame:
    table_name = staged_write.table.name
    key_cols = staged_write.table.key
    return (
        repartition_by_size(
            read_parquet(store.spark, staged_write.table.columns, staged_write.added),
            key_cols,
        )
        .groupBy(*key_cols)
        .count()
        .where(any_null(key_cols) | (F.col("count") > 1))
        .select(
            F.concat_ws(
                " ", F.lit(table_name), F.struct(*key_cols).cast("string")
            ).alias("key")
        )
    )
