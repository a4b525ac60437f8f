"""Read Parquet tables with explicit schemas."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.tables import Table, to_ddl


@dataclass(frozen=True)
class TableFolder:
    """A read-only directory that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return f"{str(self.location).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table.columns, [self.path(table)])


def read_parquet(
    spark: SparkSession, columns: Mapping[str, str], paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files without schema inference. Columns missing from a file are null."""
    if not paths:
        return empty_dataframe(spark, columns)
    return spark.read.schema(to_ddl(columns)).parquet(*map(literal_path, paths))


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    null_cols = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    ]
    return spark.range(1).select(*null_cols).limit(0)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
