"""Approximate quantiles and distinct counts using mergeable sketches to avoid per-group sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
REGISTER_BITS = 14

_DOUBLE_DIGITS = 15


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of a decimal column per group. Each estimate is a value in its group."""
    data_type = df.schema[value_col].dataType
    value = F.col(value_col)
    nearest_double = value.cast("double").alias("nearest_double")
    fractions = [percentile / 100 for percentile in percentiles]
    sketch = F.percentile_approx(nearest_double, fractions, QUANTILE_ACCURACY)
    estimates = (
        df.where(value.isNotNull())
        .groupBy(group_col)
        .agg(F.count("*").alias("n_values"), sketch.alias("nearest_double"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            group_col, "n_values", F.inline(F.arrays_zip("percent", "nearest_double"))
        )
    )
    # The sketch stores doubles, so look up the originals of the rare values that lose precision.
    precision_limit = 10 ** (_DOUBLE_DIGITS - data_type.scale)
    high_precision_values = (
        df.where((value >= precision_limit) | (value <= -precision_limit))
        .groupBy(group_col, nearest_double)
        .agg(F.min(value).alias("original"))
    )
    estimate = F.coalesce("original", F.col("nearest_double").try_cast(data_type))
    return estimates.join(
        high_precision_values, [group_col, "nearest_double"], "left"
    ).select(group_col, "percent", "n_values", estimate.alias("estimate"))


def estimate_distinct_contracts(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct contract counts per year and product, per year, and overall.

    Sketches are built once at the finest grain, then merged to compute the subtotals.
    """
    sketches = snapshots.groupBy(F.year("value_date").alias("year"), "table_code").agg(
        F.count("*").alias("n_snapshots"),
        F.hll_sketch_agg("contract_no", REGISTER_BITS).alias("sketch"),
    )
    level = F.when(F.grouping("year") == 1, "all").when(
        F.grouping("table_code") == 1, "year"
    )
    return (
        sketches.rollup("year", "table_code")
        .agg(
            level.otherwise("year_code").alias("level"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_contracts"),
        )
        .select("level", "year", "table_code", "n_snapshots", "n_contracts")
    )
