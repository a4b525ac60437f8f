"""Salting of skewed groups to limit the size of window partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import staged
from vestline.scaling import broadcast_if_small


def salt_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    max_rows: int,
    *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a salt, ``piece``, that splits groups over ``max_rows`` into buckets of about that size.

    Returns the salted rows and a staged DataFrame with ``n_rows`` and ``agg_exprs`` per bucket. The
    salt is a hash of ``id_col``, unless more than ``max_rows`` rows in a group share that value too.
    Those rows go to additional buckets by physical position, which is nondeterministic, so they are
    staged to keep it stable across task retries. ``group_cols`` and ``id_col`` must be non-null.
    """

    def compute_bucket_stats(salted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        bucket_stats = salted_df.groupBy(*group_cols, "piece").agg(
            F.count("*").alias("n_rows"), *agg_exprs
        )
        return salted_df, staged(bucket_stats)

    unsalted_df, bucket_stats = compute_bucket_stats(df.withColumn("piece", F.lit(0)))
    n_buckets = F.ceil(F.col("n_rows") / max_rows).alias("n_pieces")
    skewed_groups = bucket_stats.where(F.col("n_rows") > max_rows).select(
        *group_cols, n_buckets
    )
    if skewed_groups.isEmpty():
        return unsalted_df, bucket_stats

    def compute_salt(value: Column) -> Column:
        return F.zeroifnull(F.pmod(F.xxhash64(value), "n_pieces"))

    key_cols = [*group_cols, id_col]
    hot_keys = broadcast_if_small(
        df.groupBy(*key_cols).count().where(F.col("count") > max_rows)
    )
    joined_df = df.join(broadcast_if_small(skewed_groups), [*group_cols], "left")
    hashed_df = joined_df.join(hot_keys, key_cols, "left_anti").withColumn(
        "piece", compute_salt(F.col(id_col))
    )
    hot_rows_df = joined_df.join(hot_keys, key_cols, "left_semi").withColumn(
        "piece", F.col("n_pieces") + compute_salt(F.monotonically_increasing_id())
    )
    return compute_bucket_stats(
        hashed_df.unionByName(staged(hot_rows_df)).drop("n_pieces")
    )
