"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema. See the operators in ``vestline.llm`` for how nulls and duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from vestline.llm import decontamination, jaccard_join, mixing, quality, sharding
from vestline.llm.frames import staged
from vestline.llm.queries import SHARD_RING, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on ``labels``."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance sources by downsampling the large ones, which avoids reintroducing duplicates.

    The quotas add up to at least 80% of the tokens, however small a source is.
    """
    return mixing.downsample_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, breaking ID ties by text."""
    return sharding.assign_shards(docs, SHARD_RING, tie_break=["text"])


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
