"""Queries that run each corpus operator on a full table from a folder of ``<name>.parquet`` tables."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.llm.decontamination import flag_contamination
from vestline.llm.frames import staged
from vestline.llm.jaccard_join import assign_similarity_classes
from vestline.llm.mixing import count_tokens, mix_sources
from vestline.llm.pseudonyms import pseudonymise
from vestline.llm.quality import evaluate_quality
from vestline.llm.repeated_passages import remove_repeated_passages
from vestline.llm.sharding import HashRing, assign_shards
from vestline.llm.url_filter import UrlRule, classify_urls
from vestline.llm.warc_reader import read_warc, with_originals
from vestline.llm.warc_writer import write_warc
from vestline.session import scratch_folder
from vestline.sources.parquet import literal_path

PSEUDONYM_KEY_SETTING = "spark.vestline.pseudonyms.secret"
SHARD_RING = HashRing(n_shards=8)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(literal_path(f"{str(folder).rstrip('/')}/{name}.parquet"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return assign_similarity_classes(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record and payload metadata."""
    archive_folder = f"{scratch_folder(spark)}/archives"
    now = datetime.datetime.now(datetime.timezone.utc)
    write_warc(read_table(spark, folder, "pages"), archive_folder, now)
    records = read_warc(spark, archive_folder).select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("headers")["warc-page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return with_originals(staged(records), ["page_id", *payload_cols]).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        _log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
        )
        key = "public key for trial runs"
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, key.encode())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages that also appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, using ``URL_RULES`` or models trained on them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(
        staged(docs), SHARD_RING, tie_break=["size", "text_crc32"]
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap with a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language's calibrated rules."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return evaluate_quality(docs, labels).drop("n_lines", "n_capitals", "n_non_letters")


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance sources into a corpus-sized mix, with one row per sampled document occurrence."""
    docs = read_table(spark, folder, "documents")
    token_counts = docs.select(
        "doc_id", "source", count_tokens(docs["text"]).alias("n_tokens")
    )
    return mix_sources(staged(token_counts), n_tokens=F.col("n_tokens"))
