"""Tests that skewed groups are salted into small buckets and ranking within them stays exact."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, to_sorted_tuples, make_dataframe
from vestline.llm.crowds import salt_skewed_groups
from vestline.llm.mixing import MixTarget, mix_sources
from vestline.llm.sharding import HashRing, assign_shards

MEMBER_SCHEMA = {"team": pa.string(), "member": pa.int64()}


def test_salting_splits_only_skewed_groups_and_preserves_rows(spark):
    rows = [("full", n) for n in range(100)] + [("varied", n) for n in range(1000)]
    rows += [("copies", 0)] * 1000 + [("copies", n) for n in range(1, 20)]
    total = F.sum("member").alias("total")
    salted_df, bucket_stats = salt_skewed_groups(
        make_dataframe(spark, rows, MEMBER_SCHEMA), ["team"], "member", 100, total
    )
    salted_rows, bucket_stats = (
        salted_df.select(*MEMBER_SCHEMA, "piece").collect(),
        bucket_stats.collect(),
    )
    assert to_sorted_tuples(row[:2] for row in salted_rows) == to_sorted_tuples(rows)
    counts = Counter((row.team, row.piece) for row in salted_rows)
    assert {(row.team, row.piece): row.n_rows for row in bucket_stats} == counts
    assert sum(row.total for row in bucket_stats) == sum(member for _, member in rows)
    assert counts["full", 0] == 100 and max(counts.values()) < 150


def test_sharding_with_hot_key_assigns_contiguous_deterministic_slots(spark):
    rows = [(n, "plain") for n in range(2001)] + [
        (None, f"copy {n}") for n in range(1000)
    ]
    docs = make_dataframe(spark, rows)
    result, repartitioned_result = (
        assign_shards(df, HashRing(4), max_rows_per_window=50).collect()
        for df in (docs, docs.repartition(7))
    )
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(rows)
    assert sorted(row[2:] for row in result) == [
        (shard, slot)
        for shard, size in enumerate([751, 750, 750, 750])
        for slot in range(size)
    ]
    assert to_sorted_tuples(
        (row.doc_id, *row[2:]) for row in result
    ) == to_sorted_tuples((row.doc_id, *row[2:]) for row in repartitioned_result)


def test_mixing_with_skewed_block_meets_quota_exactly(spark):
    rows = [(None, "word", "hot")] * 600 + [(n, "word", "hot") for n in range(300)]
    rows += [(n, "word", None) for n in range(300)]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA | {"source": pa.string()})
    mixed_df = mix_sources(
        docs, MixTarget(entropy=1), blocks_per_source=2, max_rows_per_window=40
    )
    assert to_sorted_tuples(
        mixed_df.select("source", "position").collect()
    ) == to_sorted_tuples(
        (source, (2 * n + 1) / 1200) for source in ("hot", None) for n in range(600)
    )
