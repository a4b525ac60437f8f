"""Test shard assignment against a reference that inserts keys sequentially into the hash ring."""

import bisect
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, to_sorted_tuples, make_dataframe
from vestline.llm import queries
from vestline.llm.sharding import HashRing, assign_shards, write_shards


def make_doc_ids(spark, n_rows, n_partitions=4):
    return spark.range(0, n_rows, 1, n_partitions).toDF("doc_id")


def assign_shards_sequentially(docs, ring):
    node_positions, node_shards = zip(*ring.nodes())
    position = F.xxhash64(F.lit(ring.seed), "doc_id")
    keys = docs.select(position, F.xxhash64(position), "doc_id").collect()
    capacities = ring.capacities(len(keys))
    loads = Counter()
    for node, _, doc_id in sorted(
        (bisect.bisect_left(node_positions, key_hash), *rest)
        for key_hash, *rest in keys
    ):
        while loads[shard := node_shards[node % len(node_shards)]] >= capacities[shard]:
            node += 1
        yield doc_id, shard, loads[shard]
        loads[shard] += 1


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == n) for n in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize(
    "ring",
    [HashRing(8), HashRing(5, virtual_nodes=2), HashRing(7, 4, slack=0.1, seed=3)],
)
def test_shard_assignment_matches_sequential_insertion(spark, ring):
    docs = make_doc_ids(spark, 3003)
    assert to_sorted_tuples(assign_shards(docs, ring).collect()) == to_sorted_tuples(
        assign_shards_sequentially(docs, ring)
    )


def test_adding_shards_or_rows_reassigns_few_keys(spark):
    def get_assignments(n_rows, n_shards):
        return dict(
            assign_shards(make_doc_ids(spark, n_rows), HashRing(n_shards))
            .drop("slot")
            .collect()
        )

    baseline = get_assignments(20_000, 8)
    with_extra_shard = get_assignments(20_000, 9)
    with_extra_rows = get_assignments(22_000, 8)
    assert sum(baseline[key] != with_extra_shard[key] for key in baseline) < 0.2 * len(
        baseline
    )
    assert sum(baseline[key] != with_extra_rows[key] for key in baseline) < 0.05 * len(
        baseline
    )


def test_shards_stay_balanced_with_hot_null_and_duplicate_keys(spark):
    rows = (
        [(7, str(n)) for n in range(300)]
        + [(None, None)] * 40
        + [(n, "") for n in range(63)]
    )
    schema = DOCUMENT_SCHEMA | {name: pa.string() for name in ("arc", "rank", "shard")}
    docs = make_dataframe(spark, [(*row, *"abc") for row in rows], schema)
    result = assign_shards(docs, HashRing(8), tie_break=["text"]).collect()
    assert_balanced_and_contiguous(result, 8)
    assert to_sorted_tuples(row[:4] for row in result) == to_sorted_tuples(
        (*row, "a", "b") for row in rows
    )
    repartitioned_result = assign_shards(
        docs.repartition(5), HashRing(8), tie_break=["text"]
    ).collect()
    assert to_sorted_tuples(repartitioned_result) == to_sorted_tuples(result)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    result = assign_shards(make_doc_ids(spark, n_rows), HashRing(8)).collect()
    assert len(result) == n_rows
    assert_balanced_and_contiguous(result, 8)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_doc_ids(spark, 900), HashRing(3)), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(300))


def test_document_shards_reports_text_size_and_checksum(spark, tmp_path):
    rows = [*enumerate([None, "", "é😀", "long " * 200_000, *map(str, range(30))])]
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_shards(spark, tmp_path).collect()
    assert_balanced_and_contiguous(result, 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert sorted(row[:4] for row in result) == expected
