"""Tests for the shared DataFrame helpers and connected components."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_sorted_tuples,
    find_connected_components,
    make_dataframe,
)
from vestline.llm import sparse_joins
from vestline.llm.components import find_component_roots
from vestline.llm.frames import (
    join_group_aggregates,
    pack_columns,
    prefix_sums,
    staged,
    unpack_columns,
)
from vestline.session import shared_folder


def test_staging_writes_to_shared_folder_and_preserves_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    df = staged(spark.range(10).repartition(2))
    assert df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
    assert {name: spark.conf.get(name) for name in original_conf} == original_conf


def test_pack_unpack_preserves_special_column_names_and_overwrites_result_columns(
    spark,
):
    df = spark.sql("SELECT 1 AS row, 2 AS `a.b`, 3 AS Shard, 4 AS work")
    result = unpack_columns(
        pack_columns(df, work=F.lit(9)), shard=F.col("work"), extra=F.lit(5)
    )
    assert result.first().asDict() == {
        "row": 1,
        "a.b": 2,
        "shard": 9,
        "work": 4,
        "extra": 5,
    }


def test_prefix_sums_returns_running_totals(spark):
    arrays = [[], [4], list(range(1, 70))]
    df = make_dataframe(
        spark, [(values,) for values in arrays], {"values": pa.list_(pa.int32())}
    )
    totals = [row[0] for row in df.select(prefix_sums(F.col("values"))).collect()]
    assert sorted(totals, key=len) == [list(accumulate(values)) for values in arrays]


def test_group_aggregate_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "group", F.expr("IF(id % 3 = 0, 0, id)")
    )
    joined_df = join_group_aggregates(
        df, df.groupBy("group").agg(F.min("id").alias("first")), ["group"]
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_group_aggregate_join_does_not_broadcast_exploded_rows(spark, capsys):
    bands = F.explode(F.sequence(F.lit(0), F.lit(99)))
    df = staged(spark.range(1_000)).select(bands.alias("band"))
    joined_df = join_group_aggregates(df, df.groupBy("band").count(), ["band"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert joined_df.where("count = 1000").count() == 100_000


@pytest.mark.parametrize(
    "slot_bits", [20, 3, 1], ids=["roomy", "crowded", "unfiltered"]
)
def test_sparse_join_matches_regular_join(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(sparse_joins, "SLOT_BITS", slot_bits)
    left_df = spark.range(900).select(
        F.struct(F.expr("nullif(id % 600, 3) AS n")).alias("key"), "id"
    )
    right_df = staged(
        left_df.where("id % 3 = 0 AND id < 600").withColumnRenamed("id", "note")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = left_df.join(right_df, "key", how).collect()
        assert to_sorted_tuples(
            sparse_joins.sparse_join(left_df, right_df, how).collect()
        ) == to_sorted_tuples(expected)


def test_finds_component_roots_for_chains_stars_and_self_loops(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 30)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(200, 260)), (7000, 7000)]
    edges += [
        (rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_component_roots(
        make_dataframe(spark, edges, {"a": pa.int64(), "b": pa.int64()})
    ).collect()
    assert sorted(roots) == sorted(
        (n, min(c)) for n, c in expected.items() if n != min(c)
    )
