"""Test the code paths for large or skewed data by lowering the thresholds that trigger them."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_flat_curve_points,
    make_dataframe,
    make_curve_header,
    snapshot,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql
from vestline import scaling
from vestline.operators.curve_versions import join_points
from vestline.operators.portfolio import term_periods
from vestline.plans import contracts, curves, feeds, liabilities
from vestline.plans.catalogue import named_queries, sql_statements
from vestline.sources.inbox import TextFolder
from vestline.sources.parquet import TableFolder
from vestline.tables import CONTRACT_SNAPSHOTS, CURVE_HEADERS, CURVE_POINTS


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    keys_df = spark.range(1_000).select(((F.col("id") * 37) % 1_000).alias("key"))
    filtered_df = scaling.sort_into_partitions(keys_df, 10, ["key"]).where(
        "key < 50 OR key >= 700"
    )
    numbered_df = scaling.number_rows(filtered_df, "number", first=2**40)
    expected = [*range(50), *range(700, 1_000)]
    assert to_sorted_tuples(numbered_df, "number", "key") == list(
        enumerate(expected, start=2**40)
    )
    assert numbered_df.rdd.getNumPartitions() == 10


def test_splitting_skewed_window_into_blocks_preserves_neighbours(spark, monkeypatch):
    skewed_df = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 40).alias("key"),
        F.nullif("id", F.lit(0)).alias("order"),
        F.nullif(F.col("id") % 4, F.lit(0)).alias("value"),
    )
    expected_df = scaling.with_neighbours(skewed_df, ["key"], ["order"], ["value"])
    monkeypatch.setattr(scaling, "MAX_ROWS_PER_WINDOW", 7)
    split_df = scaling.with_neighbours(skewed_df, ["key"], ["order"], ["value"])
    assert split_df.columns == expected_df.columns
    assert split_df.count() == 300 and split_df.exceptAll(expected_df).isEmpty()


def test_broadcast_join_depends_on_measured_size(spark, plan_of, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 100_000)

    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn(
            "texts", F.array(F.repeat(F.lit("x"), text_length))
        )
        return plan_of(
            spark.range(100).join(scaling.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(20_000)


def test_filter_by_keys_pushes_down_key_range(spark, sample, plan_of):
    points = TableFolder(spark, sample).read(CURVE_POINTS)
    filtered_df = scaling.filter_by_keys(
        points, spark.range(70, 75, 2).toDF("projection_id")
    )
    plan = plan_of(filtered_df)
    assert (
        "GreaterThanOrEqual(projection_id,70), LessThanOrEqual(projection_id,74)"
        in plan
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        points.where("projection_id IN (70, 72, 74)")
    )
    assert scaling.filter_by_keys(
        points, spark.range(0).toDF("projection_id")
    ).isEmpty()


def test_uses_skew_join_when_lookup_exceeds_broadcast_limit(
    spark, plan_of, configure, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    lines = spark.range(0, 40_000, 1, 8).select(
        skewed_key.alias("id"), F.sha1(F.hex("id")).alias("line")
    )
    joined_df = lines.join(
        scaling.broadcast_if_small(spark.range(1, 1_000)), "id", "left_anti"
    )
    assert len(joined_df.collect()) == 39_500
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "load_swap_quotes",
        "verify_curves",
        "quote_merge_audit",
        "quote_revision_history",
        "regulator_reissues",
        "contract_present_values",
        "liability_history",
    ],
)
def test_results_match_sql_with_broadcast_disabled_and_windows_split(
    spark, sample, configure, monkeypatch, name
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(scaling, "MAX_ROWS_PER_WINDOW", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = named_queries()[name](spark, sample)
    assert_same_rows(result_df.toArrow(), run_sql(sql_statements()[name], sample))


def test_valuation_date_and_liquid_tenor_filters_are_pushed_down(
    spark, sample, plan_of
):
    assert "EqualTo(value_date,2025-12-31)" in plan_of(
        contracts.cashflow_ladder(spark, sample)
    )
    assert "In(tenor, [10,2,3,5])" in plan_of(curves.curve_requests(spark, sample))


def test_lines_are_split_and_curves_fitted_only_once(spark, sample, plan_of):
    assert plan_of(feeds.contract_key_violations(spark, sample)).count("split(") == 1
    assert (
        plan_of(liabilities.liability_under_past_curves(spark, sample)).count(
            "EvalPython"
        )
        == 1
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(liabilities.largest_liabilities(spark, sample))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_many_small_files_are_listed_and_read_in_few_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_files = 40 + 4 * sc.defaultParallelism
    for i in range(n_files):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "swaps.csv").write_text(f"header\n{i}\n")
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        lines = (
            TextFolder(spark, str(tmp_path), file_name="swaps.csv").everything().lines
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_files / 2
    file_indices = [int(row.line) for row in lines.where("line_no = 2").collect()]
    assert sorted(file_indices) == list(range(n_files))


def test_term_periods_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_ROWS_HELD", 10)
    periods = term_periods(
        make_dataframe(spark, CONTRACT_SNAPSHOTS, [*map(snapshot, range(200))])
    )
    assert periods.rdd.getNumPartitions() == 20
    assert periods.count() == 200


def test_join_points_uses_shuffled_hash_join_when_headers_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 0)
    headers = make_dataframe(
        spark,
        CURVE_HEADERS,
        [make_curve_header(n, "2025-12-31", f"S{n}") for n in (1, 3, 9)],
    )
    points = make_dataframe(
        spark,
        CURVE_POINTS,
        [row for n in range(5) for row in make_flat_curve_points(n, (0, 12))],
    )
    joined_df = join_points(headers, points)
    plan = plan_of(joined_df)
    assert re.search(r"ShuffledHashJoin .* BuildLeft", plan) and "Sort" not in plan
    assert to_sorted_tuples(joined_df, "projection_id", "swap_id", "month") == [
        (n, f"S{n}", month) for n in (1, 3) for month in (0, 12)
    ]
