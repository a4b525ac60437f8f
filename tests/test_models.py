"""Test approximate queries and trained models for error bounds and held-out accuracy."""

import json
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    populate_store,
    make_dataframe,
    make_quote_set,
    snapshot,
    to_sorted_tuples,
)
from tests.comparing import run_sql
from vestline import tables
from vestline.jobs import learning
from vestline.models import benefits, imputation
from vestline.models.representatives import (
    TooFewRepresentativesError,
    select_representatives,
    yearly_benefits,
)
from vestline.models.suspect_quotes import score_quote_sets
from vestline.operators.projection import (
    project_benefits,
    get_latest_portfolio,
    select_projectable,
)
from vestline.plans import contracts, curves, quotes, trial_runs
from vestline.plans.catalogue import prepend_views
from vestline.session import materialize
from vestline.sources.parquet import TableFolder
from vestline.sources.replies import get_latest_benefit_replies
from vestline.sources.store import create_scratch_store


def query_to_pandas(query, folder) -> pd.DataFrame:
    return run_sql(prepend_views(query), folder).to_pandas()


def collect_to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "plan, n_percents, statement",
    [
        (
            contracts.approx_guarantee_quantiles,
            5,
            "SELECT value_date AS key, guarantee AS value FROM contract_snapshots",
        ),
        (
            curves.approx_residual_quantiles,
            4,
            "-- Uses: residuals\nSELECT year(value_date) AS key, abs(bps) AS value FROM residuals",
        ),
    ],
    ids=["guarantees", "residuals"],
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder, plan, n_percents, statement
):
    groups = (
        query_to_pandas(statement, folder).dropna().groupby("key").value.apply(sorted)
    )
    estimates = plan(spark, folder).collect()
    assert len(estimates) == n_percents * len(groups) > 0
    for key, percentile, n_values, estimate in estimates:
        values = groups[key]
        assert n_values == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) <= (percentile / 100 + 0.001) * n_values + 1
        )
        assert (
            bisect_right(values, estimate) >= (percentile / 100 - 0.001) * n_values - 1
        )


def test_distinct_counts_are_within_five_percent(spark, folder):
    query = """
        SELECT ['year_code', 'year', NULL, 'all'][grouping(year, table_code) + 1] AS level,
               year, table_code, count(*) AS n_snapshots, count(DISTINCT contract_no) AS n_contracts
        FROM (SELECT *, year(value_date) AS year FROM contract_snapshots)
        GROUP BY ROLLUP (year, table_code)"""
    exact_counts = [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]
    approx_counts = contracts.approx_distinct_contracts(spark, folder).collect()
    assert {row[:4]: row[4] for row in approx_counts} == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.05, abs=2
    )


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_representatives_reproduce_yearly_benefits(spark, data_dir, awkward, scale):
    folder = awkward if scale == "awkward" else str(data_dir / scale)
    query = "-- Uses: benefits\nSELECT month // 12 AS year, sum(benefit) AS total FROM benefits"
    exact_totals = (
        query_to_pandas(f"{query} GROUP BY year", folder).set_index("year").total
    )
    ladder = collect_to_pandas(
        trial_runs.approx_cashflow_ladder(spark, folder)
    ).sort_values("year")
    assert list(ladder.year) == list(range(150))
    assert 0 < ladder.n_representatives.min() == ladder.n_representatives.max() <= 5_000
    expected = exact_totals.reindex(range(150), fill_value=0)
    np.testing.assert_allclose(
        ladder.benefit, expected, rtol=0, atol=0.01 * exact_totals.abs().max()
    )


@pytest.mark.parametrize("limit", [3, 200])
def test_representatives_cover_all_contracts_with_small_limit(spark, sample, limit):
    input_tables = TableFolder(spark, sample)
    store = create_scratch_store(input_tables, tables.CONTRACT_SNAPSHOTS)
    basis = input_tables.read(tables.MORTALITY_BASIS)
    learning.store_representatives(store, basis, limit, max_error=np.inf)
    representatives = collect_to_pandas(store.read(tables.REPRESENTATIVE_CONTRACTS))
    portfolio = get_latest_portfolio(
        input_tables.read(tables.CONTRACT_SNAPSHOTS), basis
    )
    assert len(representatives) <= limit and (representatives.weight > 0).all()
    assert representatives.n_contracts.sum() == portfolio.contracts.count()


@pytest.mark.parametrize(
    "changes",
    [
        {"pay_period": "int(1 + contract_no % 40)"},
        {"pay_period": "int(1 + contract_no % 50)"},
        {
            "pay_period": "int(1 + contract_no % 50)",
            "guarantee": "IF(hash(contract_no) > 0, guarantee, -guarantee)",
        },
    ],
    ids=["to_40_years", "to_50_years", "mixed_signs"],
)
def test_representative_error_is_within_one_percent_for_varied_portfolio(
    spark, data_dir, changes
):
    input_tables = TableFolder(spark, str(data_dir / "sf0.1"))
    column_overrides = {name: F.expr(sql_expr) for name, sql_expr in changes.items()}
    snapshots = input_tables.read(tables.CONTRACT_SNAPSHOTS).withColumns(
        column_overrides
    )
    basis = input_tables.read(tables.MORTALITY_BASIS)
    portfolio = get_latest_portfolio(snapshots, basis).contracts
    representatives = materialize(select_representatives(portfolio))
    ladder = collect_to_pandas(
        yearly_benefits(select_projectable(representatives, basis))
    ).sort_values("year")

    yearly_totals_df = (
        project_benefits(portfolio).groupBy(F.floor(F.col("month") / 12)).sum("benefit")
    )
    exact_totals = pd.Series(dict(yearly_totals_df.collect())).reindex(
        range(150), fill_value=0
    )
    assert (
        representatives.where("weight > 0").count()
        == ladder.n_representatives.max()
        <= 5_000
    )
    np.testing.assert_allclose(
        ladder.benefit, exact_totals, rtol=0, atol=0.01 * exact_totals.abs().max()
    )


def test_store_representatives_meets_error_bound_or_raises(spark, sample):
    input_tables = TableFolder(spark, sample)
    store = create_scratch_store(input_tables, tables.CONTRACT_SNAPSHOTS)
    basis = input_tables.read(tables.MORTALITY_BASIS)
    with pytest.raises(TooFewRepresentativesError, match="3 representatives miss year"):
        learning.store_representatives(store, basis, limit=3)
    assert tables.REPRESENTATIVE_CONTRACTS not in store.reopen()
    learning.store_representatives(store, basis, limit=400)
    assert 0 < store.read(tables.REPRESENTATIVE_CONTRACTS).count() <= 400


def test_curve_move_factors_are_principal_components(spark, sample):
    query = "-- Uses: liquid_sets\nFROM liquid_sets WHERE len(tenors) = 4 ORDER BY value_date"
    moves = []
    for _, quote_sets in query_to_pandas(query, sample).groupby("swap_id"):
        rates_bps = np.array(quote_sets.rates.tolist(), dtype=float) * 10_000
        gap_days = pd.to_datetime(quote_sets.value_date).diff().dt.days.to_numpy()[1:]
        moves += list(np.diff(rates_bps, axis=0)[gap_days <= 4])
    factors = collect_to_pandas(quotes.curve_move_factors(spark, sample)).sort_values(
        ["component", "tenor"]
    )
    loadings = factors.loading.to_numpy().reshape(4, 4)
    variances = factors.variance.to_numpy()[::4]
    assert set(factors.n_observations) == {len(moves)}
    assert list(variances) == sorted(variances, reverse=True)
    assert (loadings.max(axis=1) == abs(loadings).max(axis=1)).all()
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(
        loadings.T * variances @ loadings, np.cov(np.transpose(moves))
    )


def test_within_cluster_variance_is_at_most_twenty_percent_of_total(spark, sample):
    assignments = collect_to_pandas(
        contracts.cluster_contracts(spark, sample)
    ).sort_values("contract_no")
    query = """-- Uses: latest_snapshots AS chosen, projected
        SELECT contract_no, age_months, z, pay_period FROM projected
        WHERE len(payments) > 0 ORDER BY contract_no"""
    np.testing.assert_array_equal(
        assignments.drop(columns="cluster"), query_to_pandas(query, sample)
    )
    features = assignments[["age_months", "z", "pay_period"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(assignments.cluster).transform("mean")
    assert set(assignments.cluster) == set(range(20))
    assert assignments.groupby(list(features)).cluster.nunique().max() == 1
    assert (residuals**2).sum().sum() <= 0.2 * (scaled**2).sum().sum()


def test_small_portfolio_has_one_cluster_per_distinct_feature_vector(spark, awkward):
    assignments = collect_to_pandas(contracts.cluster_contracts(spark, awkward)).drop(
        columns="contract_no"
    )
    assert assignments.cluster.nunique() == len(assignments.drop_duplicates()) == 6


def test_imputes_finite_estimates_for_sets_with_at_least_two_other_quotes(
    spark, folder
):
    query = """
        SELECT value_date, swap_id, target, max(value) FILTER (tenor = target) AS own
        FROM swap_quotes, (VALUES (2), (3), (5), (10)) targets(target)
        GROUP BY ALL HAVING count(value) FILTER (tenor <> target) >= 2"""
    estimates = trial_runs.impute_liquid_quotes(spark, folder).collect()
    expected = [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]
    assert sorted((*row[:3], row.value) for row in estimates) == sorted(expected)
    assert np.isfinite([row.estimate for row in estimates]).all()


def test_imputation_is_accurate_on_held_out_month_and_records_score(spark, sample):
    store = create_scratch_store(TableFolder(spark, sample), tables.SWAP_QUOTES)
    held_out = collect_to_pandas(
        learning.train_quote_imputation(store).where("held_out").dropna()
    )
    median_error = (held_out.value.astype(float) - held_out.estimate).abs().median()
    assert {(date.year, date.month) for date in held_out.value_date} == {(2025, 12)}
    assert median_error <= 0.0002
    assert to_sorted_tuples(store.read(tables.MODEL_SCORES), "n_held_out", "error") == [
        (len(held_out), pytest.approx(median_error, rel=0.05))
    ]


def test_imputation_reports_implausible_quotes_and_fallbacks(store):
    rows = []
    for day in range(1, 11):
        rates = {
            2: "0.02",
            3: "0.5" if day == 1 else f"0.020{day - 1}",
            4: f"0.021{day - 1}",
        }
        rows += make_quote_set(f"2025-01-{day:02d}", "AB", rates)
    populate_store(
        store,
        {tables.SWAP_QUOTES: rows + make_quote_set("2025-02-01", "AB", {9: "0.02"})},
    )

    def train_and_get_exceptions(**limits):
        learning.train_quote_imputation(store, imputation.TrainingLimits(**limits))
        exceptions_df = store.read(tables.IMPUTATION_EXCEPTIONS).where("tenor = 3")
        return to_sorted_tuples(exceptions_df, "implausible", "fell_back")

    assert train_and_get_exceptions(min_examples=10) == [(False, True)] * 9 + [
        (True, True)
    ]
    assert train_and_get_exceptions(min_examples=9) == [(True, False)]


def test_reports_contracts_using_fallback_benefit_model(spark, store):
    # Synthetic replies for this test.
    body = json.dumps([{"month": month, "benefit": 100 - month} for month in range(10)])
    snapshots = [
        snapshot(1),
        snapshot(2),
        snapshot(3, sex="F"),
        snapshot(4, table_code="SURE"),
    ]
    replies = [
        (contract_no, "2026-01-02", contract_no, "2025-12-31", body)
        for contract_no in range(1, 5)
    ]
    populate_store(store, {tables.CONTRACT_SNAPSHOTS: snapshots})
    learning.train_benefit_surrogate(
        store, make_dataframe(spark, tables.BENEFIT_REPLIES, replies), 20
    )
    assert to_sorted_tuples(
        store.read(tables.BENEFIT_FALLBACKS), "contract_no", "learned_from"
    ) == [
        (3, "product"),
        (4, "everything"),
    ]


def test_imputation_has_no_target_leakage(spark, sample):
    history = TableFolder(spark, sample).read(tables.SWAP_QUOTES)
    is_target = (F.col("tenor") == 5) & (F.col("value_date") >= "2025-12-01")
    perturbed_value = (
        F.when(is_target, F.col("value") + 0.001)
        .otherwise(F.col("value"))
        .cast(tables.RATE)
    )
    baseline_estimates, perturbed_estimates = (
        collect_to_pandas(
            imputation.estimate_quotes(df).where(is_target).orderBy(*tables.QUOTE_KEY)
        ).estimate
        for df in (history, history.withColumn("value", perturbed_value))
    )
    np.testing.assert_allclose(baseline_estimates, perturbed_estimates, rtol=1e-9)


def test_predicts_finite_benefit_for_every_observed_month(spark, folder):
    query = """-- Uses: usable_benefit_replies
        SELECT contract_no, value_date, month, contract_no % 5 = 0 AS held_out, max(benefit) AS most
        FROM (SELECT *, unnest(payments, recursive := true) FROM usable_benefit_replies)
        SEMI JOIN (FROM contract_snapshots WHERE COLUMNS(*) IS NOT NULL AND guarantee > 0)
            USING (contract_no, value_date)
        WHERE benefit IS NOT NULL
        GROUP BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(prepend_views(query), folder).to_pylist()
    ]
    predictions = trial_runs.learn_benefit_model(spark, folder).collect()
    assert sorted(row[:-1] for row in predictions) == sorted(expected)
    assert all(0 <= row.predicted < np.inf for row in predictions)


def test_surrogate_model_is_accurate_with_held_out_labels_masked(spark, sample):
    input_tables = TableFolder(spark, sample)
    replies = get_latest_benefit_replies(input_tables.read(tables.BENEFIT_REPLIES))
    observed_df = benefits.get_observed_payments(
        replies, input_tables.read(tables.CONTRACT_SNAPSHOTS)
    )
    masked_label = F.when(F.col("held_out"), 1).otherwise(F.col("actual"))
    masked_df = observed_df.withColumns(
        {"truth": F.col("actual"), "actual": masked_label}
    )
    held_out = collect_to_pandas(benefits.predict_benefits(masked_df).where("held_out"))
    errors = (
        held_out.predicted - held_out.truth.astype(float)
    ) / held_out.guarantee.astype(float)
    assert held_out.contract_no.nunique() >= 20
    assert errors.abs().mean() <= 0.004


def test_calibration_recovers_true_mortality_parameters(spark, sample):
    input_tables = TableFolder(spark, sample)
    snapshots = input_tables.read(tables.CONTRACT_SNAPSHOTS)
    basis = input_tables.read(tables.MORTALITY_BASIS)
    true_params = {"a": 0.001, "b": 0.00002, "c": 1.101}
    true_basis = basis.withColumns(
        {name: F.lit(value) for name, value in true_params.items()}
    )
    replies = (
        project_benefits(get_latest_portfolio(snapshots, true_basis).contracts)
        .groupBy(*tables.CONTRACT_KEY)
        .agg(F.collect_list(F.struct("month", "benefit")).alias("payments"))
    )
    observed_df = benefits.get_observed_payments(materialize(replies), snapshots)
    proposed_basis = collect_to_pandas(benefits.calibrate_basis(observed_df, basis))
    calibrated = proposed_basis[proposed_basis.calibrated]
    assert len(proposed_basis) == basis.count() and len(calibrated) >= 10
    assert calibrated.life_contingent.all()
    for name, value in true_params.items():
        np.testing.assert_allclose(calibrated[name], value, rtol=0.01)
    assert (calibrated.calibrated_error < calibrated.current_error / 20).all()


def test_calibration_reduces_projection_error_on_observed_replies(spark, sample):
    proposed_basis = collect_to_pandas(
        contracts.calibrate_mortality_basis(spark, sample)
    )
    evaluated = proposed_basis[proposed_basis.calibrated].dropna()
    assert (
        len(evaluated) > 0
        and (evaluated.calibrated_error < evaluated.current_error).all()
    )


def test_quote_anomalies_are_scored_against_per_market_baseline(spark):
    rng = np.random.default_rng(0)
    rows = []
    for swap_id, mean_slope in (("FLAT", 0.0), ("STEEP", 0.004)):
        for day in range(1, 29):
            slope = mean_slope * rng.normal(1, 0.05)
            rates = {
                tenor: 0.02 + slope * tenor + rng.normal(0, 5e-5)
                for tenor in range(1, 11)
            }
            if (swap_id, day) == ("STEEP", 10):
                rates[7] += 0.002
            if (swap_id, day) == ("FLAT", 20):
                rates = {tenor: rate + 0.02 for tenor, rate in rates.items()}
            rounded_rates = {tenor: f"{rate:.5f}" for tenor, rate in rates.items()}
            rows += make_quote_set(f"2025-02-{day:02d}", swap_id, rounded_rates)
    rows += make_quote_set("2025-02-01", "THIN", {2: "0.05", 3: None})
    rows += make_quote_set("2025-02-01", "NEW", {2: "0.05", 3: "5.0", 5: "0.05"})
    scores = score_quote_sets(make_dataframe(spark, tables.SWAP_QUOTES, rows))
    assert scores.dropna().count() == 58
    assert to_sorted_tuples(
        scores.where("suspect"), "value_date", "swap_id", "signal", "affects_curve"
    ) == [
        ("2025-02-01", "NEW", "shape", True),
        ("2025-02-10", "STEEP", "kink", False),
        ("2025-02-20", "FLAT", "move", True),
    ]
    assert set(to_sorted_tuples(scores.where("n_pooled > 0"), "swap_id")) == {
        ("NEW",),
        ("THIN",),
    }


def test_frozen_price_is_flagged_from_fifth_identical_quote(spark):
    rng, rows = np.random.default_rng(0), []
    for day in range(1, 29):
        rates = {tenor: f"{0.02 + rng.normal(0, 5e-5):.7f}" for tenor in range(1, 6)}
        rows += make_quote_set(
            f"2025-02-{day:02d}", "AB", rates | ({5: "0.02"} if 9 < day < 16 else {})
        )
    scores = score_quote_sets(make_dataframe(spark, tables.SWAP_QUOTES, rows))
    assert to_sorted_tuples(
        scores.where("suspect"), "value_date", "signal", "worst_tenor", "observed"
    ) == [
        ("2025-02-14", "frozen", 5, 4),
        ("2025-02-15", "frozen", 5, 5),
    ]
