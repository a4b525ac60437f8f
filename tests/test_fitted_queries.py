"""Compare curve-fitting queries with a reference model fitted to each quote set separately."""

import json
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests import plain_curves
from tests.comparing import run_sql
from vestline.plans import curves, liabilities, trial_runs, trial_streams
from vestline.plans.catalogue import sql_statements, prepend_views

YEARS = np.arange(1, 151)
MATURITIES = plain_curves.MONTHS / 12


def rows(folder, query, views=None) -> list[tuple]:
    query = prepend_views(f"-- Uses: {views}\n{query}") if views else query
    return [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]


def load_quotes_by_set(folder, source="swap_quotes", views=None) -> dict:
    quote_sets = {}
    query = f"SELECT value_date, swap_id, tenor, value FROM {source} ORDER BY ALL"
    for date, swap_id, tenor, value in rows(folder, query, views):
        quote_sets.setdefault((date, swap_id), {})[tenor] = value
    return quote_sets


def get_adjusted_swaps(
    quotes, tenors=(2, 3, 5, 10), adjustment=Decimal("0.001")
) -> tuple[tuple, tuple]:
    quoted_tenors = tuple(tenor for tenor in tenors if quotes.get(tenor) is not None)
    return quoted_tenors, tuple(
        float(quotes[tenor] - adjustment) for tenor in quoted_tenors
    )


def fit(quotes, year=20, **swap_options) -> tuple | None:
    """Return (tenors, adjusted rates, alpha), or None if there are no quotes or no convergence."""
    tenors, rates = get_adjusted_swaps(quotes, **swap_options)
    alpha = plain_curves.smallest_alpha(tenors, rates, year) if tenors else None
    return alpha and (tenors, rates, alpha)


def fit_new_curves(folder, quote_sets) -> dict:
    """Fit quote sets with no curve header and map new projection IDs to (key, successful fit)."""
    existing_keys = set(rows(folder, "SELECT value_date, swap_id FROM curve_headers"))
    return assign_projection_ids(
        folder,
        {key: quotes for key, quotes in quote_sets.items() if key not in existing_keys},
    )


def assign_projection_ids(folder, quote_sets) -> dict:
    ((last_id,),) = rows(folder, "FROM last_id", "last_id")
    fits = [
        (key, fit(quote_sets[key]))
        for key in sorted(quote_sets)
        if fit(quote_sets[key])
    ]
    return dict(enumerate(fits, start=last_id + 1))


def load_spots_by_curve(folder, source="curve_points", views=None) -> dict:
    spots_by_curve = {}
    query = f"SELECT projection_id, month, spot_value::DOUBLE FROM {source}"
    for curve_id, month, spot in rows(
        folder, f"{query} WHERE spot_value IS NOT NULL", views
    ):
        spots_by_curve.setdefault(curve_id, {})[month] = spot
    return spots_by_curve


def compute_max_gap_bps(curve_fit, stored_spots, months) -> float | None:
    months = np.array([month for month in months if month in stored_spots])
    if curve_fit is None or not len(months):
        return None
    gaps = abs(
        plain_curves.compute_spot_rates(*curve_fit, months / 12)
        - [stored_spots[month] for month in months]
    )
    return None if np.isnan(gaps).all() else np.nanmax(gaps) * 10_000


def sum_benefits_by_product(folder) -> dict:
    codes = rows(folder, "SELECT DISTINCT table_code FROM projected", "benefits")
    totals = {code: np.zeros(1801) for (code,) in codes}
    query = "SELECT table_code, month, sum(benefit) FROM benefits WHERE month <= 1800"
    for code, month, benefit in rows(folder, f"{query} GROUP BY ALL", "benefits"):
        totals[code][month] = benefit
    return totals


def assert_rows_close(result_df, expected, n_key_columns):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-7, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual_rows = result_df.collect()
    assert len(actual_rows) == len(expected) > 0
    actual_by_key = {row[:n_key_columns]: row[n_key_columns:] for row in actual_rows}
    for row in expected:
        assert actual_by_key[row[:n_key_columns]] == tuple(
            map(approx_if_float, row[n_key_columns:])
        ), row


def test_build_curves(spark, folder):
    expected = fit_new_curves(folder, load_quotes_by_set(folder))
    points = trial_runs.build_curves(spark, folder).toArrow().to_pandas()
    assert set(points.projection_id) == set(expected)
    for curve_id, curve in points.sort_values("month").groupby("projection_id"):
        key, ref_fit = expected[curve_id]
        assert set(zip(curve.value_date, curve.swap_id, curve.alpha)) == {
            (*key, ref_fit[2])
        }
        np.testing.assert_array_equal(curve.maturity, MATURITIES)
        np.testing.assert_allclose(
            curve.price,
            plain_curves.compute_discount_factors(*ref_fit, MATURITIES),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            curve.spot_value[1:],
            plain_curves.compute_spot_rates(*ref_fit, MATURITIES[1:]),
            atol=1e-9,
        )


def test_build_next_curve(spark, folder):
    (key, ref_fit), *_ = fit_new_curves(folder, load_quotes_by_set(folder)).values()
    prices = enumerate(plain_curves.compute_discount_factors(*ref_fit, MATURITIES))
    result_df = curves.build_next_curve(spark, folder).drop("spot_value")
    assert_rows_close(
        result_df, [(*key, ref_fit[2], month, price) for month, price in prices], 4
    )


def test_resumed_backfill_matches_uninterrupted_build(spark, folder):
    expected = [
        (
            curve_id,
            *key,
            ref_fit[2],
            1801,
            plain_curves.compute_discount_factors(*ref_fit, MATURITIES).sum(),
        )
        for curve_id, (key, ref_fit) in fit_new_curves(
            folder, load_quotes_by_set(folder)
        ).items()
    ]
    assert_rows_close(trial_runs.resume_curve_backfill(spark, folder), expected, 5)


def test_rebuild_stale_curves(spark, folder):
    stale_ids = {
        row[1:3]: row[0] for row in rows(folder, sql_statements()["stale_curves"])
    }
    quote_sets = {
        key: quotes
        for key, quotes in load_quotes_by_set(folder).items()
        if key in stale_ids
    }
    spots, expected = load_spots_by_curve(folder), []
    for curve_id, (key, ref_fit) in assign_projection_ids(folder, quote_sets).items():
        shift_bps = compute_max_gap_bps(
            ref_fit, spots.get(stale_ids[key], {}), range(1, 1801)
        )
        expected.append((curve_id, stale_ids[key], *key, ref_fit[2], shift_bps))
    assert_rows_close(trial_runs.rebuild_stale_curves(spark, folder), expected, 5)


def test_reconcile_curve_models(spark, folder):
    stale_curves = rows(folder, sql_statements()["stale_curves"])
    unreadable_ids = {row[0] for row in stale_curves if row[3] == "unreadable"}
    spots, expected = load_spots_by_curve(folder), []
    query = """
        SELECT projection_id, value_date, swap_id, alpha, request_parameters
        FROM current_curves WHERE NOT starts_with(swap_id, 'EIOPA_')"""
    for curve_id, *header_fields, request_json in rows(folder, query, "current_curves"):
        request = (
            {}
            if curve_id in unreadable_ids
            else json.loads(request_json, parse_float=Decimal)
        )
        if request.get("par_rates"):
            ref_fit = fit(dict(zip(request["par_maturities"], request["par_rates"])))
            gap_bps = compute_max_gap_bps(
                ref_fit, spots.get(curve_id, {}), range(1, 1801)
            )
            expected.append((curve_id, *header_fields, ref_fit and ref_fit[2], gap_bps))
    assert_rows_close(curves.reconcile_curve_models(spark, folder), expected, 5)


def test_stream_curve_builds(spark, folder):
    first_files_sql = """(
        FROM delivered_quotes WHERE tenor IN (2, 3, 5, 10) AND value IS NOT NULL
        QUALIFY file_id = min(file_id) OVER (PARTITION BY value_date, swap_id))"""
    quote_sets = load_quotes_by_set(folder, first_files_sql, "delivered_quotes")
    expected = []
    query = f"SELECT DISTINCT value_date, swap_id, file_id FROM {first_files_sql}"
    for date, swap_id, file_id in rows(folder, query, "delivered_quotes"):
        quotes = quote_sets[date, swap_id]
        ref_fit = fit(quotes)
        price_sum = (
            ref_fit
            and plain_curves.compute_discount_factors(*ref_fit, MATURITIES).sum()
        )
        expected.append(
            (date, swap_id, file_id, len(quotes), ref_fit and ref_fit[2], price_sum)
        )
    assert_rows_close(trial_streams.stream_curve_builds(spark, folder), expected, 5)


def test_daily_curve_run(spark, folder):
    new_curves = fit_new_curves(
        folder, load_quotes_by_set(folder, "merged_quotes", "merged_quotes")
    )
    spots = load_spots_by_curve(folder, "loaded_points", "loaded_points")
    point_counts = "SELECT projection_id, count(*) FROM loaded_points GROUP BY ALL"
    point_counts = dict(rows(folder, point_counts, "loaded_points"))
    columns = "projection_id, value_date, swap_id, alpha::DOUBLE, verified_by"
    stored_headers = rows(folder, f"SELECT {columns}, false FROM curve_headers")
    loaded_headers = rows(
        folder, f"SELECT {columns}, is_new FROM loaded_headers", "loaded_headers"
    )
    statuses = {
        row[0]: row[-1] for row in rows(folder, sql_statements()["verify_curves"])
    }
    expected = {
        header_id
        + is_new
        * len(new_curves): (
            *header_fields,
            point_counts.get(header_id, 0),
            statuses.get(header_id, verified_by),
        )
        for header_id, *header_fields, verified_by, is_new in stored_headers
        + loaded_headers
    }
    curve_pairs = dict(
        rows(folder, "SELECT regulator_swap_id, swap_id FROM curve_pairs")
    )
    published_spots = {
        (row[1], curve_pairs.get(row[2])): spots.get(row[0], {})
        for row in loaded_headers
    }
    for curve_id, (key, ref_fit) in new_curves.items():
        gap_bps = compute_max_gap_bps(
            ref_fit, published_spots.get(key, {}), range(1, 1801)
        )
        status = None if gap_bps is None else "FAILED" if gap_bps >= 1.2 else "PASSED"
        expected[curve_id] = (*key, ref_fit[2], 1801, status)
    result_df = trial_runs.daily_curve_run(spark, folder)
    assert_rows_close(
        result_df, [(curve_id, *row) for curve_id, row in expected.items()], 3
    )


def test_calibrate_curve_alphas(spark, folder):
    expected = []
    for key, quotes in load_quotes_by_set(folder).items():
        n_tenors = len(get_adjusted_swaps(quotes)[0])
        for year in (20, 40, 60) if n_tenors else ():
            ref_fit = fit(quotes, year)
            price = (
                ref_fit and plain_curves.compute_discount_factors(*ref_fit, [year])[0]
            )
            expected.append((*key, year, n_tenors, ref_fit and ref_fit[2], price))
    assert_rows_close(curves.calibrate_curve_alphas(spark, folder), expected, 5)


def test_compare_calibration_choices(spark, folder):
    variants = {
        "base": {},
        "no_adjustment": {"adjustment": 0},
        "all_tenors": {"tenors": range(1, 11)},
    }
    quote_sets = load_quotes_by_set(folder)
    spots = load_spots_by_curve(folder)
    expected = []
    query = """
        SELECT projection_id, value_date, p.swap_id
        FROM current_curves c JOIN curve_pairs p ON c.swap_id = regulator_swap_id"""
    for curve_id, date, swap_id in rows(folder, query, "current_curves"):
        for name, swap_options in (
            variants.items() if (date, swap_id) in quote_sets else ()
        ):
            ref_fit = fit(quote_sets[date, swap_id], **swap_options)
            gap_bps = compute_max_gap_bps(ref_fit, spots.get(curve_id, {}), 12 * YEARS)
            expected.append((date, swap_id, name, ref_fit and ref_fit[2], gap_bps))
    assert_rows_close(curves.compare_calibration_choices(spark, folder), expected, 4)


def test_refit_with_sheet_settings(spark, folder):
    quote_sets = load_quotes_by_set(folder)
    expected = []
    query = """
        SELECT c.value_date, p.swap_id, llp, ufr::DOUBLE, cra, c.alpha::DOUBLE,
               list(spot_value ORDER BY month)
        FROM loaded_headers h
        JOIN sheet_columns c USING (file_id, field_no)
        JOIN sheet_spots USING (file_id, field_no)
        JOIN curve_pairs p ON h.swap_id = regulator_swap_id
        WHERE llp + ufr + cra IS NOT NULL
        GROUP BY ALL"""
    views = "loaded_headers, sheet_spots"
    for date, swap_id, llp, ufr, cra, alpha, published_spots in rows(
        folder, query, views
    ):
        liquid_tenors = [tenor for tenor in (2, 3, 5, 10, 15, 20) if tenor <= llp]
        tenors, rates = get_adjusted_swaps(
            quote_sets.get((date, swap_id), {}), liquid_tenors, cra / 10_000
        )
        fitted_spots = (
            plain_curves.compute_spot_rates(tenors, rates, alpha, YEARS, ufr / 100)
            if tenors
            else []
        )
        expected += [
            (
                date,
                swap_id,
                year,
                published_spot,
                None if pd.isna(fitted_spot) else fitted_spot,
            )
            for year, published_spot, fitted_spot in zip(
                YEARS, published_spots, fitted_spots
            )
        ]
    assert_rows_close(curves.refit_with_sheet_settings(spark, folder), expected, 4)


def test_liability_quote_sensitivities(spark, folder):
    ((valuation_date,),) = rows(
        folder, "SELECT max(value_date) FROM contract_snapshots"
    )
    *_, (tenors, rates, alpha) = (
        fit(quotes)
        for (date, swap_id), quotes in load_quotes_by_set(folder).items()
        if swap_id == "QVSW"
        and date <= valuation_date
        and get_adjusted_swaps(quotes)[0]
    )
    base_prices = plain_curves.compute_discount_factors(
        tenors, rates, alpha, MATURITIES
    )
    expected = []
    for code, benefits in sum_benefits_by_product(folder).items():
        for tenor, bump in zip(tenors, 0.0001 * np.eye(len(tenors))):
            bumped_prices = plain_curves.compute_discount_factors(
                tenors, rates + bump, alpha, MATURITIES
            )
            expected.append(
                (
                    code,
                    tenor,
                    benefits @ base_prices,
                    benefits @ (bumped_prices - base_prices),
                )
            )
    assert_rows_close(
        liabilities.liability_quote_sensitivities(spark, folder), expected, 2
    )


def test_liability_under_past_curves(spark, folder):
    benefits = sum(sum_benefits_by_product(folder).values())
    previous_values = {}
    expected = []
    for (date, swap_id), ref_fit in assign_projection_ids(
        folder, load_quotes_by_set(folder)
    ).values():
        present_value = benefits @ plain_curves.compute_discount_factors(
            *ref_fit, MATURITIES
        )
        expected.append(
            (
                date,
                swap_id,
                present_value,
                previous_values.get(swap_id)
                and present_value / previous_values[swap_id],
            )
        )
        previous_values[swap_id] = present_value
    assert_rows_close(
        liabilities.liability_under_past_curves(spark, folder), expected, 2
    )
