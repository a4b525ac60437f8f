"""Unit tests for the Smith-Wilson curve model."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_curves
from tests.builders import make_dataframe, make_quote_set
from vestline.operators.fitting import (
    CurveSettings,
    fitted_curve,
    evaluate_monthly_points,
    build_par_vectors,
)
from vestline.tables import SWAP_QUOTES

TENORS = (2, 3, 5, 10)
UNADJUSTED_SETTINGS = CurveSettings(credit_adjustment=Decimal(0))


def fit(spark, rates, settings=UNADJUSTED_SETTINGS, **overrides):
    """Fit one curve and return its monthly points as a pandas DataFrame."""
    quotes = make_dataframe(
        spark, SWAP_QUOTES, make_quote_set("2025-12-31", "AB", rates)
    )
    curve = fitted_curve(settings, **overrides)
    points = evaluate_monthly_points(
        build_par_vectors(quotes, settings.tenors).withColumn("curve", curve)
    )
    return (
        points.select("curve.alpha", "month", "spot_value", "price")
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize(
    "rates",
    [
        {2: 0.026, 3: 0.0255, 5: 0.025, 10: 0.0245},
        {3: -0.006, 10: 0.001},
        {5: 0.07},
        {2: 0.026, 3: 2.55, 5: 0.025, 10: 0.0245},
    ],
)
def test_every_swap_reprices_at_par(spark, rates):
    price = fit(spark, rates).price
    assert price[0] == 1
    for tenor, rate in rates.items():
        value = rate * price[12 : 12 * tenor + 1 : 12].sum() + price[12 * tenor]
        assert value == pytest.approx(1, abs=1e-10)


def test_spot_at_month_zero_matches_short_maturity_limit(spark):
    rates = (0.026, 0.0255, 0.025, 0.0245)
    curve = fit(spark, dict(zip(TENORS, rates)))
    (expected,) = plain_curves.compute_spot_rates(TENORS, rates, curve.alpha[0], [1e-5])
    assert curve.spot_value[0] == pytest.approx(expected, abs=1e-7)


def test_spot_is_null_iff_price_is_not_positive(spark):
    curve = fit(spark, {2: 0.026, 3: 2.55, 5: 0.025})
    assert (curve.price <= 0).any()
    assert (curve.spot_value.isna() == (curve.price <= 0)).all()


@pytest.mark.parametrize(
    "rates, year, n_stretches",
    [
        pytest.param((0.026, 0.0255, 0.025, 0.0245), 20, 1, id="steady"),
        pytest.param((0.0345, 0.0345, 0.0345, 0.0345), 20, 1, id="at the lower bound"),
        pytest.param(
            (0.0857, 0.0574, 0.089, 0.09), 20, 2, id="leaves the tolerance again"
        ),
        pytest.param(
            (0.0431, 0.0432, 0.0457, -0.429), 20, 2, id="crosses between scan points"
        ),
        pytest.param(
            (0.0646, 0.608, 0.0659, 0.0633), 40, 2, id="dips between scan points"
        ),
        pytest.param((0.0094, 0.009, 0.0135, 0.129), 20, 0, id="never converges"),
    ],
)
def test_alpha_is_smallest_converging_grid_value(spark, rates, year, n_stretches):
    alpha_grid = np.arange(50_000, 1_000_001)
    chunks = np.array_split(alpha_grid, 1_000)
    gaps = np.concatenate(
        [
            plain_curves.compute_forward_gaps(TENORS, rates, chunk, year)
            for chunk in chunks
        ]
    )
    converged = alpha_grid[abs(gaps) <= 1e-4]
    assert np.count_nonzero(np.diff(converged, prepend=0) > 1) == n_stretches
    curve = fit(spark, dict(zip(TENORS, rates)), convergence_year=F.lit(year))
    np.testing.assert_equal(
        curve.alpha[0], converged[0] / 1e6 if n_stretches else np.nan
    )


def test_explicit_alpha_is_used_even_if_large(spark):
    curve = fit(spark, {2: 0.02, 5: 0.03}, alpha=F.lit(8.0))
    expected = plain_curves.compute_discount_factors(
        (2, 5), (0.02, 0.03), 8.0, plain_curves.MONTHS / 12
    )
    np.testing.assert_allclose(curve.price, expected, rtol=1e-10)


def test_swap_without_cash_flows_returns_null_prices(spark):
    settings = CurveSettings(tenors=(1, 2), credit_adjustment=Decimal(0))
    assert fit(spark, {1: -1, 2: 0.02}, settings).price.isna().all()


def test_market_quotes_reproduce_published_curve_within_tolerance(spark):
    # Swedish swap rates for 31 May 2023 and the regulator's published spot rates, keyed by year.
    quotes = {2: 0.03625, 3: 0.03370, 5: 0.03088, 10: 0.02918}
    published = {
        1: 0.03721,
        5: 0.02969,
        10: 0.02801,
        20: 0.03060,
        60: 0.03319,
        150: 0.03398,
    }
    spots = fit(spark, quotes, CurveSettings()).spot_value
    assert (
        max(abs(spots[12 * year] - spot) for year, spot in published.items()) < 1.2e-4
    )


def test_settings_reject_convergence_before_longest_tenor():
    with pytest.raises(ValueError):
        CurveSettings(tenors=(2, 30))
