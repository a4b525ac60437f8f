"""Value the latest portfolio under alternative interest rate and mortality scenarios.

The portfolio is aggregated to monthly totals once, so each scenario only has to discount them.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.mortality import survival_probability
from vestline.functions.rates import BPS_PER_UNIT, HORIZON_MONTHS, discount_factor
from vestline.functions.smith_wilson import curve_price
from vestline.operators.fitting import (
    STANDARD_CURVE,
    CurveSettings,
    fitted_curve,
    evaluate_monthly_points,
    build_par_vectors,
)
from vestline.operators.projection import (
    Portfolio,
    filter_latest_date,
    truncate_payments,
    guarantees_due,
    monthly_totals,
)
from vestline.operators.reconciliation import paired_curves
from vestline.operators.term_structure import interpolate_discount_factors
from vestline.operators.valuation import HOME_SWAP_ID, Curve
from vestline.scaling import scalar, repartition_for_compute
from vestline.tables import CURVE_KEY

RATE_SHIFTS_BPS = (-100, -50, 0, 50, 100)
MORTALITY_PERCENTS = (80, 100, 115)


def stress_grid(
    contracts: DataFrame,
    curve: Curve,
    shifts_bps: Sequence[int] = RATE_SHIFTS_BPS,
    mortality_percents: Sequence[int] = MORTALITY_PERCENTS,
) -> DataFrame:
    """Value each product under every combination of parallel rate shift and mortality level."""

    def apply_mortality_shock(percent: int) -> Column:
        benefit = F.sum(
            F.col("amount") * survival_probability(F.col("month"), percent / 100)
        )
        return F.struct(F.lit(percent).alias("mortality_pct"), benefit.alias("benefit"))

    shifted_spot = F.col("spot_value") + F.col("shift_bps") * F.lit(
        1 / Decimal(BPS_PER_UNIT)
    )
    amounts_due = guarantees_due(
        truncate_payments(contracts, curve.last_month), ["table_code"]
    )
    return (
        _pad_missing_products(amounts_due, contracts)
        .groupBy("table_code", "month")
        .agg(F.array(*map(apply_mortality_shock, mortality_percents)).alias("shocks"))
        .join(curve.points, "month", "left")
        .select("*", F.inline("shocks"))
        .withColumn("shift_bps", F.explode(F.lit(list(shifts_bps))))
        .groupBy("table_code", "shift_bps", "mortality_pct")
        .agg(
            _present_value(discount_factor(shifted_spot, F.col("month") / 12)).alias(
                "present_value"
            )
        )
    )


def compare_model_and_regulator_values(
    portfolio: Portfolio,
    headers: DataFrame,
    points: DataFrame,
    pairs: DataFrame,
    swap_id: str = HOME_SWAP_ID,
) -> DataFrame:
    """Value each product on the latest model and regulator curve pair as of the portfolio date."""
    as_of_headers = headers.where(F.col("value_date") <= F.lit(portfolio.date))
    latest_pair = paired_curves(
        as_of_headers, as_of_headers, pairs.where(F.col("swap_id") == swap_id)
    ).agg(
        *(
            F.max_by(name, "value_date")
            for name in ("value_date", "model_id", "regulator_id")
        )
    )
    curve_date, model_id, regulator_id = map(F.lit, latest_pair.first())
    is_regulator_curve = F.col("projection_id") == regulator_id
    regulator_factors = interpolate_discount_factors(
        headers.where(is_regulator_curve).select("projection_id"),
        points.where(is_regulator_curve),
    )
    fitted_points = points.where(
        (F.col("projection_id") == model_id) & F.col("price").isNotNull()
    )
    factors = fitted_points.select("month", "price").join(regulator_factors, "month")
    truncated_contracts = truncate_payments(
        portfolio.contracts, scalar(fitted_points, F.max("month")) or 0
    )
    totals = monthly_totals(truncated_contracts, ["table_code"])
    return (
        _pad_missing_products(totals, portfolio.contracts)
        .where(curve_date.isNotNull())
        .join(factors, "month", "left")
        .groupBy("table_code")
        .agg(
            curve_date.cast("date").alias("curve_date"),
            _present_value(F.col("price")).alias("model_value"),
            _present_value(F.col("discount_factor")).alias("regulator_value"),
        )
    )


def quote_sensitivities(
    portfolio: Portfolio,
    quotes: DataFrame,
    swap_id: str = HOME_SWAP_ID,
    settings: CurveSettings = STANDARD_CURVE,
    bump: Decimal = Decimal("0.0001"),
) -> DataFrame:
    """Compute each product's change in value per bumped calibration quote, holding alpha fixed."""
    as_of_quotes = quotes.where(
        (F.col("swap_id") == swap_id) & (F.col("value_date") <= F.lit(portfolio.date))
    )

    def bump_rate(tenor: Column, rate: Column) -> Column:
        return F.when(tenor == F.col("tenor"), rate + bump).otherwise(rate)

    fits = (
        filter_latest_date(build_par_vectors(as_of_quotes, settings.tenors))
        .withColumn("curve", fitted_curve(settings))
        .where(F.col("curve").isNotNull())
        .withColumn("tenor", F.explode("tenors"))
        .withColumn("rates", F.zip_with("tenors", "rates", bump_rate))
        .withColumn("refit", fitted_curve(settings, alpha=F.col("curve.alpha")))
    )
    price_change = curve_price(F.col("refit"), F.col("maturity")) - F.col("price")
    totals = _totals_within_horizon(portfolio.contracts, ["table_code"])
    # Safe to broadcast: at most one row per horizon month and product in the mortality basis.
    totals = F.broadcast(_pad_missing_products(totals, portfolio.contracts))
    return (
        evaluate_monthly_points(fits)
        .join(totals, "month")
        .groupBy("table_code", "tenor")
        .agg(
            _present_value(F.col("price")).alias("base_value"),
            _present_value(price_change).alias("change"),
        )
    )


def values_under_quote_history(
    contracts: DataFrame, quotes: DataFrame, settings: CurveSettings = STANDARD_CURVE
) -> DataFrame:
    """Value the portfolio on each quote set's curve, with the ratio to the prior date's value."""
    fits = (
        repartition_for_compute(build_par_vectors(quotes, settings.tenors))
        .withColumn("curve", fitted_curve(settings))
        .where(F.col("curve").isNotNull())
    )
    # Safe to broadcast: at most one row per horizon month.
    totals = F.broadcast(_totals_within_horizon(contracts, []))
    previous_value = F.lag("present_value").over(
        Window.partitionBy("swap_id").orderBy("value_date")
    )
    return (
        evaluate_monthly_points(fits)
        .join(totals, "month", "left")
        .groupBy(*CURVE_KEY)
        .agg(_present_value(F.col("price")).alias("present_value"))
        .withColumn("ratio", F.try_divide("present_value", previous_value))
    )


def _present_value(factor: Column) -> Column:
    return F.coalesce(F.sum(F.col("benefit") * factor), F.lit(0.0))


def _totals_within_horizon(
    contracts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return monthly benefit totals up to the fitted curve horizon."""
    return monthly_totals(
        truncate_payments(contracts, HORIZON_MONTHS), group_cols
    ).select(*group_cols, "month", "benefit")


def _pad_missing_products(totals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add a placeholder row at month 0 per product so products without payments are reported."""
    products = contracts.select("table_code", F.lit(0).alias("month")).distinct()
    return totals.unionByName(products, allowMissingColumns=True)
