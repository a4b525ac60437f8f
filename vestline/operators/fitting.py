"""Fit curves to quote sets and evaluate their points."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.rates import BPS_PER_UNIT, HORIZON_MONTHS
from vestline.functions.smith_wilson import curve_price, curve_spot, fit_curve
from vestline.scaling import broadcast_if_small
from vestline.sources.replies import encode_curve_request
from vestline.tables import CURVE_KEY

LIQUID_TENORS = (2, 3, 5, 10)
CREDIT_ADJUSTMENT = Decimal("0.001")


@dataclass(frozen=True)
class CurveSettings:
    """Curve calibration settings. Rates are decimal fractions and times are in years."""

    tenors: tuple[int, ...] = LIQUID_TENORS
    credit_adjustment: Decimal = CREDIT_ADJUSTMENT
    ultimate_forward_rate: float = 0.0345
    convergence_year: int = 20

    def __post_init__(self):
        if not 1 <= min(self.tenors) <= max(self.tenors) <= self.convergence_year:
            raise ValueError("tenors must lie between 1 and the convergence year")


STANDARD_CURVE = CurveSettings()


def build_quote_sets(
    quotes: DataFrame,
    tenors: Sequence[int] = LIQUID_TENORS,
    key_cols: Sequence[str] = CURVE_KEY,
) -> DataFrame:
    """Aggregate quotes into one row per key with ``n_quotes``, ``tenors`` and ``rates``.

    The arrays cover only the requested tenors that have a value. Using one aggregate per tenor
    preserves hash aggregation and whole-stage code generation.
    """
    tenors = sorted(set(tenors))
    tenor_rates = [
        F.max(F.when(F.col("tenor") == tenor, F.col("value"))) for tenor in tenors
    ]
    quoted_tenors = [
        F.when(rate.isNotNull(), tenor) for rate, tenor in zip(tenor_rates, tenors)
    ]
    return quotes.groupBy(*key_cols).agg(
        F.count("*").alias("n_quotes"),
        F.array_compact(F.array(*quoted_tenors)).cast("array<int>").alias("tenors"),
        F.array_compact(F.array(*tenor_rates)).alias("rates"),
    )


def build_par_vectors(
    quotes: DataFrame,
    tenors: Sequence[int] = LIQUID_TENORS,
    key_cols: Sequence[str] = CURVE_KEY,
) -> DataFrame:
    """Build the quote sets that can be fitted, pushing the tenor filter down to the scan."""
    liquid_quotes = quotes.where(
        F.col("tenor").isin(*tenors) & F.col("value").isNotNull()
    )
    return build_quote_sets(liquid_quotes, tenors, key_cols).drop("n_quotes")


def filter_without_curve(quote_sets: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep quote sets with no header for their date and swap id. Curve state is not checked."""
    return quote_sets.join(headers.select(*CURVE_KEY), CURVE_KEY, "left_anti")


def find_pending_sets(
    quotes: DataFrame, headers: DataFrame, tenors: Sequence[int] = LIQUID_TENORS
) -> DataFrame:
    """Find quote sets that have no curve yet and report their calibration tenor coverage."""
    return filter_without_curve(build_quote_sets(quotes, tenors), headers).select(
        *CURVE_KEY,
        "n_quotes",
        F.size("tenors").cast("bigint").alias("n_liquid"),
        F.array_except(F.lit(sorted(tenors)), "tenors")
        .cast("array<int>")
        .alias("missing_tenors"),
    )


def build_pending_requests(
    quotes: DataFrame, headers: DataFrame, tenors: Sequence[int] = LIQUID_TENORS
) -> DataFrame:
    """Build an external curve model request for each quote set that has no curve yet."""
    return filter_without_curve(build_par_vectors(quotes, tenors), headers).select(
        *CURVE_KEY,
        F.col("tenors").alias("par_maturities"),
        F.col("rates").cast("array<double>").alias("par_rates"),
        encode_curve_request(F.col("tenors"), F.col("rates")).alias("request"),
    )


def fitted_curve(
    settings: CurveSettings = STANDARD_CURVE,
    *,
    credit_adjustment: Column | None = None,
    ultimate_forward_rate: Column | None = None,
    convergence_year: Column | None = None,
    alpha: Column | None = None,
) -> Column:
    """Fit a curve to a row's ``tenors`` and ``rates``, returning null if it does not converge.

    The keyword arguments override ``settings`` per row. Passing ``alpha`` skips its calibration.
    """

    def column_or_default(column: Column | None, default) -> Column:
        return F.lit(default) if column is None else column

    adjustment = column_or_default(credit_adjustment, settings.credit_adjustment)
    return fit_curve(
        F.col("tenors"),
        F.transform("rates", lambda rate: (rate - adjustment).cast("double")),
        column_or_default(ultimate_forward_rate, settings.ultimate_forward_rate),
        column_or_default(convergence_year, settings.convergence_year),
        column_or_default(alpha, None),
    )


def evaluate_curves(df: DataFrame) -> DataFrame:
    """Add ``maturity``, ``price`` and ``spot_value`` from each row's ``curve`` and ``month``."""
    curve = F.col("curve")
    maturity = F.col("maturity")
    return (
        df.withColumn("maturity", F.col("month") / 12)
        .withColumn("price", curve_price(curve, maturity))
        .withColumn("spot_value", curve_spot(curve, maturity, F.col("price")))
    )


def evaluate_monthly_points(fits: DataFrame) -> DataFrame:
    """Evaluate each row's ``curve`` at every month up to the horizon."""
    months = F.sequence(F.lit(0), F.lit(HORIZON_MONTHS))
    return evaluate_curves(fits.withColumn("month", F.explode(months)))


def with_max_spot_deviation(
    fits: DataFrame, stored_id_col: str, points: DataFrame, output_col: str
) -> DataFrame:
    """Add each fit's maximum absolute spot deviation from a stored curve as ``output_col``, in bps.

    ``fits`` should be checkpointed, with ``stored_id_col`` identifying the stored curve. Month 0
    is excluded because its spot rate is set by convention.
    """
    stored_spots = points.where(F.col("month").between(1, HORIZON_MONTHS)).select(
        F.col("projection_id").alias(stored_id_col),
        "month",
        F.col("spot_value").alias("stored_spot"),
    )
    deviation_bps = F.abs(F.col("spot_value") - F.col("stored_spot")) * BPS_PER_UNIT
    max_deviations = (
        evaluate_curves(
            stored_spots.join(
                broadcast_if_small(fits.select(stored_id_col, "curve")), stored_id_col
            )
        )
        .groupBy(stored_id_col)
        .agg(F.max(deviation_bps).alias(output_col))
    )
    return fits.join(max_deviations, stored_id_col, "left")
