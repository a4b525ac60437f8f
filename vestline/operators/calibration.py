"""Sensitivity analysis of fitted curves to their calibration settings."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.rates import BPS_PER_UNIT, is_published_month
from vestline.functions.smith_wilson import curve_price
from vestline.operators.curve_versions import get_current_ids, map_to_paired_swap_id
from vestline.operators.fitting import (
    STANDARD_CURVE,
    CurveSettings,
    evaluate_curves,
    fitted_curve,
    build_par_vectors,
    build_quote_sets,
)
from vestline.operators.regulator import annual_spots, latest_issues
from vestline.scaling import repartition_for_compute
from vestline.tables import CURVE_KEY

CONVERGENCE_YEARS = (20, 40, 60)
VARIANTS = {
    "base": STANDARD_CURVE,
    "no_adjustment": CurveSettings(credit_adjustment=Decimal(0)),
    "all_tenors": CurveSettings(tenors=tuple(range(1, 11))),
}
# Calibration tenors for published curves. Each curve uses those up to its last liquid point.
PUBLISHED_TENORS = (2, 3, 5, 10, 15, 20)


def alphas_by_convergence_year(
    quotes: DataFrame,
    years: Sequence[int] = CONVERGENCE_YEARS,
    settings: CurveSettings = STANDARD_CURVE,
) -> DataFrame:
    """Calibrate alpha per quote set and convergence year, and compute the price at that year."""
    if min(years) < max(settings.tenors):
        raise ValueError("a curve cannot converge before its longest tenor")
    year = F.col("convergence_year")
    return (
        repartition_for_compute(build_par_vectors(quotes, settings.tenors))
        .withColumn("convergence_year", F.explode(F.lit(list(years))))
        .withColumn("curve", fitted_curve(settings, convergence_year=year))
        .select(
            *CURVE_KEY,
            year,
            F.size("tenors").alias("n_tenors"),
            "curve.alpha",
            curve_price(F.col("curve"), year).alias("price"),
        )
    )


def compute_variant_errors(
    quotes: DataFrame,
    headers: DataFrame,
    points: DataFrame,
    pairs: DataFrame,
    variants: Mapping[str, CurveSettings] = VARIANTS,
) -> DataFrame:
    """Compute the maximum spot error against the regulator's curve per quote set and variant."""
    tenors = [tenor for settings in variants.values() for tenor in settings.tenors]
    benchmark_ids = map_to_paired_swap_id(get_current_ids(headers), pairs)
    quote_sets = repartition_for_compute(
        build_quote_sets(quotes, tenors).join(benchmark_ids, CURVE_KEY), "projection_id"
    )
    variant_structs = F.array(
        *(_variant_struct(name, settings) for name, settings in variants.items())
    )
    fits = quote_sets.select(
        *CURVE_KEY, "projection_id", F.inline(variant_structs)
    ).withColumn(
        "curve",
        fitted_curve(
            credit_adjustment=F.col("credit_adjustment"),
            ultimate_forward_rate=F.col("ultimate_forward_rate"),
            convergence_year=F.col("convergence_year"),
        ),
    )
    published_spots = points.where(is_published_month(F.col("month"))).select(
        "projection_id", "month", F.col("spot_value").alias("published_spot")
    )
    error_bps = F.abs(F.col("spot_value") - F.col("published_spot")) * BPS_PER_UNIT
    return (
        evaluate_curves(fits.join(published_spots, "projection_id", "left"))
        .groupBy(*CURVE_KEY, "variant")
        .agg(F.max("curve.alpha").alias("alpha"), F.max(error_bps).alias("max_abs_bps"))
    )


def _variant_struct(name: str, settings: CurveSettings) -> Column:
    """Build a struct with a variant's name, its settings, and the tenors and rates it uses."""

    def is_variant_tenor(_: Column, index: Column) -> Column:
        return F.get("tenors", index).isin(*settings.tenors)

    return F.struct(
        F.lit(name).alias("variant"),
        F.filter("tenors", is_variant_tenor).alias("tenors"),
        F.filter("rates", is_variant_tenor).alias("rates"),
        F.lit(settings.credit_adjustment).alias("credit_adjustment"),
        F.lit(settings.ultimate_forward_rate).alias("ultimate_forward_rate"),
        F.lit(settings.convergence_year).alias("convergence_year"),
    )


def refit_published_curves(
    columns: DataFrame, quotes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Fit stored quotes with each sheet column's settings and return fitted and published spots."""
    publications = latest_issues(columns).dropna(subset=["llp", "cra"])
    publications = publications.where((F.col("alpha") > 0) & (F.col("ufr") > -100))
    quote_sets = map_to_paired_swap_id(publications, pairs).join(
        build_par_vectors(quotes, PUBLISHED_TENORS), CURVE_KEY
    )
    curve = fitted_curve(
        credit_adjustment=F.col("cra") / BPS_PER_UNIT,
        ultimate_forward_rate=F.col("ufr") / 100,
        alpha=F.col("alpha"),
    )
    fits = (
        quote_sets.withColumn(
            "tenors", F.filter("tenors", lambda tenor: tenor <= F.col("llp"))
        )
        .withColumn("rates", F.slice("rates", 1, F.size("tenors")))
        .where(F.size("tenors") > 0)
        .withColumn("curve", curve)
    )
    return evaluate_curves(annual_spots(fits, "published_spot")).select(
        *CURVE_KEY,
        F.col("maturity").cast("int").alias("year"),
        "published_spot",
        F.col("spot_value").alias("fitted_spot"),
    )
