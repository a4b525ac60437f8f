"""Estimate an external benefit model's assumptions from its logged replies.

Both models here define a benefit as ``guarantee * exp(-charge - a*t - b*ageing)``, where ``t`` is
the time to the payment and ``ageing = c**age * (c**t - 1) / ln(c)``: Makeham's law with a flat
charge. For a fixed ``c`` the model is log-linear in the other parameters, so a single aggregation
yields the least-squares fit for every ``c`` in a grid search, and the best fit is selected.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.mortality import (
    age_in_months,
    build_hazard_columns,
    survival_probability,
)
from vestline.operators.outside_models import (
    filter_snapshots_with_replies,
    repartition_replies,
)
from vestline.operators.projection import BASIS_KEY, join_mortality_basis
from vestline.scaling import broadcast_if_small, repartition_for_compute
from vestline.session import materialize
from vestline.tables import CONTRACT_KEY, CONTRACT_SNAPSHOTS, MORTALITY_BASIS

# Contracts whose number is a multiple of this are held out from training.
HOLD_OUT_EVERY = 5
# Candidate annual growth factors of mortality with age. Human populations lie well within range.
GROWTH_GRID = [round(1.02 + 0.003 * step, 3) for step in range(61)]
# By default, a group needs twenty years of monthly payments to get its own mortality law.
MIN_PAYMENTS = 240
PRODUCT_AND_SEX_LEVEL = "product_and_sex"

_REGRESSION_VARIABLES = ("one", "years", "ageing", "loss")


def get_observed_payments(replies: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each monthly ``actual`` benefit in the replies, joined to its complete snapshot."""
    valid_snapshots = (
        filter_snapshots_with_replies(snapshots, replies)
        .dropna(subset=CONTRACT_SNAPSHOTS.attributes)
        .where(F.col("guarantee") > 0)
        .select(
            *CONTRACT_KEY, *BASIS_KEY, "guarantee", age_in_months().alias("age_months")
        )
    )
    return materialize(
        repartition_replies(replies)
        .hint("merge")
        .join(valid_snapshots, CONTRACT_KEY)
        .select(*valid_snapshots.columns, F.inline("payments"))
        .where(F.col("benefit").isNotNull())
        .groupBy(*valid_snapshots.columns, "month")
        .agg(F.max("benefit").alias("actual"))
        .withColumn("held_out", F.col("contract_no") % HOLD_OUT_EVERY == 0)
    )


def predict_benefits(
    observed: DataFrame, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """Add a ``predicted`` benefit to every observed payment, fitting on the training rows only.

    Each payment uses the most specific mortality law with at least ``min_payments`` training
    payments: by product and sex, then by product, falling back to the global fit. ``learned_from``
    records the level used.
    """
    cross_products = _compute_cross_products(observed)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in cross_products.columns
        if name not in [*BASIS_KEY, "c"]
    ]
    grouped = cross_products.groupingSets(
        [["c", *BASIS_KEY], ["c", "table_code"], ["c"]], "c", *BASIS_KEY
    )
    laws = materialize(_fit_mortality_laws(grouped.agg(*sum_exprs), with_charge=True))
    eligible_laws = broadcast_if_small(laws.where(F.col("n_payments") >= min_payments))
    product_sex_laws = eligible_laws.select(*BASIS_KEY, F.col("law").alias("by_sex"))
    product_laws = eligible_laws.where(F.col("sex").isNull()).select(
        "table_code", "law"
    )
    global_law = laws.where(F.col("table_code").isNull()).select("law").scalar()
    fit_level = (
        F.when(F.col("by_sex").isNotNull(), PRODUCT_AND_SEX_LEVEL)
        .when(F.col("law").isNotNull(), "product")
        .otherwise("everything")
    )
    payments_with_law = (
        observed.join(product_sex_laws, BASIS_KEY, "left")
        .join(product_laws, "table_code", "left")
        .withColumns(
            {"learned_from": fit_level, "law": F.coalesce("by_sex", "law", global_law)}
        )
        .select(*observed.columns, "learned_from", "law.*")
        .withColumns({"age_shift": F.lit(0), "life_contingent": F.lit(True)})
        .withColumns(build_hazard_columns())
    )
    payout_ratio = F.exp(-F.col("charge")) * survival_probability(
        F.greatest("month", F.lit(0))
    )
    predicted = F.col("guarantee") * F.coalesce(
        F.nanvl(payout_ratio, F.lit(0.0)), F.lit(1.0)
    )
    return payments_with_law.select(
        *observed.columns, predicted.alias("predicted"), "learned_from"
    )


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error per unit of guarantee on held-out contracts."""
    error = F.abs(F.col("predicted") - F.col("actual")) / F.col("guarantee")
    return predictions.where("held_out").agg(
        F.lit("mean absolute error per unit of guarantee").alias("metric"),
        F.count(error).alias("n_held_out"),
        F.avg(error).alias("error"),
    )


def calibrate_basis(
    observed: DataFrame, basis: DataFrame, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """Re-estimate ``a``, ``b`` and ``c`` for each basis row and return a replacement basis.

    Rows that are not life contingent, or whose ``n_payments`` is below ``min_payments``, keep
    their values and are not marked ``calibrated``. ``current_error`` and ``calibrated_error`` are
    the mean absolute errors against the replies per unit of guarantee, measured on the
    ``n_held_out`` payments excluded from training.
    """
    basis = basis.select(*MORTALITY_BASIS.columns)
    laws = _fit_mortality_laws(_compute_cross_products(observed), with_charge=False)
    fitted_params = {
        "a": F.col("law.a"),
        "b": F.col("law.b") / F.pow("law.c", "age_shift"),
        "c": F.col("law.c"),
    }
    calibrated_basis = materialize(
        basis.join(laws, BASIS_KEY, "left")
        .fillna({"n_payments": 0})
        .withColumn(
            "calibrated",
            F.col("life_contingent") & (F.col("n_payments") >= min_payments),
        )
        .withColumns(
            {
                name: F.when(F.col("calibrated"), value).otherwise(F.col(name))
                for name, value in fitted_params.items()
            }
        )
        .drop("law")
    )
    held_out = observed.where("held_out")
    return (
        calibrated_basis.join(
            _compute_basis_errors(held_out, basis, "current_error"), BASIS_KEY, "left"
        )
        .drop("n_held_out")
        .join(
            _compute_basis_errors(held_out, calibrated_basis, "calibrated_error"),
            BASIS_KEY,
            "left",
        )
        .fillna({"n_held_out": 0})
    )


def _compute_basis_errors(
    observed: DataFrame, basis: DataFrame, error_col: str
) -> DataFrame:
    return (
        join_mortality_basis(observed, basis)
        .withColumns(build_hazard_columns())
        .groupBy(*BASIS_KEY)
        .agg(
            F.avg(F.abs(survival_probability(F.col("month")) - _payout_ratio())).alias(
                error_col
            ),
            F.count("*").alias("n_held_out"),
        )
    )


def _payout_ratio() -> Column:
    return F.col("actual").cast("double") / F.col("guarantee").cast("double")


def _compute_cross_products(observed: DataFrame) -> DataFrame:
    """Sum weighted cross products of ``_REGRESSION_VARIABLES`` by product, sex and candidate ``c``.

    Payments are pre-aggregated into quarterly age and time buckets, which bounds the row count
    before the grid is exploded. Weighting by the squared payout ratio makes errors on the log
    scale approximate errors in the amounts.
    """
    payout_ratio = _payout_ratio()
    weight = F.least(payout_ratio * payout_ratio, F.lit(1.0))
    variables = {
        "age": F.col("age_months") / 12,
        "years": F.col("month") / 12,
        "loss": -F.log(payout_ratio),
    }
    buckets = (
        observed.where(~F.col("held_out") & (payout_ratio > 0) & (F.col("month") >= 0))
        .groupBy(
            *BASIS_KEY, F.floor(F.col("age_months") / 3), F.floor(F.col("month") / 3)
        )
        .agg(
            F.count("*").alias("n_payments"),
            F.sum(weight).alias("weight"),
            *(
                (F.sum(weight * value) / F.sum(weight)).alias(name)
                for name, value in variables.items()
            ),
        )
    )
    rate = F.col("rate")
    age = F.col("age")
    years = F.col("years")
    ageing = (F.exp(rate * (age + years)) - F.exp(rate * age)) / rate
    param_grid = F.arrays_zip(
        F.lit(GROWTH_GRID).alias("c"),
        F.lit([math.log(c) for c in GROWTH_GRID]).alias("rate"),
    )
    cross_products = [
        F.sum(F.col("weight") * F.col(left) * F.col(right)).alias(f"{left}_{right}")
        for left, right in combinations_with_replacement(_REGRESSION_VARIABLES, 2)
    ]
    return (
        repartition_for_compute(buckets)
        .select("*", F.inline(param_grid))
        .withColumns({"one": F.lit(1.0), "ageing": ageing})
        .groupBy(*BASIS_KEY, "c")
        .agg(F.sum("n_payments").alias("n_payments"), *cross_products)
    )


def _fit_mortality_laws(cross_products: DataFrame, with_charge: bool) -> DataFrame:
    """Fit a least-squares ``law`` per group, constraining ``a`` and ``b`` to be non-negative.

    The constrained optimum is the best feasible fit of four: both terms, either one, or neither.
    """

    def weighted_mean(name: str) -> Column:
        return F.col(f"one_{name}") / F.col("one_one") if with_charge else F.lit(0.0)

    centred_products = {
        f"{left}_{right}": F.col(f"{left}_{right}")
        - F.col(f"one_{left}") * weighted_mean(right)
        for left, right in combinations_with_replacement(_REGRESSION_VARIABLES[1:], 2)
    }
    s_tt, s_tg, s_ty, s_gg, s_gy, s_yy = map(F.col, centred_products)

    def build_candidate(a: Column, b: Column) -> Column:
        law = F.struct(
            (s_yy - a * s_ty - b * s_gy).alias("squared_error"),
            a.alias("a"),
            b.alias("b"),
            F.col("c"),
            (
                weighted_mean("loss")
                - a * weighted_mean("years")
                - b * weighted_mean("ageing")
            ).alias("charge"),
        )
        return F.when((a >= 0) & (b >= 0), law)

    # Skip the joint solution when years (t) and ageing (g) are collinear: it is only rounding noise.
    determinant = F.when(
        s_tg * s_tg < (1 - 1e-9) * s_tt * s_gg, s_tt * s_gg - s_tg * s_tg
    )
    zero = F.lit(0.0)
    best_fit = F.least(
        build_candidate(
            (s_gg * s_ty - s_tg * s_gy) / determinant,
            (s_tt * s_gy - s_tg * s_ty) / determinant,
        ),
        build_candidate(F.try_divide(s_ty, s_tt), zero),
        build_candidate(zero, F.try_divide(s_gy, s_gg)),
        build_candidate(zero, zero),
    )
    return (
        cross_products.withColumns(centred_products)
        .groupBy(*BASIS_KEY)
        .agg(F.max("n_payments").alias("n_payments"), F.min(best_fit).alias("law"))
    )
