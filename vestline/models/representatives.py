"""Compress a portfolio into a small set of weighted representative contracts (model points)."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.mortality import HAZARD_COLUMNS, survival_probability
from vestline.functions.rates import HORIZON_MONTHS, HORIZON_YEARS
from vestline.operators.projection import (
    PROFILE,
    explode_payment_months,
    truncate_payments,
    monthly_totals,
    n_payments,
)
from vestline.scaling import checkpoint_with_metrics, scalar, repartition_for_compute
from vestline.session import materialize
from vestline.tables import CONTRACT_SNAPSHOTS, REPRESENTATIVE_CONTRACTS

MAX_REPRESENTATIVES = 5_000
# Maximum error allowed in any year, as a fraction of the largest yearly total.
MAX_ERROR = 0.01

# Each refinement allocates up to 5% of the limit to contracts that the grid represents poorly.
_MAX_REFINEMENTS = 4
# Grids from fine to coarse, as (cell width in months, number of survival bands). The last one
# has a single cell per sign of the guarantee.
_GRIDS = [
    (1, 20),
    (1, 4),
    (2, 4),
    (3, 4),
    (3, 1),
    (6, 1),
    (12, 1),
    (60, 1),
    (2**31 - 1, 1),
]
# Survival probability difference equivalent to one month in the distance to a cell's centroid.
_PROBABILITY_PER_MONTH = 0.05


class TooFewRepresentativesError(ValueError):
    """Raised when the representatives cannot reproduce the yearly benefits within tolerance."""


def select_representatives(
    contracts: DataFrame, limit: int = MAX_REPRESENTATIVES, max_error: float = MAX_ERROR
) -> DataFrame:
    """Select up to ``limit`` contracts, each with a ``weight`` and the ``n_contracts`` represented.

    Contracts are bucketed into cells by first month, last month and probability of payment, and
    each cell is represented by the member nearest to its centroid. The weights are then calibrated
    to the portfolio's exact yearly totals. While any year's error exceeds ``max_error`` times the
    largest total, the contracts that best match the residuals are split into their own cells.
    Raises ``TooFewRepresentativesError`` if the error is still too large after refinement.
    """
    if limit < 3:
        raise ValueError(
            "positive, zero and negative guarantees each need a representative"
        )
    contracts = truncate_payments(contracts, HORIZON_MONTHS - 1)
    profiles = checkpoint_with_metrics(_aggregate_profiles(contracts))
    if profiles.n_rows <= limit:
        exact_representatives = _select_cell_representatives(
            profiles.rows, F.struct("sign", *PROFILE)
        )
        return exact_representatives.select(*REPRESENTATIVE_CONTRACTS.columns)

    (target,) = _yearly_totals(monthly_totals(contracts), F.lit(0), [0])
    batch_size = limit // 20
    singleton_contract_nos = []
    grid_cell = _grid_cell(
        F.lit(_find_finest_grid(profiles.rows, limit - _MAX_REFINEMENTS * batch_size))
    )
    for _ in range(_MAX_REFINEMENTS + 1 if batch_size else 1):
        contract_no = F.col("contract.contract_no")
        cell_key = F.struct(
            grid_cell, F.when(contract_no.isin(singleton_contract_nos), contract_no)
        )
        representatives, residuals = _calibrate_weights(
            materialize(_select_cell_representatives(profiles.rows, cell_key)), target
        )
        if not residuals.any() or abs(residuals).max() <= max_error * abs(target).max():
            return representatives.select(*REPRESENTATIVE_CONTRACTS.columns)
        singleton_contract_nos += _find_contracts_matching_residuals(
            profiles.rows, residuals, batch_size
        )
    raise TooFewRepresentativesError(
        f"{limit} representatives miss year {abs(residuals).argmax()} by {abs(residuals).max():.6g},"
        f" where the largest yearly total is {abs(target).max():.6g}"
    )


def _select_cell_representatives(profiles: DataFrame, cell_key: Column) -> DataFrame:
    """Select one contract per cell, weighted to match the cell's total expected benefit."""
    members = profiles.withColumn("cell", cell_key)
    total_expected = F.sum("expected")
    cell_stats = members.groupBy("cell").agg(
        F.sum("n_contracts").alias("cell_contracts"),
        total_expected.alias("cell_expected"),
        *(
            F.try_divide(F.sum(F.col("expected") * F.col(name)), total_expected).alias(
                f"cell_{name}"
            )
            for name in ("first_month", "last_month", "chance")
        ),
    )
    distance = (
        F.abs(F.col("first_month") - F.col("cell_first_month"))
        + F.abs(F.col("last_month") - F.col("cell_last_month"))
        + F.abs(F.col("chance") - F.col("cell_chance")) / _PROBABILITY_PER_MONTH
    )
    contract_expected = F.col("contract.guarantee") * F.col("chance") * n_payments()
    weight = F.coalesce(
        F.try_divide("cell_expected", contract_expected), "cell_contracts"
    )
    n_contracts = F.col("cell_contracts").alias("n_contracts")
    candidate = F.struct("contract.*", *PROFILE, n_contracts, weight.alias("weight"))
    return (
        members.join(
            F.broadcast(cell_stats), "cell"
        )  # Safe to broadcast: at most ``limit`` rows.
        .groupBy("cell")
        .agg(
            F.min_by(candidate, F.struct(distance, "contract.contract_no")).alias(
                "chosen"
            )
        )
        .select("chosen.*")
    )


def _yearly_totals(
    monthly_benefits: DataFrame, key: Column, sorted_keys: list[int]
) -> np.ndarray:
    """Sum ``benefit`` into a matrix with one row per key and one column per year of the horizon."""
    keyed_benefits = monthly_benefits.withColumns(
        {"key": key, "year": F.floor(F.col("month") / 12)}
    )
    sums = keyed_benefits.groupBy("key", "year").sum("benefit").toArrow()
    row_keys, years, benefits = (column.to_numpy() for column in sums.columns)
    totals = np.zeros((len(sorted_keys), HORIZON_YEARS))
    totals[np.searchsorted(sorted_keys, row_keys), years] = benefits
    return totals


def _calibrate_weights(
    representatives: DataFrame, target: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the representatives (at most ``limit``) reweighted to ``target``, and the residuals."""
    contract_nos = sorted(
        contract_no
        for (contract_no,) in representatives.select("contract_no").collect()
    )
    benefit = (
        F.col("weight") * F.col("guarantee") * survival_probability(F.col("month"))
    )
    monthly_benefits = explode_payment_months(representatives).withColumn(
        "benefit", benefit
    )
    yearly_totals = _yearly_totals(monthly_benefits, F.col("contract_no"), contract_nos)
    factors = _raking_factors(yearly_totals, target)
    residuals = target - factors @ yearly_totals
    residuals[abs(residuals) <= 1e-9 * abs(yearly_totals).sum(axis=0)] = 0
    factors_json = F.lit(json.dumps(dict(zip(contract_nos, factors.tolist()))))
    contract_no = F.col("contract_no").cast("string")
    factor = F.from_json(factors_json, "map<string, double>")[contract_no]
    return representatives.withColumn("weight", F.col("weight") * factor), residuals


def _raking_factors(yearly_totals: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute positive factors, as close to 1 as possible, that make the rows sum to ``target``.

    Uses raking (Deville and Särndal, 1992), solved by Newton's method on the dual problem. A
    small ridge penalty gives the closest fit when no exact solution exists.
    """
    scale = abs(yearly_totals).sum() or 1.0
    base_weights = abs(yearly_totals).sum(axis=1) / scale
    design_matrix = (
        yearly_totals / scale / np.where(base_weights > 0, base_weights, 1)[:, None]
    )
    scaled_target, ridge = target / scale, 1e-9

    def compute_factors(multipliers: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(design_matrix @ multipliers, -30, 30))

    def dual_objective(multipliers: np.ndarray) -> float:
        return (
            base_weights @ compute_factors(multipliers)
            - scaled_target @ multipliers
            + ridge * multipliers @ multipliers / 2
        )

    multipliers = np.zeros(len(target))
    for _ in range(100):
        weights = base_weights * compute_factors(multipliers)
        hessian = design_matrix.T * weights @ design_matrix + ridge * np.eye(
            len(multipliers)
        )
        step = np.linalg.solve(
            hessian, scaled_target - weights @ design_matrix - ridge * multipliers
        )
        candidates = (multipliers + step / 2**halvings for halvings in range(30))
        next_multipliers = next(
            (
                candidate
                for candidate in candidates
                if dual_objective(candidate) < dual_objective(multipliers)
            ),
            None,
        )
        if next_multipliers is None:
            break
        multipliers = next_multipliers
    return compute_factors(multipliers)


def _find_contracts_matching_residuals(
    profiles: DataFrame, residuals: np.ndarray, limit: int
) -> list[int]:
    """Find the contracts whose payments best match the residuals, one per start and end year."""
    unit_benefit = F.col("sign") * survival_probability(F.col("month"))
    residual = F.lit(residuals.tolist())[(F.col("month") / 12).cast("int")]
    best_matches = (
        explode_payment_months(repartition_for_compute(profiles))
        .groupBy("contract.contract_no", "first_month", "last_month")
        .agg(
            F.try_divide(
                F.sum(unit_benefit * residual),
                F.sqrt(F.sum(unit_benefit * unit_benefit)),
            ).alias("likeness")
        )
        .groupBy(*(F.floor(F.col(name) / 12) for name in ("first_month", "last_month")))
        .agg(F.max(F.struct("likeness", "contract_no")).alias("best"))
    )
    return [
        row.best.contract_no for row in best_matches.orderBy(F.desc("best")).take(limit)
    ]


def yearly_benefits(representatives: DataFrame) -> DataFrame:
    """Sum the weighted benefits of projectable representatives for each year of the horizon."""
    benefit = (
        F.col("weight") * F.col("guarantee") * survival_probability(F.col("month"))
    )
    totals = (
        explode_payment_months(representatives, until=HORIZON_MONTHS - 1)
        .groupBy((F.col("month") / 12).cast("int").alias("year"))
        .agg(F.sum(benefit).alias("benefit"))
    )
    years = representatives.sparkSession.range(0, HORIZON_YEARS, 1, 1)
    return (
        years.select(F.col("id").cast("int").alias("year"))
        .join(totals, "year", "left")
        .fillna({"benefit": 0.0})
        .withColumn("n_representatives", F.lit(representatives.count()).cast("bigint"))
    )


def _aggregate_profiles(contracts: DataFrame) -> DataFrame:
    """Group contracts by projection profile and sign, keeping each group's largest ``contract``."""
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    # Contracts with no remaining payments are equivalent, so they share one profile.
    empty_profile = dict.fromkeys(HAZARD_COLUMNS, 0.0) | {
        "first_month": 1,
        "last_month": 0,
    }
    profile_cols = [
        F.when(n_payments() > 0, F.col(name)).otherwise(value).alias(name)
        for name, value in empty_profile.items()
    ]
    sort_key = F.struct(F.abs("guarantee"), "contract_no")
    # Simpson's rule approximates the mean survival probability without exploding the months.
    mean_survival = (
        survival_probability(first_month)
        + 4 * survival_probability((first_month + last_month) / 2)
        + survival_probability(last_month)
    ) / 6
    return (
        contracts.groupBy(*profile_cols, F.signum("guarantee").alias("sign"))
        .agg(
            F.count("*").alias("n_contracts"),
            F.sum("guarantee").alias("guarantee"),
            F.max_by(F.struct(*CONTRACT_SNAPSHOTS.columns), sort_key).alias("contract"),
        )
        .withColumn("chance", mean_survival)
        .withColumn("expected", F.col("guarantee") * F.col("chance") * n_payments())
    )


def _grid_cell(grid_index: Column) -> Column:
    width, n_bands = (F.lit(list(values))[grid_index] for values in zip(*_GRIDS))
    return F.struct(
        "sign",
        F.floor(F.col("first_month") / width).alias("start"),
        F.floor((F.col("last_month") + 1) / width).alias("stop"),
        F.least(F.floor(F.col("chance") * n_bands), n_bands - 1).alias("band"),
    )


def _find_finest_grid(profiles: DataFrame, max_cells: int) -> int:
    profiles_by_grid = profiles.withColumn(
        "grid", F.explode(F.lit(list(range(len(_GRIDS)))))
    )
    cell_counts = (
        profiles_by_grid.select("grid", _grid_cell(F.col("grid")))
        .distinct()
        .groupBy("grid")
        .count()
    )
    return scalar(cell_counts.where(F.col("count") <= max_cells), F.min("grid"))
