"""Project expected benefit cash flows for pension contracts.

A contract pays its guarantee monthly for ``pay_period`` years from its vesting age. Most products
pay only while the policyholder is alive. Month 0 is the snapshot's ``value_date``.
"""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.columns import any_null
from vestline.functions.mortality import (
    HAZARD_COLUMNS,
    age_at_last_payment,
    age_in_months,
    build_hazard_columns,
    survival_probability,
    whole_vesting_age,
)
from vestline.scaling import (
    checkpoint_with_metrics,
    scalar,
    sort_into_partitions,
    repartition_for_compute,
    num_tasks_for_output,
)
from vestline.session import materialize
from vestline.tables import (
    CONTRACT_KEY,
    CONTRACT_SNAPSHOTS,
    MONEY_TOTAL,
    MORTALITY_BASIS,
)

BASIS_KEY = MORTALITY_BASIS.key
# Contracts with equal values in these columns have the same benefits per unit of guarantee.
PROFILE = [*HAZARD_COLUMNS, "first_month", "last_month"]
# Caps the size of each month array, regardless of the length of the payment period.
MONTHS_PER_BLOCK = 4096

_MAX_INT_MONTH = 2**31 - 1


class Portfolio(NamedTuple):
    """Projectable contracts for one valuation date. ``date`` is None if the table is empty."""

    date: datetime.date | None
    contracts: DataFrame


def latest_valuation_date(snapshots: DataFrame) -> datetime.date | None:
    """Return the latest ``value_date`` across the whole table, not per contract."""
    return scalar(snapshots, F.max("value_date"))


def filter_by_date(df: DataFrame, date: datetime.date | None) -> DataFrame:
    """Filter to one ``value_date``. The predicate is pushed down to the scan."""
    return df.where(F.col("value_date") == F.lit(date))


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Filter to the latest ``value_date`` in the table."""
    return filter_by_date(df, latest_valuation_date(df))


def top_by_contract_no(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the highest-numbered contracts from one date's snapshots, for spot checks."""
    return materialize(snapshots.orderBy(F.desc("contract_no")).limit(limit))


def get_latest_portfolio(snapshots: DataFrame, basis: DataFrame) -> Portfolio:
    """Return the projectable contracts for the latest valuation date."""
    date = latest_valuation_date(snapshots)
    return Portfolio(date, select_projectable(filter_by_date(snapshots, date), basis))


def join_mortality_basis(
    df: DataFrame, basis: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join valid mortality parameters (``c > 1``) on product and sex."""
    valid_basis = basis.where(F.col("c") > 1).select(*MORTALITY_BASIS.columns)
    # Safe to broadcast: the basis has one row per product and sex, regardless of portfolio size.
    return df.join(F.broadcast(valid_basis), BASIS_KEY, how)


def select_projectable(snapshots: DataFrame, basis: DataFrame) -> DataFrame:
    """Keep snapshots with no nulls and a valid basis; add ``age_months``, ``z`` and ``PROFILE``."""
    age = F.col("age_months")
    complete_snapshots = snapshots.dropna(subset=CONTRACT_SNAPSHOTS.attributes)
    return (
        join_mortality_basis(complete_snapshots, basis)
        .withColumns({"age_months": age_in_months(), "z": whole_vesting_age()})
        .withColumns(
            {
                **build_hazard_columns(),
                "first_month": F.greatest(F.lit(0), 12 * F.col("z") - age).cast(
                    "bigint"
                ),
                "last_month": age_at_last_payment() - age,
            }
        )
        .drop(*MORTALITY_BASIS.attributes)
    )


def find_unprojectable(snapshots: DataFrame, basis: DataFrame) -> DataFrame:
    """Return the key and ``reason`` for each snapshot that ``select_projectable`` excludes."""
    reason = F.when(any_null(CONTRACT_SNAPSHOTS.attributes), "missing_value").when(
        F.col("c").isNull(), "no_basis"
    )
    classified = join_mortality_basis(snapshots, basis, "left").select(
        *CONTRACT_KEY, reason.alias("reason")
    )
    return classified.where(F.col("reason").isNotNull())


def n_payments() -> Column:
    """Count the months from ``first_month`` to ``last_month``, inclusive."""
    return F.greatest(F.col("last_month") - F.col("first_month") + 1, F.lit(0))


def truncate_payments(contracts: DataFrame, max_month: int | Column) -> DataFrame:
    """Exclude payments after ``max_month``, such as those beyond the curve horizon."""
    return contracts.withColumn("last_month", F.least("last_month", F.lit(max_month)))


def check_month_overflow(contracts: DataFrame) -> DataFrame:
    """Add a check that fails with the contract number if ``last_month`` overflows a 32-bit int."""
    message = F.format_string(
        "contract %s pays until month %s; correct its pay_period",
        "contract_no",
        "last_month",
    )
    overflow_check = F.when(
        F.col("last_month") > _MAX_INT_MONTH, F.raise_error(message)
    )
    return contracts.withColumn(
        "last_month", overflow_check.otherwise(F.col("last_month"))
    )


def explode_payment_months(df: DataFrame, until: int | None = None) -> DataFrame:
    """Explode each row into one row per payment ``month``, optionally capped at ``until``."""
    start = F.col("block_start")
    last_month = F.least("last_month", F.lit(until))
    return (
        df.withColumn("block_start", F.explode(_block_starts(last_month)))
        .withColumn(
            "month", F.explode(_month_sequence(start, _block_end(start, last_month)))
        )
        .drop("block_start")
    )


def expected_payments() -> Column:
    """Sum the survival probabilities over a row's payment months."""
    last_month = F.col("last_month")

    def add_block(total: Column, start: Column) -> Column:
        months = _month_sequence(start, _block_end(start, last_month))
        return F.aggregate(
            months, total, lambda acc, month: acc + survival_probability(month)
        )

    return F.aggregate(_block_starts(last_month), F.lit(0.0), add_block)


def _split_into_blocks(df: DataFrame) -> DataFrame:
    """Split payment ranges into rows of at most ``MONTHS_PER_BLOCK`` months; drop empty ranges."""
    start = F.col("first_month")
    last_month = F.col("last_month")
    blocks = df.withColumn("first_month", F.explode(_block_starts(last_month)))
    return blocks.withColumn("last_month", _block_end(start, last_month))


def _block_starts(last_month: Column) -> Column:
    first_month = F.col("first_month")
    return F.when(
        first_month <= last_month,
        F.sequence(first_month, last_month, F.lit(MONTHS_PER_BLOCK)),
    )


def _block_end(start: Column, last_month: Column) -> Column:
    return F.least(last_month, start + (MONTHS_PER_BLOCK - 1))


def _month_sequence(first_month: Column, last_month: Column) -> Column:
    return F.sequence(first_month.cast("int"), last_month.cast("int"))


def project_benefits(contracts: DataFrame) -> DataFrame:
    """Return the expected benefit per projectable contract and payment month, sorted by contract.

    The output is about 100 times larger than the input, so contracts are first repartitioned based
    on their total number of payment months. Each task and output file covers one range of
    contract numbers.
    """
    contracts = check_month_overflow(contracts).select(
        *CONTRACT_KEY, *PROFILE, F.col("guarantee").cast("double").alias("amount")
    )
    blocks = checkpoint_with_metrics(
        _split_into_blocks(contracts), n_months=F.sum(n_payments())
    )
    n_tasks = num_tasks_for_output(
        contracts.sparkSession, blocks.figures["n_months"] or 0
    )
    partitioned = sort_into_partitions(
        blocks.rows, n_tasks, [*CONTRACT_KEY, "first_month"]
    )
    benefit = F.col("amount") * survival_probability(F.col("month"))
    return explode_payment_months(partitioned).select(
        *CONTRACT_KEY, "month", benefit.alias("benefit")
    )


def build_model_points(contracts: DataFrame) -> DataFrame:
    """Aggregate contracts that differ only in guarantee. This is lossless for projection."""
    return contracts.groupBy(*BASIS_KEY, "age_months", "z", "pay_period").agg(
        F.count("*").alias("n_contracts"),
        F.sum("guarantee").cast(MONEY_TOTAL).alias("total_guarantee"),
        F.min("contract_no").alias("first_contract_no"),
    )


def guarantees_due(contracts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the guaranteed ``amount`` and contract counts per group, survival curve and month.

    Uses a sweep line to avoid exploding individual contracts into months. Each contract emits a
    positive delta when its payments start and a negative one after they end, so a running sum gives
    the amount due. After the first aggregation, the cost depends on the range of ages and months
    rather than on portfolio size.
    """
    cohort_cols = [*group_cols, *HAZARD_COLUMNS]

    def build_delta(month: Column, sign: int) -> Column:
        amount = F.col("guarantee") if sign > 0 else -F.col("guarantee")
        return F.struct(
            month.alias("edge"), amount.alias("amount"), F.lit(sign).alias("sign")
        )

    delta_pair = F.array(
        build_delta(F.col("first_month"), 1), build_delta(F.col("last_month") + 1, -1)
    )
    deltas = (
        check_month_overflow(contracts.where(n_payments() > 0))
        .select(*cohort_cols, F.inline(delta_pair))
        .groupBy(*cohort_cols, "edge")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("sign").alias("n_contracts"),
            F.count_if(F.col("sign") > 0).alias("n_starting"),
        )
    )
    # Partition by a hash: the window would not reuse a partitioning on doubles and would reshuffle.
    deltas = repartition_for_compute(
        deltas.withColumn("lot", F.hash(*cohort_cols)), "lot"
    )
    cohort_window = Window.partitionBy("lot", *cohort_cols).orderBy("edge")
    cumulative_window = cohort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = deltas.select(
        *cohort_cols,
        F.col("edge").alias("first_month"),
        (F.lead("edge").over(cohort_window) - 1).alias("last_month"),
        F.sum("amount").over(cumulative_window).cast("double").alias("amount"),
        F.sum("n_contracts").over(cumulative_window).alias("n_contracts"),
        "n_starting",
    )
    n_starting = F.when(
        F.col("month") == F.col("first_month"), F.col("n_starting")
    ).otherwise(0)
    return explode_payment_months(intervals.where(F.col("n_contracts") > 0)).select(
        *cohort_cols, "month", "amount", "n_contracts", n_starting.alias("n_starting")
    )


def monthly_totals(contracts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the expected ``benefit`` and paying and starting contract counts per group and month."""
    return (
        guarantees_due(contracts, group_cols)
        .groupBy(*group_cols, "month")
        .agg(
            F.sum("n_contracts").alias("n_contracts"),
            F.sum("n_starting").alias("n_starting"),
            F.sum(F.col("amount") * survival_probability(F.col("month"))).alias(
                "benefit"
            ),
        )
    )


def build_cashflow_ladder(portfolio: Portfolio) -> DataFrame:
    """Return monthly totals per product, with pay dates and cumulative benefits."""
    cumulative_window = Window.partitionBy("table_code").orderBy("month")
    return monthly_totals(portfolio.contracts, ["table_code"]).select(
        "table_code",
        "month",
        F.last_day(F.add_months(F.lit(portfolio.date), "month")).alias("pay_date"),
        "n_contracts",
        "n_starting",
        "benefit",
        F.sum("benefit").over(cumulative_window).alias("cumulative_benefit"),
    )


def contract_totals(cashflows: DataFrame) -> DataFrame:
    """Aggregate cash flows into a month range, row count and total benefit per contract."""
    return cashflows.groupBy(*CONTRACT_KEY).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("n_months"),
        F.sum(F.col("benefit").cast("double")).alias("total_benefit"),
    )
