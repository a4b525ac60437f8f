"""Control totals, change history and data quality checks for contract snapshots.

Windows are partitioned by contract, which has at most one snapshot per date. Calculations by date
or product use aggregations instead, because those keys can be heavily skewed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vestline.functions.columns import any_null, get_matching_labels, to_month_index
from vestline.functions.mortality import (
    age_at_last_payment,
    age_in_months,
    whole_vesting_age,
)
from vestline.operators.projection import (
    BASIS_KEY,
    latest_valuation_date,
    join_mortality_basis,
)
from vestline.scaling import repartition_by_size, scalar
from vestline.sources.replies import encode_contract_request
from vestline.tables import CONTRACT_KEY, CONTRACT_SNAPSHOTS, MONEY_TOTAL

ATTRIBUTES = CONTRACT_SNAPSHOTS.attributes
# The guarantee is revalued frequently, so it is not treated as a contract term.
TERMS = [name for name in ATTRIBUTES if name != "guarantee"]


def control_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate counts, guarantees and mean age per date by product and sex, with all subtotals."""
    base_totals = snapshots.groupBy("value_date", "table_code", "sex").agg(
        F.count("*").alias("n_contracts"),
        F.sum("guarantee").alias("guarantee"),
        F.sum(age_in_months()).alias("age_months"),
        F.count("birth_date").alias("n_ages"),
    )
    # Apply grouping sets after pre-aggregating, so they expand a few rows and not every snapshot.
    grouping_sets = [
        ["value_date", *cols] for cols in (BASIS_KEY, ["table_code"], ["sex"], [])
    ]
    totals = base_totals.groupingSets(grouping_sets, "value_date", *BASIS_KEY).agg(
        (F.grouping("table_code") == 1).alias("all_codes"),
        (F.grouping("sex") == 1).alias("all_sexes"),
        F.sum("n_contracts").alias("n_contracts"),
        F.sum("guarantee").cast(MONEY_TOTAL).alias("total_guarantee"),
        F.try_divide(F.sum("age_months"), F.sum("n_ages")).alias("mean_age_months"),
    )
    leading_cols = ["value_date", "all_codes", "all_sexes"]
    return totals.select(*leading_cols, *totals.drop(*leading_cols).columns)


def term_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse each contract's snapshots into periods of unchanged terms (SCD Type 2)."""
    history_window = _contract_history_window()
    terms = F.struct(*TERMS)
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_remaining = (
        F.count("*").over(unbounded_window) - F.row_number().over(history_window) + 1
    )
    n_after_period = F.lead("n_from_here", default=0).over(history_window)
    flagged_snapshots = _repartition_by_contract(snapshots).withColumns(
        {
            "starts": ~terms.eqNullSafe(F.lag(terms).over(history_window)),
            "n_from_here": n_remaining,
        }
    )
    return flagged_snapshots.where("starts").select(
        "contract_no",
        F.col("value_date").alias("valid_from"),
        F.lead("value_date").over(history_window).alias("valid_to"),
        *TERMS,
        (F.col("n_from_here") - n_after_period).alias("n_snapshots"),
    )


def yearly_movements(snapshots: DataFrame) -> DataFrame:
    """Summarise year-over-year movements using each contract's last snapshot per calendar year."""
    history_window = _contract_history_window()
    year = F.col("year")
    state = F.col("state")
    final_year = F.lit(scalar(snapshots, F.year(F.max("value_date"))))
    is_consecutive_year = F.lag("year").over(history_window) == year - 1
    year_end_states = (
        _repartition_by_contract(snapshots)
        .withColumns({"year": F.year("value_date"), "state": F.struct(*ATTRIBUTES)})
        .withColumn(
            "next_year", F.coalesce(F.lead("year").over(history_window), final_year + 1)
        )
        .where(F.col("next_year") > year)
        .withColumn(
            "before", F.when(is_consecutive_year, F.lag("state").over(history_window))
        )
    )

    def build_entry(
        entry_year: Column, movement: Column, opening: Column, closing: Column
    ) -> Column:
        return F.struct(
            entry_year.alias("year"),
            movement.alias("movement"),
            F.coalesce(opening, F.lit(0)).alias("opening"),
            F.coalesce(closing, F.lit(0)).alias("closing"),
        )

    previous_state = F.col("before")
    movement = F.when(previous_state.isNull(), "new").when(
        previous_state == state, "unchanged"
    )
    active_entry = build_entry(
        year,
        movement.otherwise("changed"),
        previous_state["guarantee"],
        state["guarantee"],
    )
    ended_entry = build_entry(year + 1, F.lit("ended"), state["guarantee"], F.lit(None))
    entries = F.when(F.col("next_year") > year + 1, F.array(active_entry, ended_entry))
    return (
        year_end_states.select(F.inline(entries.otherwise(F.array(active_entry))))
        .groupBy("year", "movement")
        .agg(
            F.count("*").alias("n_contracts"),
            F.sum("opening").alias("opening_guarantee"),
            F.sum("closing").alias("closing_guarantee"),
        )
    )


def find_missing_contracts(snapshots: DataFrame) -> DataFrame:
    """Find contracts missing on the latest date whose payments are not known to have ended."""
    latest_date = F.lit(latest_valuation_date(snapshots))
    last_payment_month = to_month_index(F.col("birth_date")) + age_at_last_payment()
    return (
        snapshots.groupBy("contract_no")
        .agg(
            F.max("value_date").alias("last_seen"),
            F.max_by("guarantee", "value_date").alias("guarantee"),
            F.max_by(
                last_payment_month - to_month_index(latest_date), "value_date"
            ).alias("months_left"),
        )
        .where(
            (F.col("last_seen") < latest_date)
            & (F.coalesce("months_left", F.lit(0)) >= 0)
        )
    )


def find_reporting_gaps(snapshots: DataFrame) -> DataFrame:
    """Find gaps between snapshots that exceed the contract's usual reporting interval.

    The usual interval is the mode of the contract's intervals in months, with ties resolved to
    the shortest. It must occur more than once.
    """
    contract_window = Window.partitionBy("contract_no")
    months = F.col("months")
    usual_months = F.col("usual_months")
    interval = to_month_index(F.col("next_report")) - to_month_index(
        F.col("last_report")
    )
    return (
        _repartition_by_contract(snapshots)
        .select(
            "contract_no",
            F.col("value_date").alias("last_report"),
            F.lead("value_date").over(_contract_history_window()).alias("next_report"),
        )
        .withColumn("months", interval)
        .where(months > 0)
        .withColumn(
            "usual_months", F.mode(months, deterministic=True).over(contract_window)
        )
        .withColumn("n_usual", F.count_if(months == usual_months).over(contract_window))
        .where((F.col("n_usual") > 1) & (months > usual_months))
        .withColumn("n_missed", F.ceil(months / usual_months) - 1)
        .drop("months", "n_usual")
    )


def find_snapshot_anomalies(snapshots: DataFrame, basis: DataFrame) -> DataFrame:
    """Return one row per snapshot and failed data quality check."""

    def has_changed(name: str) -> Column:
        return F.col(name) != F.lag(name).over(_contract_history_window())

    reasons = get_matching_labels(
        {
            "missing_value": any_null(ATTRIBUTES),
            "no_basis": ~any_null(BASIS_KEY) & F.col("c").isNull(),
            "born_later": F.col("birth_date") > F.col("value_date"),
            "not_positive": F.least("vesting_age", "guarantee", "pay_period") <= 0,
            "identity_changed": F.col("identity_changed"),
        }
    )
    identity_changed = has_changed("birth_date") | has_changed("sex")
    flagged_snapshots = _repartition_by_contract(snapshots).withColumn(
        "identity_changed", identity_changed
    )
    return join_mortality_basis(flagged_snapshots, basis, "left").select(
        *CONTRACT_KEY, F.explode(reasons).alias("reason")
    )


def build_benefit_requests(snapshots: DataFrame) -> DataFrame:
    """Build an external benefit model request for each snapshot, as columns and as JSON."""
    return snapshots.select(
        *CONTRACT_KEY,
        "birth_date",
        "sex",
        whole_vesting_age().alias("z"),
        F.col("guarantee").cast("double"),
        "pay_period",
        "table_code",
    ).withColumn("request", encode_contract_request())


def _repartition_by_contract(snapshots: DataFrame) -> DataFrame:
    return repartition_by_size(snapshots, ["contract_no"])


def _contract_history_window() -> WindowSpec:
    return Window.partitionBy("contract_no").orderBy("value_date")
