"""Column expressions for pension payment timing and survival probabilities.

Mortality follows Makeham's law: the yearly force of mortality at age x is ``a + b * c**x``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vestline.functions.columns import to_month_index

# The three parameters that define a policyholder's survival curve; see ``build_hazard_columns``.
HAZARD_COLUMNS = ["flat_hazard", "age_hazard", "ageing_rate"]


def age_in_months() -> Column:
    """Return the policyholder's age at ``value_date`` in calendar months."""
    return to_month_index(F.col("value_date")) - to_month_index(F.col("birth_date"))


def whole_vesting_age() -> Column:
    """Return the age at which payments start, truncated to whole years (z in actuarial notation)."""
    return F.col("vesting_age").cast("int")


def age_at_last_payment() -> Column:
    """Return the policyholder's age in months when the last benefit is due."""
    return 12 * (whole_vesting_age().cast("bigint") + F.col("pay_period")) - 1


def build_hazard_columns() -> dict[str, Column]:
    """Derive the ``HAZARD_COLUMNS`` from a mortality basis row and ``age_months``.

    All three are 0 for products that are not life-contingent. Policyholders with equal values share
    a survival curve, so they can be aggregated before exploding into monthly rows.
    """
    age = F.col("age_months") / 12 + F.col("age_shift")
    values = [F.col("a"), F.col("b") * F.pow("c", age) / F.log("c"), F.log("c")]
    return {
        name: F.when(F.col("life_contingent"), value).otherwise(0.0)
        for name, value in zip(HAZARD_COLUMNS, values)
    }


def survival_probability(month: Column, hazard_multiplier: float = 1.0) -> Column:
    """Compute the probability that the benefit due in ``month`` is paid, from ``HAZARD_COLUMNS``.

    ``hazard_multiplier`` scales the force of mortality at every age.
    """
    years = month / 12
    ageing_factor = F.exp(F.col("ageing_rate") * years) - 1
    return F.exp(
        -hazard_multiplier
        * (F.col("flat_hazard") * years + F.col("age_hazard") * ageing_factor)
    )
