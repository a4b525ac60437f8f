"""Interest-rate arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vestline.tables import BPS

BPS_PER_UNIT = 10_000
HORIZON_YEARS = 150
HORIZON_MONTHS = 12 * HORIZON_YEARS


def gap_in_bps(rate: Column, other: Column) -> Column:
    """Return ``rate - other`` in basis points. Decimal inputs keep tolerance checks exact."""
    return ((rate - other) * BPS_PER_UNIT).try_cast(BPS)


def discount_factor(spot: Column, years: Column) -> Column:
    """Return the present value of 1 due in ``years``; null for a spot rate of -100% or less."""
    return F.when(spot > -1, F.pow(1 + spot, -years))


def is_published_month(month: Column) -> Column:
    """Return whether ``month`` is a whole-year maturity with a regulator-published spot rate."""
    return month.between(12, HORIZON_MONTHS) & (month % 12 == 0)
