"""General-purpose column expressions that are not built into Spark."""

import operator
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return reduce(operator.or_, (F.col(name).isNull() for name in col_names))


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels), "")


def to_month_index(date: Column) -> Column:
    """Convert a date to calendar months since year 0, ignoring the day of the month."""
    return 12 * F.year(date) + F.month(date)


def to_decimal(value: Column, data_type: str) -> Column:
    """Round a double to the nearest decimal of ``data_type``; null on overflow.

    A plain cast formats the double as a string and parses it. Casting via an integer is about three
    times faster, which matters for tables with a row for every month.
    """
    scale = int(re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type).group(1))
    unscaled = F.rint(value * 10.0**scale).try_cast("bigint").try_cast("decimal(18,0)")
    return F.when(
        F.abs(value) < 10.0 ** (15 - scale),
        (unscaled * F.lit(Decimal(1).scaleb(-scale))).try_cast(data_type),
    ).otherwise(value.try_cast(data_type))
