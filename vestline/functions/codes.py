"""Parsing of market tickers and the regulator's curve codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULATOR_PREFIX = "EIOPA_"

# Region, day, month, year and parameters, as in SE_31_05_2023_SWP_LLP_10.
_CURVE_CODE_PATTERN = r"\A[^_]+_[0-9]{1,2}_[0-9]{1,2}_(?!0000)[0-9]{4}_"


def extract_swap_id(identifier: Column) -> Column:
    """Extract the first sequence of uppercase letters, e.g. ``QVSW`` from ``QVSW10 Mid Rate``."""
    return F.regexp_substr(identifier, F.lit("[A-Z]+"))


def extract_tenor(identifier: Column) -> Column:
    """Extract the first sequence of digits as the tenor in years; null on int overflow."""
    return F.regexp_substr(identifier, F.lit("[0-9]+")).try_cast("int")


def parse_curve_code(code: Column) -> Column:
    """Parse a code into a ``(swap_id, value_date, parameters)`` struct; null if it is invalid."""
    tokens = F.split(code, "_", 5)
    region, day, month, year, parameters = (
        F.get(tokens, position) for position in range(5)
    )
    value_date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(
        code.rlike(_CURVE_CODE_PATTERN) & value_date.isNotNull(),
        F.struct(
            F.concat(F.lit(REGULATOR_PREFIX), region).alias("swap_id"),
            value_date.alias("value_date"),
            parameters.alias("parameters"),
        ),
    )


def is_regulator_curve() -> Column:
    """Return whether ``swap_id`` identifies a published curve rather than a fitted one."""
    return F.col("swap_id").startswith(REGULATOR_PREFIX)
