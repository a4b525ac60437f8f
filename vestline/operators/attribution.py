"""Attribution of the change in liability between two valuations."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.operators.portfolio import ATTRIBUTES
from vestline.operators.projection import (
    filter_by_date,
    truncate_payments,
    monthly_totals,
    select_projectable,
)
from vestline.operators.valuation import HOME_SWAP_ID, Curve, discount_curve
from vestline.scaling import latest_per_key, scalar

# Maximum interval between snapshots of an in-force contract.
REPORTING_MONTHS = 12


def attribute_value_change(
    snapshots: DataFrame,
    basis: DataFrame,
    curve_headers: DataFrame,
    curve_points: DataFrame,
    months: int = 12,
    swap_id: str = HOME_SWAP_ID,
) -> DataFrame:
    """Break down each product's value change over the ``months`` up to the latest valuation date.

    The closing portfolio is the latest valuation. The opening portfolio uses each contract's latest
    snapshot in the year up to the opening date, since most contracts are not reported on any given
    date. These components reconcile ``opening_value`` to ``closing_value`` with no residual:

    - ``payments``: the benefits expected to be paid during the period.
    - ``interest``: the unwinding of the discount at the opening curve's forward rates.
    - ``survivorship``: valuing all policyholders as alive at closing. Deaths fall under ``ended``.
    - ``ended``, ``changed_terms``, ``new``: terminated, amended and new contracts.
    - ``curve_move``: the effect of replacing those forward rates with the closing curve.

    If no curve exists on or before the opening date, the closing curve is used as a fallback and
    the two curve ids are equal. The result is empty if no curve is available.
    """
    latest_date = F.max("value_date")
    opening_date, closing_date = snapshots.agg(
        F.last_day(F.add_months(latest_date, -months)), latest_date
    ).first()
    opening_curve = discount_curve(curve_headers, curve_points, opening_date, swap_id)
    closing_curve = discount_curve(curve_headers, curve_points, closing_date, swap_id)
    if opening_curve.projection_id is None:
        opening_curve = closing_curve
    books = select_projectable(
        _build_bridge_books(snapshots, opening_date, closing_date), basis
    )
    # Later payments affect no component. Keep at least one so the product stays in the output.
    last_month = max(opening_curve.last_month, closing_curve.last_month, months)
    books = truncate_payments(books, F.greatest("first_month", F.lit(last_month)))

    def sum_value(price: Column, *book_names: str) -> Column:
        benefit_value = F.when(
            F.col("book").isin(*book_names), F.col("benefit") * price
        )
        return F.coalesce(F.sum(benefit_value), F.lit(0.0))

    accumulation_factor = _accumulation_factor(
        curve_points, opening_curve.projection_id, months
    )
    is_elapsed = F.col("month") < months
    forward_price = F.col("deferred_price") * accumulation_factor
    opening_value = sum_value(F.col("opening_price"), "opening")
    expected_payments = sum_value(F.when(is_elapsed, 1.0), "opening")
    rolled_forward_value = sum_value(
        F.when(~is_elapsed, F.col("opening_price") * accumulation_factor), "opening"
    )
    closing_value = sum_value(F.col("closing_price"), "unchanged", "new_terms", "new")
    agg_exprs = {
        "opening_date": F.lit(opening_date).cast("date"),
        "closing_date": F.lit(closing_date).cast("date"),
        "opening_curve_id": F.lit(opening_curve.projection_id).cast("bigint"),
        "closing_curve_id": F.lit(closing_curve.projection_id).cast("bigint"),
        "opening_value": opening_value,
        "payments": -expected_payments,
        "interest": rolled_forward_value + expected_payments - opening_value,
        "survivorship": sum_value(forward_price, "unchanged", "old_terms", "ended")
        - rolled_forward_value,
        "ended": -sum_value(forward_price, "ended"),
        "changed_terms": sum_value(forward_price, "new_terms")
        - sum_value(forward_price, "old_terms"),
        "new": sum_value(forward_price, "new"),
        "curve_move": closing_value
        - sum_value(forward_price, "unchanged", "new_terms", "new"),
        "closing_value": closing_value,
    }
    return (
        monthly_totals(books, ["table_code", "book"])
        .where(F.lit(closing_curve.projection_id is not None))
        .join(_shifted_prices(opening_curve, "opening_price"), "month", "left")
        .join(_shifted_prices(opening_curve, "deferred_price", months), "month", "left")
        .join(_shifted_prices(closing_curve, "closing_price"), "month", "left")
        .groupBy("table_code")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )


def _build_bridge_books(
    snapshots: DataFrame,
    opening_date: datetime.date | None,
    closing_date: datetime.date | None,
) -> DataFrame:
    """Return each contract version used in the attribution, with its value date and ``book``."""
    opening_date_col, closing_date_col = (
        F.lit(date).cast("date") for date in (opening_date, closing_date)
    )
    lookback_start = F.last_day(F.add_months(opening_date_col, -REPORTING_MONTHS))
    states = snapshots.select(
        "contract_no", "value_date", F.struct(*ATTRIBUTES).alias("state")
    )
    lookback_states = states.where(
        (F.col("value_date") > lookback_start)
        & (F.col("value_date") <= opening_date_col)
    )
    opening_states = latest_per_key(
        lookback_states, ["contract_no"], ["value_date"]
    ).drop("value_date")
    closing_states = filter_by_date(states, closing_date).drop("value_date")
    old, new = F.col("old"), F.col("new")

    def build_version(book: Column, date: Column, state: Column) -> Column:
        return F.struct(
            book.alias("book"), date.alias("value_date"), state.alias("state")
        )

    old_book = (
        F.when(new.isNull(), "ended")
        .when(old == new, "unchanged")
        .otherwise("old_terms")
    )
    new_book = F.when(old.isNull(), "new").when(old != new, "new_terms")
    versions = F.array(
        build_version(F.lit("opening"), opening_date_col, old),
        build_version(old_book, closing_date_col, old),
        build_version(new_book, closing_date_col, new),
    )
    return (
        opening_states.toDF("contract_no", "old")
        .join(closing_states.toDF("contract_no", "new"), "contract_no", "full")
        .select("contract_no", F.inline(versions))
        .where(F.col("book").isNotNull())
        .select("contract_no", "book", "value_date", "state.*")
    )


def _shifted_prices(curve: Curve, price_col: str, offset_months: int = 0) -> DataFrame:
    """Return the curve's prices, with months counted from ``offset_months`` after its start."""
    return curve.points.select(F.col("month") - offset_months, "price").toDF(
        "month", price_col
    )


def _accumulation_factor(
    curve_points: DataFrame, projection_id: int | None, months: int
) -> float:
    """Return the reciprocal of the curve's last positive price within ``months``, or 1 if none."""
    projection_points = curve_points.where(
        F.col("projection_id") == F.lit(projection_id)
    )
    valid_points = projection_points.where(
        (F.col("month") <= months) & (F.col("price") > 0)
    )
    return 1 / float(scalar(valid_points, F.max_by("price", "month")) or 1)
