"""Test quote history reports against hand-calculated values."""

from tests.builders import make_quote_set
from vestline.plans import quotes

VALUE_DATE = "2025-12-31"


def make_quote_series(values, tenor=2):
    """Build one quote row per value, dated on successive odd days of January 2025."""
    dates = (f"2025-01-{2 * i + 1:02d}" for i in range(len(values)))
    return [
        row
        for date, value in zip(dates, values)
        for row in make_quote_set(date, "AB", {tenor: value})
    ]


def test_quote_moves(ask):
    history = make_quote_series(
        ["0.0100", None, "0.0103", "0.0099", "0.0099", "0.0099", "0.0109", "5"]
    )
    columns = "value_date", "previous_date", "move_bps", "usual_bps"
    assert ask(
        quotes.quote_moves,
        *columns,
        swap_quotes=history + make_quote_series(["0.02"], tenor=3),
    ) == [
        ("2025-01-05", "2025-01-01", 3, None),
        ("2025-01-07", "2025-01-05", -4, None),
        ("2025-01-09", "2025-01-07", 0, None),
        ("2025-01-11", "2025-01-09", 0, None),
        ("2025-01-13", "2025-01-11", 10, None),
        ("2025-01-15", "2025-01-13", 49_891, 5),
    ]


def test_rolling_volatility_uses_previous_twenty_moves(ask):
    values_by_date = {
        f"2025-01-{day:02d}": "0.012" if day > 1 else "0.01" for day in range(1, 24)
    }
    history = [
        row
        for date, value in values_by_date.items()
        for row in make_quote_set(date, "AB", {2: value})
    ]
    assert ask(quotes.quote_moves, "value_date", "usual_bps", swap_quotes=history)[
        -2:
    ] == [
        ("2025-01-22", 20**0.5),
        ("2025-01-23", 0),
    ]


def test_quote_outliers(ask):
    history = make_quote_set(VALUE_DATE, "AT", {1: "0.02", 2: "0.0215", 3: "0.02"})
    history += make_quote_set(VALUE_DATE, "TWO", {1: "0.02", 2: "2", 3: None})
    history += make_quote_set(
        VALUE_DATE, "EVEN", {1: "0.0200", 2: "0.0100", 7: "0.0203", 30: "0.0206"}
    )
    assert ask(quotes.quote_outliers, swap_quotes=history) == [
        (VALUE_DATE, "EVEN", 2, 0.01, 0.02015, -101.5)
    ]


def test_frozen_quote_runs(ask):
    history = make_quote_series(
        ["0.01"] * 4 + [None] + ["0.01"] * 5 + ["0.02"] * 6
    ) + make_quote_series([None] * 5, 3)
    assert ask(quotes.frozen_quote_runs, swap_quotes=history) == [
        ("AB", 2, "2025-01-11", "2025-01-19", 5, 0.01),
        ("AB", 2, "2025-01-21", "2025-01-31", 6, 0.02),
    ]


def test_month_end_quotes(ask):
    history = make_quote_set("2024-01-31", "AB", {2: "0.01"}) + make_quote_set(
        "2024-02-29", "AB", {2: None}
    )
    history += make_quote_set("2024-03-01", "AB", {2: "0.02", 3: "0.03"})
    history += make_quote_set("2024-04-01", "AB", {2: None})
    assert ask(quotes.month_end_quotes, swap_quotes=history) == [
        ("AB", 2, "2024-01-31", "2024-01-31", 0.01, 0),
        ("AB", 2, "2024-02-29", "2024-01-31", 0.01, 29),
        ("AB", 2, "2024-03-31", "2024-03-01", 0.02, 30),
        ("AB", 3, "2024-03-31", "2024-03-01", 0.03, 30),
    ]


def test_bootstrap_zero_curves(ask):
    history = make_quote_set(
        VALUE_DATE, "AB", {0: "9", 2: "0.251", 3: None, 4: "0.751", 151: "9"}
    )
    history += make_quote_set(VALUE_DATE, "CD", {1: "-0.999", 2: "0.02"})
    assert ask(quotes.bootstrap_zero_curves, swap_quotes=history) == [
        (VALUE_DATE, "AB", 1, 0.8),
        (VALUE_DATE, "AB", 2, 0.64),
        (VALUE_DATE, "AB", 3, 0.28 / 1.5),
        (VALUE_DATE, "AB", 4, -0.22 / 1.75),
        (VALUE_DATE, "CD", 1, None),
        (VALUE_DATE, "CD", 2, None),
    ]
