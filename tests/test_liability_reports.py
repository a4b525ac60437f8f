"""Test valuations against hand-calculated values. The default contract pays 100 in each of months 1-12."""

import math

from tests.builders import (
    MORTALITY_BASIS_ROWS,
    contract_text,
    make_csv_rows,
    make_curve_header,
    snapshot,
)
from vestline.plans import liabilities, trial_runs

DATE, EARLIER = "2025-12-31", "2025-11-30"


def make_certain_annuity_snapshot(contract_no, *args, **overrides):
    return snapshot(contract_no, *args, table_code="SURE", **overrides)


def make_price_points(projection_id, prices_by_month):
    return [
        (projection_id, month, month / 12, None, price)
        for month, price in prices_by_month.items()
    ]


def make_market_tables(points):
    headers = [
        make_curve_header(1, DATE, "QVSW"),
        make_curve_header(2, "2026-01-31", "QVSW"),
    ]
    return {
        "curve_headers": headers,
        "curve_points": points,
        "mortality_basis": MORTALITY_BASIS_ROWS,
    }


def test_largest_liabilities(ask):
    guarantees = {1: "10.001", 2: "10.004", 3: "29.995", 4: "0", 5: "-8"}
    guarantees |= dict.fromkeys(range(100, 200), "0.5")
    snapshots = [
        make_certain_annuity_snapshot(contract_no, guarantee=amount)
        for contract_no, amount in guarantees.items()
    ]
    input_tables = make_market_tables(make_price_points(1, {1: "1", 2: None}))
    ranking = ask(
        liabilities.largest_liabilities, contract_snapshots=snapshots, **input_tables
    )
    assert ranking[:3] + ranking[99:] == [
        ("SURE", 1, 3, 29.995, 0.29995),
        ("SURE", 2, 1, 10.001, 0.39996),
        ("SURE", 3, 2, 10.004, 0.5),
        ("SURE", 100, 196, 0.5, 0.985),
    ]


def test_liability_curve_gap(ask):
    curve_keys = [(EARLIER, "QVSW"), (EARLIER, "EIOPA_QV"), (DATE, "QVSW")]
    published_points = [(1, 3, 0.25, "4095", "1")]
    input_tables = {
        "contract_snapshots": [
            make_certain_annuity_snapshot(1),
            snapshot(2, birth_date="1900-01-01"),
        ],
        "curve_headers": [
            make_curve_header(curve_id, *key) for curve_id, key in enumerate(curve_keys)
        ],
        "curve_points": make_price_points(0, {1: "0.9", 2: None, 3: "0.7", 4: "0.6"})
        + published_points,
        "mortality_basis": MORTALITY_BASIS_ROWS,
    }
    assert ask(liabilities.liability_curve_gap, **input_tables) == []
    input_tables["curve_pairs"] = [("QVSW", "EIOPA_QV", None)]
    assert ask(liabilities.liability_curve_gap, **input_tables) == [
        ("LIFE", EARLIER, 0, 0),
        ("SURE", EARLIER, 160, 62.5),
    ]


def test_liability_history(ask):
    snapshots = [
        make_certain_annuity_snapshot(1, "2025-10-31"),
        make_certain_annuity_snapshot(1, EARLIER),
        make_certain_annuity_snapshot(1),
    ]
    snapshots += [
        make_certain_annuity_snapshot(2, pay_period=0),
        make_certain_annuity_snapshot(3, sex="?"),
    ]
    input_tables = make_market_tables(make_price_points(1, {1: "0.5", 2: "0.25"}))
    input_tables["curve_headers"] = [make_curve_header(1, EARLIER, "QVSW")]
    assert ask(
        liabilities.liability_history, contract_snapshots=snapshots, **input_tables
    ) == [
        ("2025-10-31", "SURE", None, 1, 1200, None),
        (EARLIER, "SURE", 1, 1, 1200, 25),
        (DATE, "SURE", 1, 2, 1200, 75),
    ]


def test_liability_runoff(ask):
    deferred_to_month_25 = make_certain_annuity_snapshot(1, birth_date="1963-01-15")
    input_tables = make_market_tables(
        make_price_points(1, {0: "1", 12: "0.8", 24: "0", 25: "0.6", 36: "0.2"})
    )
    assert ask(
        liabilities.liability_runoff,
        contract_snapshots=[deferred_to_month_25],
        **input_tables,
    ) == [
        ("SURE", 0, 0, 80),
        ("SURE", 1, 0, 100),
        ("SURE", 2, 1100, None),
        ("SURE", 3, 100, 100),
    ]


def test_liability_stress_grid(ask):
    one_year_half_life_basis = ("LIFE", "M", math.log(2), 0, 1.1, 0, True)
    input_tables = make_market_tables(
        [(1, 11, 11 / 12, None, "1"), (1, 12, 1.0, "-0.995", "1")]
    )
    input_tables |= {
        "contract_snapshots": [make_certain_annuity_snapshot(1), snapshot(2)]
    }
    input_tables |= {
        "mortality_basis": [one_year_half_life_basis, MORTALITY_BASIS_ROWS[2]]
    }
    certain_annuity_values = {-100: 0, -50: 0, 0: 20_000, 50: 10_000, 100: 20_000 / 3}
    assert ask(liabilities.liability_stress_grid, **input_tables) == [
        (code, shift_bps, mortality_pct, value * survival_prob ** (mortality_pct / 100))
        for code, survival_prob in [("LIFE", 0.5), ("SURE", 1)]
        for shift_bps, value in certain_annuity_values.items()
        for mortality_pct in (80, 100, 115)
    ]


def test_daily_valuation_run_uses_only_verified_current_curves(ask):
    statuses = [
        ("2025-09-30", "MANUAL"),
        ("2025-10-31", "PASSED"),
        ("2025-10-31", None),
    ]
    statuses += [(EARLIER, "FAILED"), ("2026-01-31", "PASSED")]
    headers = [
        make_curve_header(n, date, "QVSW", verified_by=status)
        for n, (date, status) in enumerate(statuses)
    ]
    input_tables = {
        "contract_snapshots": [make_certain_annuity_snapshot(1, EARLIER)],
        "contract_lines": make_csv_rows(
            1, *(contract_text(n, table_code="SURE") for n in (1, 2))
        ),
        "curve_points": make_price_points(
            0, {1: "0.5", 2: None, 12: "0.25", 13: "0.1"}
        ),
        "mortality_basis": MORTALITY_BASIS_ROWS,
    }
    assert ask(
        trial_runs.daily_valuation_run, curve_headers=headers, **input_tables
    ) == [("SURE", DATE, 0, "2025-09-30", 2, 2400, 150, 20)]
    assert ask(
        trial_runs.daily_valuation_run, curve_headers=headers[1:], **input_tables
    ) == [("SURE", DATE, None, None, 2, 2400, None, 24)]
