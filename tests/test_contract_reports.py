"""Test portfolio reports against manually calculated results."""

from tests.builders import MORTALITY_BASIS_ROWS, snapshot
from vestline.plans import contracts

DATE = "2025-12-31"
EARLIER = "2025-06-30"
BORN = "1961-01-15"


def test_contract_exceptions(ask):
    rows = [
        snapshot(1, EARLIER, sex=None),
        snapshot(1),
        snapshot(2, EARLIER, sex="F"),
        snapshot(2),
    ]
    rows += [
        snapshot(3, table_code="FLAT", guarantee=0),
        snapshot(4, table_code="life"),
    ]
    rows += [snapshot(5, birth_date=DATE), snapshot(6, birth_date="2026-01-01")]
    assert ask(
        contracts.contract_exceptions,
        contract_snapshots=rows,
        mortality_basis=MORTALITY_BASIS_ROWS,
    ) == [
        (1, EARLIER, "missing_value"),
        (2, DATE, "identity_changed"),
        (3, DATE, "no_basis"),
        (3, DATE, "not_positive"),
        (4, DATE, "no_basis"),
        (6, DATE, "born_later"),
    ]


def test_contract_reporting_gaps(ask):
    report_dates = {
        1: ["2024-03-31", "2024-06-30", "2024-09-30", "2025-06-30", "2025-10-31"],
        2: ["2024-01-31", "2024-02-29", "2024-12-31"],
        3: ["2025-01-31", "2025-02-28", "2025-03-31", "2025-05-31", "2025-07-31"],
    }
    rows = [
        snapshot(contract_id, date)
        for contract_id, dates in report_dates.items()
        for date in dates
    ]
    assert ask(contracts.contract_reporting_gaps, contract_snapshots=rows) == [
        (1, "2024-09-30", "2025-06-30", 3, 2),
        (1, "2025-06-30", "2025-10-31", 3, 1),
        (3, "2025-03-31", "2025-05-31", 1, 1),
        (3, "2025-05-31", "2025-07-31", 1, 1),
    ]


def test_contract_term_history(ask):
    rows = [
        snapshot(1, "2021-01-31", sex=None),
        snapshot(1, "2024-01-31", sex=None, guarantee=7),
    ]
    rows += [snapshot(1, EARLIER), snapshot(1, sex=None)]
    assert ask(contracts.contract_term_history, contract_snapshots=rows) == [
        (1, "2021-01-31", EARLIER, BORN, None, 65, 1, "LIFE", 2),
        (1, EARLIER, DATE, BORN, "M", 65, 1, "LIFE", 1),
        (1, DATE, None, BORN, None, 65, 1, "LIFE", 1),
    ]


def test_contracts_left_out(ask):
    rows = [snapshot(1, EARLIER), snapshot(1), snapshot(2, "2024-12-31", pay_period=30)]
    rows += [snapshot(2, EARLIER, birth_date="1960-01-31", vesting_age="65.9")]
    rows += [snapshot(3, EARLIER, birth_date="1959-12-01")]
    rows += [snapshot(4, EARLIER, pay_period=None, guarantee=None)]
    assert ask(contracts.contracts_left_out, contract_snapshots=rows) == [
        (2, EARLIER, 100, 0),
        (4, EARLIER, None, None),
    ]


def test_model_point_groups(ask):
    rows = [
        snapshot(7),
        snapshot(3, birth_date="1961-01-31", vesting_age="65.9", guarantee="-0.5"),
    ]
    rows += [
        snapshot(1, EARLIER),
        snapshot(2, sex=None),
        snapshot(8, birth_date="1900-12-31"),
    ]
    assert ask(
        contracts.model_point_groups,
        contract_snapshots=rows,
        mortality_basis=MORTALITY_BASIS_ROWS,
    ) == [
        ("LIFE", "M", 779, 65, 1, 2, 99.5, 3),
        ("LIFE", "M", 1500, 65, 1, 1, 100, 8),
    ]


def test_portfolio_movements(ask):
    rows = [
        snapshot(1, "2023-01-31", guarantee=9),
        snapshot(1, "2023-05-31"),
        snapshot(1),
    ]
    rows += [snapshot(2, f"{year}-12-31", guarantee=None) for year in (2023, 2024)]
    rows += [snapshot(2, guarantee=5)]
    assert ask(contracts.portfolio_movements, contract_snapshots=rows) == [
        (2023, "new", 2, 0, 100),
        (2024, "ended", 1, 100, 0),
        (2024, "unchanged", 1, 0, 0),
        (2025, "changed", 1, 0, 5),
        (2025, "new", 1, 0, 100),
    ]


def test_portfolio_summary(ask):
    rows = [snapshot(1), snapshot(2, birth_date="2026-01-01")]
    rows += [snapshot(3, table_code=None, guarantee=None, birth_date=None)]
    assert ask(contracts.portfolio_summary, contract_snapshots=rows) == [
        (DATE, False, False, None, "M", 1, None, None),
        (DATE, False, False, "LIFE", "M", 2, 200, 389),
        (DATE, False, True, None, None, 1, None, None),
        (DATE, False, True, "LIFE", None, 2, 200, 389),
        (DATE, True, False, None, "M", 3, 200, 389),
        (DATE, True, True, None, None, 3, 200, 389),
    ]


def test_reconcile_benefit_models(ask):
    # The responses are synthetic test data.
    payments = [(0, 7), (1, 60), (1, 41), (2, "null")]
    body = ",".join(
        f'{{"month":{month},"benefit":{benefit}}}' for month, benefit in payments
    )
    responses = [(1, "[]"), (1, f"[{body}]"), (1, "{}"), (2, "[]"), (3, f"[{body}]")]
    response_log = [
        (n, "2026-01-02", contract_id, DATE, text)
        for n, (contract_id, text) in enumerate(responses)
    ]
    input_tables = {
        "benefit_replies": response_log * 2,
        "contract_snapshots": [
            snapshot(contract_id, table_code="SURE") for contract_id in (1, 2)
        ],
        "mortality_basis": MORTALITY_BASIS_ROWS,
    }
    assert ask(contracts.reconcile_benefit_models, **input_tables) == [
        (1, DATE, 2, 1, 10, 108, 1200, 100),
        (2, DATE, 0, 0, 12, 0, 1200, None),
        (3, DATE, 0, 3, 0, 108, 0, None),
    ]
