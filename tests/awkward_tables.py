"""A small dataset covering all input tables, consisting mostly of edge cases.

All data is synthetic, and much of the text is deliberately malformed.
"""

import json

from tests.builders import (
    MORTALITY_BASIS_ROWS,
    NON_CONVERGING_RATES,
    RATES,
    contract_text,
    make_csv_rows,
    make_flat_curve_points,
    make_curve_header,
    make_quote_set,
    make_quote_lines,
    make_sheet_column,
    make_sheet_rows,
    snapshot,
)
from vestline import tables

WHOLE_YEAR_MONTHS = range(12, 1801, 12)
RECEIVED_AT = "2026-01-02 09:00:00"


def _build_quote_lines() -> list[tuple]:
    malformed = [
        "",
        "2025-12-31;AB2",
        "2025-12-31;AB2;0.1;",
        '2025-12-31;A"B2;0.1',
        '2025-12-31;"AB2"x;0.1',
        '2025-12-31;"AB2;0.1',
        "2025-02-29;AB2;0.1",
        "2025-1-31;AB2;0.1",
        "2025-12-31;AB2;0,1",
        "2025-12-31;AB2; ",
        "2025-12-31;AB2;NaN",
        "2025-12-31;AB2;1000000",
    ]
    return [
        *make_csv_rows(1),
        *make_csv_rows(
            2, "2025-12-31;QVSW2 Mid;0.03", ' 2020-01-31 ;"AB007; ""x""";2.5e-2'
        ),
        *make_csv_rows(3, "2025-12-31;QVSW2 Mid;0.026", "2025-12-31;QVSW2 Alt;+.0260"),
        (3, "2026-01-09 02:00:00", 4, '"2025-12-31";"QVSW3";""'),
        *make_csv_rows(
            4, "2025-12-31;QVSW2 Mid;0.026", "2025-12-31;QVSW3;", "2026-01-02;CD7;0.01"
        ),
        *make_csv_rows(5, "2025-12-31;AB2 X;0.1", "2025-12-31;AB2 Y;"),
        *make_csv_rows(
            6,
            "2025-12-31;AB99999999999;0.1",
            ";AB2;0.1",
            "2025-12-31;abc5 Mid;0.1",
            ";;",
        ),
        *make_csv_rows(7, "2026-01-02;CD2;0.02", *malformed),
        *make_csv_rows(
            8, *make_quote_lines("2026-01-02", "CD", {3: "0.02", 10: "0.03"})
        ),
        *make_csv_rows(
            9,
            *make_quote_lines("2026-01-02", "CD"),
            *make_quote_lines("2026-01-31", "QVSW"),
        ),
        *make_csv_rows(10, *make_quote_lines("2026-01-03", "CD", NON_CONVERGING_RATES)),
        *make_csv_rows(
            11, "0001-01-01;AB7;0.01", "1582-10-10;AB7;0.01", "9999-12-31;AB7;0.01"
        ),
        *make_csv_rows(12, *make_quote_lines("2026-01-03", "CD", NON_CONVERGING_RATES)),
        *make_csv_rows(
            13, *reversed(make_quote_lines("2026-01-03", "CD", NON_CONVERGING_RATES))
        ),
    ]


def _build_contract_lines() -> list[tuple]:
    return [
        *make_csv_rows(1),
        *make_csv_rows(
            2,
            contract_text(1, guarantee=200),
            contract_text(2, sex=None),
            contract_text(3),
        ),
        *make_csv_rows(
            3,
            contract_text(1, vesting_age=" 65.0 "),
            contract_text(1, vesting_age="6.5e1"),
        ),
        *make_csv_rows(
            4,
            contract_text(50, table_code='"LIFE, ""old"""'),
            contract_text(51, sex=" M"),
        ),
        *make_csv_rows(
            5, contract_text(1, "2020-06-30"), contract_text(52, guarantee="1.0000005")
        ),
        *make_csv_rows(
            6, contract_text(1, "2026-01-31"), contract_text(9, pay_period="12.5")
        ),
        *make_csv_rows(
            7, contract_text(9), contract_text(9, sex="m"), contract_text(9)
        ),
        *make_csv_rows(8, contract_text(None), contract_text(None)),
        *make_csv_rows(
            9, contract_text(9, guarantee='"1,250.50"'), contract_text(2**63)
        ),
    ]


def _build_sheet_lines() -> list[tuple]:
    return [
        *make_sheet_rows(
            1,
            make_sheet_column("QV_31_12_2025_A_B"),
            make_sheet_column("EUR_5_1_2026_", "0.02"),
        ),
        *make_sheet_rows(
            2,
            make_sheet_column("QV_31_12_2025_C", "0.04"),
            make_sheet_column(
                "QV_31_12_2025_D", year_2=" 3.012e-2", alpha="0.3", llp="5"
            ),
            make_sheet_column("AB_31_12_2025_X", "0.030119", ufr="tbd"),
            make_sheet_column("CD_31_12_2025_X", region=""),
            make_sheet_column("CD_31_11_2025_X"),
            make_sheet_column("CD_31_12_2025"),
            make_sheet_column("_31_12_2025_X"),
            make_sheet_column("CD_31_12_2025_X", alpha=""),
            make_sheet_column("CD_31_12_2025_X", year_150="n/a"),
        ),
        *make_sheet_rows(
            3, make_sheet_column("QV_31_12_2025_E"), labels={"Main menu": "Overview"}
        ),
        *make_sheet_rows(
            4, make_sheet_column("QV_31_12_2025_F"), labels={"7": "8", "8": "7"}
        ),
        *make_sheet_rows(
            5, make_sheet_column("QV_31_12_2025_G"), labels={"alpha": "Alpha"}
        ),
        *make_sheet_rows(6, make_sheet_column("QV_31_12_2025_H"))[:100],
        *make_sheet_rows(
            7,
            make_sheet_column("QV_31_01_2026_I"),
            make_sheet_column("AB_30_11_2025_J", llp="1"),
        ),
    ]


def _build_swap_quotes() -> list[tuple]:
    stale_rates = ["0.01"] * 5 + [None] + ["0.01"] * 4 + ["0.02"] * 6
    return [
        *make_quote_set("2025-12-31", "QVSW"),
        *make_quote_set(
            "2025-09-15", "QVSW", {**RATES, 1: "0.027", 4: "0.0272", 20: "2.4"}
        ),
        *make_quote_set("2024-02-29", "QVSW", {**RATES, 3: "2.55"}),
        *make_quote_set(
            "2025-12-31", "AB", {0: "0.01", 2: "-0.004", 5: None, 151: "0.02"}
        ),
        *make_quote_set("2025-11-30", "AB", {1: "0.01", 7: "0.02"}),
        *make_quote_set("2025-10-31", "AB", {2: None}),
        *make_quote_set("2025-12-31", "CD", {1: "0.01", 4: "-0.999", 6: "0.01"}),
        *make_quote_set("2025-12-31", "EF"),
        *make_quote_set("2025-07-31", "EF", NON_CONVERGING_RATES),
        *make_quote_set("2025-06-30", "AB", NON_CONVERGING_RATES),
        *(
            row
            for day, rate in enumerate(stale_rates, start=1)
            for row in make_quote_set(f"2025-03-{day:02d}", "GH", {7: rate})
        ),
    ]


def _build_contract_snapshots() -> list[tuple]:
    return [
        snapshot(1),
        snapshot(1, "2024-06-30", guarantee=90),
        snapshot(1, "2022-12-31", sex="F"),
        snapshot(1, "2022-06-30"),
        snapshot(2),
        snapshot(2, "2024-12-31"),
        snapshot(
            3, sex="F", birth_date="1950-06-01", vesting_age="65.9", pay_period=30
        ),
        snapshot(4, table_code="SURE", guarantee=-50, pay_period=5),
        snapshot(5, table_code="SURE", birth_date="2110-01-01", pay_period=10),
        snapshot(6, guarantee=0),
        snapshot(7, birth_date="2025-01-01", vesting_age="-0.5", pay_period=3),
        snapshot(8, table_code="OVER", birth_date="1900-01-01"),
        snapshot(9, table_code="FLAT"),
        snapshot(10, table_code="life"),
        snapshot(11, pay_period=-1),
        snapshot(12, birth_date=None, table_code=None),
        snapshot(13, "2024-12-31"),
        snapshot(14, "2021-01-31", vesting_age=None, guarantee=None),
        snapshot(
            15, "2021-01-31", birth_date="1960-01-31", guarantee="12345678901234.567891"
        ),
        snapshot(16, "2021-01-31", birth_date="1959-12-01"),
        snapshot(17, birth_date="1990-05-05", pay_period=20),
        snapshot(18, guarantee="100.000001"),
        *(snapshot(19, f"2023-{month:02d}-15") for month in (1, 2, 3, 6, 9)),
        snapshot(19, "2023-09-30"),
    ]


def _build_curve_headers() -> list[tuple]:
    def make_request(rates=(0.026, 0.0255, 0.025, 0.0245), tenors=(2, 3, 5, 10)) -> str:
        return json.dumps(
            {"par_rates": rates, "par_maturities": tenors, "note": "ignored"}
        )

    return [
        make_curve_header(0, "2024-11-30", "QVSW", make_request([], [])),
        make_curve_header(1, "2025-12-31", "QVSW", make_request()),
        make_curve_header(
            3,
            "2025-12-31",
            "QVSW",
            make_request([0.026, 0.0255, 0.0251, 0.0245]),
            "MANUAL",
        ),
        make_curve_header(4, "2025-12-31", "EIOPA_QV", "X", "MANUAL"),
        make_curve_header(5, "2025-12-31", "AB", make_request(["-0.004"], [2])),
        make_curve_header(6, "2025-12-31", "EF", make_request() + " and more"),
        make_curve_header(7, "2025-06-30", "EF", make_request([0.01], [2])),
        make_curve_header(8, "2025-06-30", "AB", make_request([0.01, None], [2, 3])),
        make_curve_header(9, "2025-05-31", "AB", make_request([0.01], [2, 3])),
        make_curve_header(10, "2025-11-30", "EIOPA_AB", "X", "PUBLISHED"),
        make_curve_header(11, None, "EIOPA_QV"),
        make_curve_header(12, "2025-12-31", None),
        make_curve_header(13, "2026-03-31", "QVSW", make_request([], [])),
    ]


def _build_curve_points() -> list[tuple]:
    return [
        *make_flat_curve_points(0, range(1801), "0.02"),
        *make_flat_curve_points(1, range(601), "0.05"),
        *make_flat_curve_points(
            3, [month for month in range(-1, 1830) if month not in (5, 6, 36, 48)]
        ),
        (3, 6, 0.5, "-0.995", None),
        (3, 36, 3.0, None, "-0.1"),
        *make_flat_curve_points(
            4,
            [
                month
                for month in (0, 18, *WHOLE_YEAR_MONTHS[:40])
                if month not in (60, 72, 84)
            ],
        ),
        (4, 72, 6.0, "-1", 1),
        *make_flat_curve_points(5, range(1801)),
        *make_flat_curve_points(8, [2000]),
        *make_flat_curve_points(9, WHOLE_YEAR_MONTHS, "0.031"),
        *make_flat_curve_points(11, WHOLE_YEAR_MONTHS),
        *make_flat_curve_points(13, range(1801), "0.09"),
        *make_flat_curve_points(20, [12]),
    ]


def _build_curve_replies() -> list[tuple]:
    valid_body = '{"alpha": 0.1234567890125, "rfr": [null, 1e-2, 3], "price": [1, 0.9], "x": "y"}'
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("0.9", '"0.9"'),
        valid_body.replace("0.9", "1000000"),
        valid_body.replace("0.9", "true"),
        valid_body.replace("0.1234567890125", "null"),
        valid_body.replace("[1, 0.9]", "1"),
        valid_body.replace("rfr", "RFR"),
    ]
    bodies = [
        ("ZZ", valid_body),
        ("ZZ", valid_body.replace("0.9", "0.8")),
        ("QVSW", valid_body),
    ]
    bodies += [("ZZ", body) for body in invalid_bodies]
    bodies += [
        ("YY", json.dumps({"alpha": 1, "rfr": [0.5] * 1900, "price": [0.5] * 1850}))
    ]
    bodies += [("XX", '{"alpha": 1, "rfr": [], "price": [1]}')]
    rows = [
        (reply_id, RECEIVED_AT, "2025-12-31", *body)
        for reply_id, body in enumerate(bodies)
    ]
    return rows + rows[:5]


def _build_benefit_replies() -> list[tuple]:
    valid_body = (
        '[{"month": 1, "benefit": 99.0000005}, {"month": 1, "benefit": 1, "note": "again"},'
        ' {"benefit": null, "month": 2}, {"month": 40, "benefit": 1e1}]'
    )
    invalid_bodies = [
        None,
        "<html></html>",
        valid_body + " trailing",
        '{"month": 1, "benefit": 1}',
        '[{"month": 1}]',
        '[{"benefit": 1}]',
        '[{"month": 1.5, "benefit": 1}]',
        '[{"month": "1", "benefit": 1}]',
        '[{"month": 3000000000, "benefit": 1}]',
        '[{"month": 1, "benefit": "1"}]',
        '[{"month": 1, "benefit": 1e14}]',
        "[null]",
        "[1]",
    ]
    bodies = [(1, "2025-12-31", body) for body in ["[]", valid_body, *invalid_bodies]]
    bodies += [
        (2, "2025-12-31", "[]"),
        (9, "2025-12-31", valid_body),
        (99, "2025-12-31", valid_body),
    ]
    bodies += [(13, "2024-12-31", valid_body)]
    rows = [(reply_id, RECEIVED_AT, *body) for reply_id, body in enumerate(bodies)]
    return rows + rows[:5]


EDGE_CASE_TABLES = {
    tables.QUOTE_LINES: _build_quote_lines(),
    tables.CONTRACT_LINES: _build_contract_lines(),
    tables.SHEET_LINES: _build_sheet_lines(),
    tables.SWAP_QUOTES: _build_swap_quotes(),
    tables.CONTRACT_SNAPSHOTS: _build_contract_snapshots(),
    tables.CURVE_HEADERS: _build_curve_headers(),
    tables.CURVE_POINTS: _build_curve_points(),
    tables.CURVE_REPLIES: _build_curve_replies(),
    tables.BENEFIT_REPLIES: _build_benefit_replies(),
    tables.CURVE_PAIRS: [("QVSW", "EIOPA_QV", "Home"), ("AB", "EIOPA_AB", None)],
    tables.MORTALITY_BASIS: MORTALITY_BASIS_ROWS,
}
