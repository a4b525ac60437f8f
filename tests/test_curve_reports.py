"""Test reports on stored curves against manually calculated results."""

from tests.builders import make_csv_rows, make_curve_header, make_quote_set
from vestline.plans import curves, trial_runs

DATE, EARLIER = "2025-12-31", "2024-02-29"
CURVE_PAIR_ROWS = [(name, f"EIOPA_{name}", None) for name in ("AB", "CD")]


def make_spot_points(projection_id, spots_by_month):
    return [
        (projection_id, month, month / 12, spot, "1")
        for month, spot in spots_by_month.items()
    ]


def test_pending_curves(ask):
    quotes = (
        make_quote_set(DATE, "AB")
        + make_quote_set(EARLIER, "AB")
        + make_quote_set(DATE, "EF", {7: "0.02"})
    )
    quotes += make_quote_set(DATE, "CD", {1: "0.02", 2: None, 5: "0.02"})
    headers = [
        make_curve_header(1, DATE, "AB"),
        make_curve_header(2, None, "CD"),
        make_curve_header(3, DATE, "ef"),
    ]
    assert ask(curves.pending_curves, swap_quotes=quotes, curve_headers=headers) == [
        (EARLIER, "AB", 4, 4, []),
        (DATE, "CD", 3, 1, [2, 3, 10]),
        (DATE, "EF", 1, 0, [2, 3, 5, 10]),
    ]


def test_current_curve_versions(ask):
    headers = [make_curve_header(1, DATE, "AB", verified_by="MANUAL")]
    headers += [(5, DATE, "AB", None, "", EARLIER, None)]
    headers += [
        make_curve_header(6, DATE, "ab"),
        make_curve_header(7, None, "AB"),
        make_curve_header(8, DATE, None),
    ]
    assert ask(curves.current_curve_versions, curve_headers=headers) == [
        (DATE, "AB", 5, 2, None, EARLIER, None),
        (DATE, "ab", 6, 1, 0.1, DATE, None),
    ]


def test_latest_curve_spots(ask):
    keys = [(DATE, "AB"), (DATE, "AB"), (EARLIER, "AB"), (None, "AB")]
    keys += [(EARLIER, "CD"), (DATE, "CD")]
    headers = [
        make_curve_header(projection_id, *key) for projection_id, key in enumerate(keys)
    ]
    points = [
        point
        for projection_id in range(5)
        for point in make_spot_points(projection_id, {0: None, 6: "0.01"})
    ]
    assert ask(
        curves.latest_curve_spots, curve_headers=headers, curve_points=points
    ) == [
        ("AB", DATE, 1, 0, 0, None),
        ("AB", DATE, 1, 6, 0.5, 0.01),
    ]


def test_curve_store_audit(ask):
    headers = [
        make_curve_header(1, DATE, "eiopa_x"),
        make_curve_header(2, DATE, "eiopa_x"),
        make_curve_header(3, DATE, "EIOPA_X"),
    ]
    headers += [make_curve_header(4, DATE, None), make_curve_header(5, DATE, None)]
    points = make_spot_points(2, {-1: "0", 0: None, 1800: "0", 1801: "0"})
    points += make_spot_points(3, {0: "0", 12: "0", 13: "0"}) + [(9, 0, 0.0, "0", None)]
    assert ask(
        curves.curve_store_audit, curve_headers=headers, curve_points=points
    ) == [
        (1, "model", 0, 0, 1801, True),
        (2, "model", 4, 1, 1799, False),
        (3, "regulator", 3, 0, 149, False),
        (4, "unknown", 0, 0, None, False),
        (5, "unknown", 0, 0, None, False),
        (9, "orphan", 1, 1, None, False),
    ]


def test_request_json_with_trailing_text_is_unreadable(ask):
    # The malformed requests are synthetic test data.
    valid_request = '{"par_rates":[0.02],"par_maturities":[2]}'
    requests = [
        valid_request,
        f'{valid_request},"error":1',
        f'null,"content":{valid_request}',
    ]
    headers = [
        make_curve_header(projection_id, DATE, "ABC"[projection_id], request)
        for projection_id, request in enumerate(requests)
    ]
    quotes = [row for name in "ABC" for row in make_quote_set(DATE, name, {2: "0.02"})]
    assert ask(curves.stale_curves, curve_headers=headers, swap_quotes=quotes) == [
        (1, DATE, "B", "unreadable", None),
        (2, DATE, "C", "unreadable", None),
    ]


def test_verification_coverage(ask):
    quotes = make_quote_set(DATE, "CD", {2: None}) + make_quote_set(DATE, "EF")
    quotes += make_quote_set("2024-02-28", "AB")
    keys = [
        (DATE, "AB"),
        (DATE, "AB"),
        (DATE, "EIOPA_AB"),
        (EARLIER, "AB"),
        (EARLIER, "EIOPA_CD"),
    ]
    headers = [
        make_curve_header(projection_id, *key) for projection_id, key in enumerate(keys)
    ]
    input_tables = {
        "swap_quotes": quotes,
        "curve_headers": headers,
        "curve_pairs": CURVE_PAIR_ROWS,
    }
    assert ask(curves.verification_coverage, **input_tables) == [
        ("AB", EARLIER, False, 3, None, "awaiting_sheet"),
        ("AB", DATE, False, 1, 2, "ready"),
        ("CD", EARLIER, False, None, 4, "awaiting_quotes"),
        ("CD", DATE, True, None, None, "awaiting_build"),
    ]


def test_residual_profile(ask):
    names = ["AB", "AB", "CD", "EIOPA_AB", "EIOPA_CD"]
    headers = [
        make_curve_header(projection_id, DATE, name)
        for projection_id, name in enumerate(names)
    ]
    points = make_spot_points(0, {12: "0.9"}) + make_spot_points(
        1, {12: "0.01988", 24: "0.0201", 36: "0.02"}
    )
    points += make_spot_points(2, {12: "0.02012", 24: "0.0207", 36: None})
    points += make_spot_points(3, {12: "0.02", 24: "0.02"}) + make_spot_points(
        4, {12: "0.02", 24: "0.02", 36: "0.02"}
    )
    input_tables = {
        "curve_headers": headers,
        "curve_points": points,
        "curve_pairs": CURVE_PAIR_ROWS,
    }
    assert ask(curves.residual_profile, **input_tables) == [
        (12, 2, 0, 1.2, 1.2, 2, 1),
        (24, 2, 4, 5, 7, 1, 2),
    ]


def test_curve_period_changes(ask):
    dates = [EARLIER, EARLIER, "2025-01-31", DATE]
    headers = [
        make_curve_header(projection_id, date, "AB")
        for projection_id, date in enumerate(dates)
    ]
    points = make_spot_points(0, {1: "0.9"}) + make_spot_points(
        1, {1: "0.02", 2: "0.02", 3: "0.02"}
    )
    points += make_spot_points(2, {1: "0.019", 2: "0.021", 3: None}) + make_spot_points(
        3, {3: "0.02"}
    )
    assert ask(
        curves.curve_period_changes, curve_headers=headers, curve_points=points
    ) == [
        (2, "2025-01-31", "AB", 1, 2, 1, -10),
        (3, DATE, "AB", 2, 0, None, None),
    ]


def test_curve_forward_rates(ask):
    headers = [make_curve_header(0, DATE, "AB"), make_curve_header(1, DATE, "AB")]
    points = make_spot_points(0, {12: "0.9"}) + make_spot_points(
        1, {0: "0", 12: "0.25", 24: "1", 36: "-1", 48: "0"}
    )
    assert ask(
        curves.curve_forward_rates, curve_headers=headers, curve_points=points
    ) == [
        (1, 1, 0.8, 0.25),
        (1, 2, 0.25, 2.2),
        (1, 4, 1, None),
    ]


def test_monthly_regulator_curves(ask):
    headers = [
        make_curve_header(0, DATE, "AB"),
        make_curve_header(1, DATE, "EIOPA_AB"),
        make_curve_header(2, DATE, "EIOPA_CD"),
    ]
    points = make_spot_points(0, {1: "0"}) + make_spot_points(
        1, {0: "5", 1: None, 2: "4095", 3: "0", 4: "-1"}
    )
    assert ask(
        curves.monthly_regulator_curves, curve_headers=headers, curve_points=points
    ) == [
        (1, 0, 1, True),
        (1, 1, 0.5, False),
        (1, 2, 0.25, True),
        (1, 3, 1, True),
        (2, 0, 1, True),
    ]


def test_implied_par_rates(ask):
    input_tables = {
        "swap_quotes": make_quote_set(
            DATE, "AB", {0: "0.5", 1: "0.011", 2: "0.021", 3: None}
        ),
        "curve_headers": [
            make_curve_header(0, DATE, "AB"),
            make_curve_header(1, DATE, "EIOPA_AB"),
        ],
        "curve_points": make_spot_points(0, {12: "0.25", 24: "1", 36: "0"})
        + make_spot_points(1, {12: "0.03", 24: "-1"}),
        "curve_pairs": CURVE_PAIR_ROWS,
    }
    assert ask(curves.implied_par_rates, **input_tables) == [
        (DATE, "AB", 1, "model", 0, 0.01, 0.25),
        (DATE, "AB", 1, "regulator", 1, 0.01, 0.03),
        (DATE, "AB", 2, "model", 0, 0.02, 0.75 / 1.05),
    ]


def test_outside_curve_run(ask):
    # The responses are synthetic test data.
    with_prices, without_prices = (
        f'{{"alpha":0.2,"rfr":[0,0],"price":{prices}}}' for prices in ("[1,1,1]", "[]")
    )
    responses = [
        ("AA", with_prices),
        ("BB", without_prices),
        ("CC", "<html>"),
        ("DD", with_prices),
        ("A", with_prices),
        ("EE", with_prices),
    ]
    names = ["AA", "BB", "CC", "DD", "EE"]
    corrections = ["AA2;0.020", "BB2;0.03", "CC2;0.03", "DD2;", "A2;0.02"]
    input_tables = {
        "swap_quotes": [
            row for name in names for row in make_quote_set(DATE, name, {2: "0.02"})
        ],
        "quote_lines": make_csv_rows(1, *(f"{DATE};{text}" for text in corrections)),
        "curve_replies": [
            (n, "2026-01-02", DATE, *response) for n, response in enumerate(responses)
        ],
        "curve_headers": [make_curve_header(4, DATE, "EE")],
    }
    assert ask(trial_runs.outside_curve_run, **input_tables) == [
        (DATE, "AA", [2], [0.02], "current", 5, 0.2, 2),
        (DATE, "BB", [2], [0.02], "stale", 6, 0.2, 0),
        (DATE, "CC", [2], [0.02], "unanswered", None, None, None),
        (DATE, "DD", [2], [0.02], "stale", 7, 0.2, 2),
    ]
