"""Builders for small test tables and files. Dates and decimals may be passed as strings."""

import datetime
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vestline.sources.inbox import LineTable
from vestline.sources.store import Append, Store
from vestline.tables import QUOTE_LINES, Table

ARRIVED_AT = "2026-01-05 08:30:00"
LOAD_DATE = datetime.date(2026, 1, 5)
RATES = {2: "0.0260", 3: "0.0255", 5: "0.0250", 10: "0.0245"}
NON_CONVERGING_RATES = {2: "0.0104", 3: "0.0100", 5: "0.0145", 10: "0.1300"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(18,12)": pa.decimal128(18, 12),
    "decimal(20,6)": pa.decimal128(20, 6),
}


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    rows = list(rows)
    columns = {}
    for index, (name, data_type) in enumerate(table.columns.items()):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            _ARROW_TYPES[data_type]
        )
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def populate_store(
    store: Store, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> None:
    store.commit(
        *(
            Append(table, make_dataframe(store.spark, table, rows))
            for table, rows in rows_by_table.items()
        )
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_inbox_file(
    spark: SparkSession, inbox_dir: Path, rows: Iterable[Sequence]
) -> LineTable:
    """Add one Parquet file of raw lines to an inbox directory."""
    inbox_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(inbox_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(QUOTE_LINES, rows), inbox_dir / file_name)
    return LineTable(spark, str(inbox_dir))


def write_csv(path: Path, day: int, *data_lines: str, line_end: str = "\n") -> None:
    """Atomically write a CSV file with its mtime set to noon UTC on ``day`` of January 2026."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes(line_end.join(["any header", *data_lines, ""]).encode())
    mtime = datetime.datetime(
        2026, 1, day, 12, tzinfo=datetime.timezone.utc
    ).timestamp()
    os.utime(temp_path, (mtime, mtime))
    temp_path.replace(path)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples, with dates as strings and decimals as floats for concise asserts."""
    df = df.select(*columns) if columns else df
    cast_types = {"date": "string", "timestamp_ntz": "string", "decimal": "double"}
    casts = [
        df[name].cast(cast_types.get(dtype.split("(")[0], dtype))
        for name, dtype in df.dtypes
    ]
    rows = map(tuple, df.select(*casts).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_line_rows(
    file_id: int, lines: Iterable[str], arrived_at: str = ARRIVED_AT
) -> list[tuple]:
    return [
        (file_id, arrived_at, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_csv_rows(
    file_id: int, *data_lines: str, arrived_at: str = ARRIVED_AT
) -> list[tuple]:
    return make_line_rows(file_id, ["any header", *data_lines], arrived_at)


def make_quote_lines(
    date: str, swap_id: str, rates: Mapping[int, str] = RATES
) -> list[str]:
    return [f"{date};{swap_id}{tenor} Mid;{rate}" for tenor, rate in rates.items()]


def make_quote_set(
    date: str, swap_id: str, rates: Mapping[int, str | None] = RATES
) -> list[tuple]:
    return [
        (date, swap_id, tenor, 1, rate, "2025-12-31 20:00:00")
        for tenor, rate in rates.items()
    ]


def make_sheet_column(code: str, spot: str = "0.03", **overrides: str) -> list[str]:
    """Build the cells for lines 2 to 160. Keywords like ``alpha`` or ``year_7`` override a cell."""
    defaults = {
        "region": "Region",
        "code": code,
        "freq": "1",
        "llp": "10",
        "convergence": "10",
    }
    defaults |= {"ufr": "3.45", "alpha": "0.4", "cra": "10", "va": ""}
    return list(
        (
            defaults | {f"year_{year}": spot for year in range(1, 151)} | overrides
        ).values()
    )


def make_sheet_lines(
    *columns: list[str], labels: Mapping[str, str] | None = None
) -> list[str]:
    header_labels = [
        "Main menu",
        "",
        "Coupon_freq",
        "LLP",
        "Convergence",
        "UFR",
        "alpha",
        "CRA",
        "VA",
    ]
    row_labels = [
        (labels or {}).get(label, label)
        for label in [*header_labels, *map(str, range(1, 151))]
    ]
    return [
        ";;;",
        *(";".join(["", *cells, ""]) for cells in zip(row_labels, *columns)),
        ";;;",
    ]


def make_sheet_rows(file_id: int, *columns: list[str], **options) -> list[tuple]:
    return make_line_rows(file_id, make_sheet_lines(*columns, **options))


def make_curve_header(
    projection_id: int, date, swap_id, request=None, verified_by=None
) -> tuple:
    return (projection_id, date, swap_id, "0.1", request, "2025-12-31", verified_by)


def make_flat_curve_points(
    projection_id: int, months: Iterable[int], spot: str = "0.03"
) -> list[tuple]:
    return [
        (
            projection_id,
            month,
            month / 12,
            spot,
            f"{(1 + float(spot)) ** (-month / 12):.12f}",
        )
        for month in months
    ]


def snapshot(contract_no: int, value_date: str = "2025-12-31", **changes) -> tuple:
    """Build a contract snapshot row, by default a male whose one-year pension vests in a month."""
    defaults = {
        "birth_date": "1961-01-15",
        "sex": "M",
        "vesting_age": 65,
        "guarantee": 100,
    }
    defaults |= {"pay_period": 1, "table_code": "LIFE"}
    return (contract_no, value_date, *(defaults | changes).values())


def contract_text(*args, **changes) -> str:
    return ",".join(
        "" if value is None else str(value) for value in snapshot(*args, **changes)
    )


# Synthetic mortality parameters for tests.
MORTALITY_BASIS_ROWS = [
    ("LIFE", "M", 0.0005, 0.00001, 1.1, 0, True),
    ("LIFE", "F", 0.0005, 0.00001, 1.1, -3, True),
    ("SURE", "M", 0.0005, 0.00001, 1.1, 0, False),
    ("OVER", "M", 0.0005, 0.00001, 1.1, 0, True),
    ("FLAT", "M", 0.0005, 0.00001, 1.0, 0, True),
]
