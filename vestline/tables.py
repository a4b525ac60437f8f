"""Names, schemas and keys of all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

RATE = "decimal(18,12)"
BPS = "decimal(20,8)"
MONEY = "decimal(20,6)"
MONEY_TOTAL = "decimal(30,6)"

CURVE_KEY = ["value_date", "swap_id"]
QUOTE_KEY = ["value_date", "swap_id", "tenor"]
CONTRACT_KEY = ["contract_no", "value_date"]
POINT_KEY = ["projection_id", "month"]
LINE_KEY = ["file_id", "line_no"]
COLUMN_KEY = ["file_id", "field_no"]

# The ``status`` of a successfully ingested delivery. Any other status is a rejection reason.
LOADED = "loaded"
# Rejections caused by a run's options rather than invalid data. These are not final.
PROVISIONAL_STATUSES = ("repeat", "not_in_regions")
STATUSES = (LOADED, "malformed", "null_key", "conflict", *PROVISIONAL_STATUSES)

# ``verified_by`` values: PUBLISHED for regulator curves, PASSED/FAILED for reconciled model curves.
PUBLISHED = "PUBLISHED"
PASSED = "PASSED"
FAILED = "FAILED"
# ``verified_by`` value for a manually approved curve.
SIGNED_OFF = "MANUAL"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``bookkeeping`` columns are metadata that exists only inside a store. Jobs populate them, and
    they are null for externally sourced rows. Key columns are non-null unless ``nullable_key`` is
    set. Upserts into a ``clustered`` table sort their output so that each file covers a narrow key
    range. A ``monthly`` table holds long time series with small deltas between consecutive rows.
    """

    name: str
    columns: Mapping[str, str]
    key: list[str] = field(default_factory=list)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    nullable_key: bool = False
    clustered: bool = False
    monthly: bool = False

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def sort_order(self) -> list[str]:
        """The sort columns for writes.

        ``value_date`` comes first because reports filter on one date and loads affect only a few.
        """
        return sorted(self.key or self.columns, key=lambda name: name != "value_date")

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns persisted in a store, including ``bookkeeping`` columns."""
        return {**self.columns, **self.bookkeeping}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Raw delivered text files, one row per line. In a store, these tables serve as the archive.

LINE_COLUMNS = {
    "file_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "line_no": "int",
    "line": "string",
}
QUOTE_LINES = Table("quote_lines", LINE_COLUMNS, LINE_KEY, {"archive_name": "string"})
SHEET_LINES = Table("sheet_lines", LINE_COLUMNS, LINE_KEY, {"archive_name": "string"})
CONTRACT_LINES = Table("contract_lines", LINE_COLUMNS, LINE_KEY)

# Market and policy data. ``file_id`` identifies the delivery that last wrote a row.

SWAP_QUOTES = Table(
    "swap_quotes",
    {
        "value_date": "date",
        "swap_id": "string",
        "tenor": "int",
        "settlement_freq": "int",
        "value": RATE,
        "last_updated": "timestamp_ntz",
    },
    key=QUOTE_KEY,
    bookkeeping={"file_id": "bigint"},
    clustered=True,
)
CONTRACT_SNAPSHOTS = Table(
    "contract_snapshots",
    {
        "contract_no": "bigint",
        "value_date": "date",
        "birth_date": "date",
        "sex": "string",
        "vesting_age": "decimal(9,4)",
        "guarantee": MONEY,
        "pay_period": "int",
        "table_code": "string",
    },
    key=CONTRACT_KEY,
    bookkeeping={"file_id": "bigint"},
    clustered=True,
)
CURVE_HEADERS = Table(
    "curve_headers",
    {
        "projection_id": "bigint",
        "value_date": "date",
        "swap_id": "string",
        "alpha": RATE,
        "request_parameters": "string",
        "last_updated": "date",
        "verified_by": "string",
    },
    key=["projection_id"],
    bookkeeping={"file_id": "bigint"},
)
CURVE_POINTS = Table(
    "curve_points",
    {
        "projection_id": "bigint",
        "month": "int",
        "maturity": "double",
        "spot_value": RATE,
        "price": RATE,
    },
    key=POINT_KEY,
    bookkeeping={"residual_bps": BPS},
    monthly=True,
)
# Imported benefits can exceed double precision, so ``exact_benefit`` stores the full decimal value.
CASHFLOWS = Table(
    "cashflows",
    {
        "contract_no": "bigint",
        "value_date": "date",
        "month": "int",
        "benefit": "double",
    },
    bookkeeping={"exact_benefit": MONEY},
    monthly=True,
)
KEYED_TABLES = (SWAP_QUOTES, CONTRACT_SNAPSHOTS, CURVE_HEADERS, CURVE_POINTS)
CORE_TABLES = (*KEYED_TABLES, CASHFLOWS)

# Requests to external models, and their logged replies.

CURVE_REQUESTS = Table(
    "curve_requests",
    {"value_date": "date", "swap_id": "string", "request_parameters": "string"},
    key=CURVE_KEY,
)
CURVE_REPLIES = Table(
    "curve_replies",
    {
        "reply_id": "bigint",
        "received_at": "timestamp_ntz",
        "value_date": "date",
        "swap_id": "string",
        "body": "string",
    },
)
BENEFIT_REPLIES = Table(
    "benefit_replies",
    {
        "reply_id": "bigint",
        "received_at": "timestamp_ntz",
        "contract_no": "bigint",
        "value_date": "date",
        "body": "string",
    },
)

# Configuration tables.

CURVE_PAIRS = Table(
    "curve_pairs",
    {"swap_id": "string", "regulator_swap_id": "string", "region_name": "string"},
    key=["swap_id"],
)
MORTALITY_BASIS = Table(
    "mortality_basis",
    {
        "table_code": "string",
        "sex": "string",
        "a": "double",
        "b": "double",
        "c": "double",
        "age_shift": "int",
        "life_contingent": "boolean",
    },
    key=["table_code", "sex"],
)

# Job output and audit tables.

DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "path": "string",
    "arrived_at": "timestamp_ntz",
    "n_lines": "bigint",
    "status": "string",
    "archive_name": "string",
    "n_keys": "bigint",
}
REJECTED_COLUMNS = Table(
    "rejected_columns",
    {"file_id": "bigint", "field_no": "int", "region": "string", "reason": "string"},
    key=COLUMN_KEY,
)
CURVE_VERDICTS = Table(
    "curve_verdicts",
    {
        "model_id": "bigint",
        "regulator_id": "bigint",
        "value_date": "date",
        "swap_id": "string",
        "n_points": "bigint",
        "max_abs_bps": BPS,
        "n_breaches": "bigint",
        "verified_by": "string",
    },
    key=["model_id"],
)
UNBUILT_CURVES = Table(
    "unbuilt_curves",
    {"value_date": "date", "swap_id": "string", "reason": "string"},
    key=CURVE_KEY,
    bookkeeping={"inputs": "string"},
)
OVERFLOWED_CURVES = Table(
    "overflowed_curves",
    {"projection_id": "bigint", "n_points": "bigint", "first_month": "int"},
    key=["projection_id"],
)
VALUATIONS = Table(
    "valuations",
    {
        "table_code": "string",
        "value_date": "date",
        "projection_id": "bigint",
        "curve_date": "date",
        "n_contracts": "bigint",
        "total_benefit": "double",
        "present_value": "double",
        "n_unpriced": "bigint",
    },
    key=["value_date", "table_code"],
)
UNPROJECTED_CONTRACTS = Table(
    "unprojected_contracts",
    {"contract_no": "bigint", "value_date": "date", "reason": "string"},
    key=CONTRACT_KEY,
)
UNUSABLE_CURVE_REPLIES = Table(
    "unusable_curve_replies",
    {
        "reply_id": "bigint",
        "value_date": "date",
        "swap_id": "string",
        "reason": "string",
    },
    key=["reply_id"],
)
UNUSABLE_BENEFIT_REPLIES = Table(
    "unusable_benefit_replies",
    {
        "reply_id": "bigint",
        "contract_no": "bigint",
        "value_date": "date",
        "reason": "string",
    },
    key=["reply_id"],
)

# Streaming state tables.

CURVE_ATTEMPTS = Table(
    "curve_attempts",
    {
        "value_date": "date",
        "swap_id": "string",
        "file_id": "bigint",
        "n_tenors": "int",
        "projection_id": "bigint",
    },
    key=CURVE_KEY,
)
VERDICT_LOG = Table(
    "verdict_log",
    {
        "file_id": "bigint",
        "field_no": "int",
        "model_id": "bigint",
        "n_points": "bigint",
        "max_abs_bps": BPS,
        "verified_by": "string",
    },
    key=COLUMN_KEY,
)
GOVERNING_CONTRACTS = Table(
    "governing_contracts",
    {**CONTRACT_SNAPSHOTS.columns, "file_id": "bigint"},
    key=["contract_no"],
    clustered=True,
)
QUOTE_LATENESS = Table(
    "quote_lateness",
    {
        "arrival_date": "date",
        "swap_id": "string",
        "n_lines": "bigint",
        "n_malformed": "bigint",
        "n_late": "bigint",
        "max_delay_days": "int",
    },
    key=["arrival_date", "swap_id"],
    nullable_key=True,
)

# Machine learning output tables.

REPRESENTATIVE_CONTRACTS = Table(
    "representative_contracts",
    {**CONTRACT_SNAPSHOTS.columns, "n_contracts": "bigint", "weight": "double"},
    key=["contract_no"],
)
MODEL_SCORES = Table(
    "model_scores",
    {"model": "string", "metric": "string", "n_held_out": "bigint", "error": "double"},
    key=["model"],
)
IMPUTATION_EXCEPTIONS = Table(
    "imputation_exceptions",
    {
        "value_date": "date",
        "swap_id": "string",
        "tenor": "int",
        "implausible": "boolean",
        "fell_back": "boolean",
    },
    key=QUOTE_KEY,
)
BENEFIT_FALLBACKS = Table(
    "benefit_fallbacks",
    {"contract_no": "bigint", "value_date": "date", "learned_from": "string"},
    key=CONTRACT_KEY,
)


def delivery_log_table(job_name: str) -> Table:
    """Return a job's delivery log table. Each job has its own, so jobs can run concurrently."""
    return Table(f"deliveries_to_{job_name}", DELIVERY_COLUMNS, key=["file_id"])
