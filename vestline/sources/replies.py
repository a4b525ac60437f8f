"""Encode and decode the JSON messages exchanged with external curve and benefit models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.columns import any_null
from vestline.functions.json_values import is_json, with_parsed_json
from vestline.scaling import latest_per_key, repartition_scan
from vestline.session import materialize
from vestline.tables import CONTRACT_KEY, CURVE_KEY, MONEY, RATE

_CURVE_REQUEST_SCHEMA = (
    "struct<par_maturities: array<bigint>, par_rates: array<decimal(30,12)>>"
)
_CURVE_REPLY_SCHEMA = f"struct<alpha: {RATE}, rfr: array<{RATE}>, price: array<{RATE}>>"
_BENEFIT_REPLY_SCHEMA = f"array<struct<month: int, benefit: {MONEY}>>"

# Maps each JSON field of a benefit request to its source column.
_CONTRACT_JSON_FIELDS = {
    "contractNo": "contract_no",
    "valueDate": "value_date",
    "birthDate": "birth_date",
    "sex": "sex",
    "z": "z",
    "guarantee": "guarantee",
    "payPeriod": "pay_period",
    "table": "table_code",
}


def encode_curve_request(tenors: Column, rates: Column) -> Column:
    """Serialize a curve request to JSON, which the curve header also stores for lineage."""
    return F.to_json(F.struct(rates.alias("par_rates"), tenors.alias("par_maturities")))


def encode_contract_request() -> Column:
    """Serialize the row's contract as a JSON benefit request, including null fields."""
    fields = [
        F.col(column).alias(name) for name, column in _CONTRACT_JSON_FIELDS.items()
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_curve_requests(headers_df: DataFrame) -> DataFrame:
    """Add a ``request`` struct of ``tenors`` and ``rates``, or null if the request is invalid."""
    tenors = F.col("request.par_maturities")
    rates = F.col("request.par_rates")
    is_valid = F.forall(
        F.arrays_zip(tenors.alias("tenor"), rates.alias("rate")),
        lambda quote: quote["tenor"].isNotNull() & quote["rate"].isNotNull(),
    )
    return with_parsed_json(
        headers_df, "request", "request_parameters", _CURVE_REQUEST_SCHEMA
    ).withColumn(
        "request",
        F.when(is_valid, F.struct(tenors.alias("tenors"), rates.alias("rates"))),
    )


def decode_curve_replies(replies_df: DataFrame) -> DataFrame:
    """Parse ``alpha`` and the monthly ``spots`` and ``prices`` from each logged curve reply.

    ``reason`` holds the rejection reason, or null if the reply is usable.
    """
    return with_parsed_json(
        repartition_scan(replies_df), "reply", "body", _CURVE_REPLY_SCHEMA
    ).select(
        "reply_id",
        "received_at",
        *CURVE_KEY,
        "reply.alpha",
        F.col("reply.rfr").alias("spots"),
        F.col("reply.price").alias("prices"),
        _rejection_reason(~any_null(["reply.alpha", "reply.rfr", "reply.price"])),
    )


def decode_benefit_replies(replies_df: DataFrame) -> DataFrame:
    """Parse each logged benefit reply into ``payments``, an array of (month, benefit) structs.

    ``reason`` holds the rejection reason, or null if the reply is usable.
    """

    def all_non_null(items: Column, field_name: str) -> Column:
        return F.forall(items, lambda item: item[field_name].isNotNull())

    # A benefit may be null but not missing. Only the slower variant type distinguishes the two.
    variants = F.try_variant_get(
        F.try_parse_json("body"), "$", "array<struct<benefit:variant>>"
    )
    reply = F.col("reply")
    has_benefits = all_non_null(reply, "benefit") | all_non_null(variants, "benefit")
    return with_parsed_json(
        repartition_scan(replies_df), "reply", "body", _BENEFIT_REPLY_SCHEMA
    ).select(
        "reply_id",
        "received_at",
        *CONTRACT_KEY,
        reply.alias("payments"),
        _rejection_reason(all_non_null(reply, "month") & has_benefits),
    )


def get_latest_usable_replies(
    decoded_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest usable reply for each request, ignoring any later unusable replies."""
    usable_df = decoded_df.where(F.col("reason").isNull()).drop("reason")
    return latest_per_key(usable_df, key_cols, ["reply_id"])


def get_latest_benefit_replies(replies_df: DataFrame) -> DataFrame:
    """Return the latest usable ``payments`` per contract and date, checkpointed to decode once."""
    latest_df = get_latest_usable_replies(
        decode_benefit_replies(replies_df), CONTRACT_KEY
    )
    return materialize(latest_df.select(*CONTRACT_KEY, "payments"))


def get_unusable_replies(decoded_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the distinct unusable replies with their rejection reasons."""
    return (
        decoded_df.where(F.col("reason").isNotNull())
        .select("reply_id", *key_cols, "reason")
        .distinct()
    )


def _rejection_reason(has_required_fields: Column) -> Column:
    parse_error = F.when(is_json("body"), "wrong_type").otherwise("not_json")
    return (
        F.when(F.col("reply").isNull(), parse_error)
        .when(~has_required_fields, "missing_member")
        .alias("reason")
    )
