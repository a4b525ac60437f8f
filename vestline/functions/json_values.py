"""Strict JSON parsing against a fixed schema.

By default, ``from_json`` ignores content after the first value, accepts a single object as an
array, and coerces strings to decimals. Responses that rely on this leniency must not be stored.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED_VALUE_END_PATTERN = r'"\s*([,\]}]|$)'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, data_type: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is exactly one ``data_type`` value.

    Fields that are not in the schema are ignored, and missing fields are null.
    """
    # Parsing as decimals preserves precision, but only parsing as doubles rejects quoted numbers.
    # The second parse is skipped in the common case where no value is quoted.
    as_doubles = _parse_envelope(
        json_col, re.sub(r"decimal\(\d+,\d+\)", "double", data_type)
    )
    as_doubles = F.when(F.col(json_col).rlike(_QUOTED_VALUE_END_PATTERN), as_doubles)
    parse_results = F.struct(
        _parse_envelope(json_col, data_type).alias("exact"), as_doubles.alias("checked")
    )
    is_valid = (
        _is_fully_parsed(json_col, F.col("exact")) & F.col("checked.fault").isNull()
    )
    # The generator stops Spark from pruning either parse's schema to the fields used downstream.
    return (
        df.select("*", F.inline(F.array(parse_results)))
        .withColumn(output_col, F.when(is_valid, F.col("exact.content")))
        .drop("exact", "checked")
    )


def is_json(json_col: str) -> Column:
    """Return whether ``json_col`` consists of exactly one JSON value of any type."""
    is_valid = F.try_parse_json(json_col).isNotNull() & _is_fully_parsed(
        json_col, _parse_envelope(json_col, "string")
    )
    return F.coalesce(is_valid, F.lit(False))


def _wrap_in_envelope(json_col: str) -> Column:
    return F.concat(
        F.lit('{"content":'),
        json_col,
        F.lit(',"seal":'),
        F.xxhash64(json_col),
        F.lit("}"),
    )


def _parse_envelope(json_col: str, content_type: str) -> Column:
    schema = f"content {content_type}, seal bigint, fault string"
    return F.from_json(_wrap_in_envelope(json_col), schema, _JSON_OPTIONS)


def _is_fully_parsed(json_col: str, parsed: Column) -> Column:
    """Return whether the entire input was parsed as a single value.

    The input is wrapped in an envelope whose last field, ``seal``, is its checksum. Input that
    closes the envelope early hides the checksum, and input that continues after a comma adds keys.
    """
    is_intact = (parsed["seal"] == F.xxhash64(json_col)) & parsed["fault"].isNull()
    return is_intact & (
        F.json_object_keys(_wrap_in_envelope(json_col)) == F.lit(["content", "seal"])
    )
