"""CSV feed definitions and parsing for swap quotes and contracts, with one record per line."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.codes import extract_swap_id, extract_tenor
from vestline.functions.fields import parse_field, split_fields
from vestline.scaling import block_filter_pushdown
from vestline.tables import CONTRACT_KEY, CONTRACT_SNAPSHOTS, QUOTE_KEY, RATE


@dataclass(frozen=True)
class Feed:
    """A CSV schema with one header line, whose ``fields`` are mapped by position.

    A record consists of its ``key`` and ``values`` columns. Each is either a parsed field or a
    column that ``derive`` computes from the fields.
    """

    name: str
    separator: str
    fields: Mapping[str, str]
    key: list[str]
    values: list[str]
    derive: Callable[[], dict[str, Column]] = dict


def _derive_quote_columns() -> dict[str, Column]:
    return {
        "swap_id": extract_swap_id(F.col("identifier")),
        "tenor": extract_tenor(F.col("identifier")),
        "value": F.col("px_last"),
    }


QUOTE_FEED = Feed(
    "quotes",
    separator=";",
    fields={"value_date": "date", "identifier": "string", "px_last": RATE},
    key=QUOTE_KEY,
    values=["value"],
    derive=_derive_quote_columns,
)
CONTRACT_FEED = Feed(
    "contracts",
    separator=",",
    fields=CONTRACT_SNAPSHOTS.columns,
    key=CONTRACT_KEY,
    values=CONTRACT_SNAPSHOTS.attributes,
)


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed fields, ``well_formed`` and ``fault`` (the first parse error, if any).

    A line is well formed if it has no stray quote, has the expected field count, and every field
    is empty or parses as its type. All fields of a malformed line are set to null.
    """
    raw_fields = {
        name: F.get("texts", position) for position, name in enumerate(feed.fields)
    }
    parse_error = F.when(F.col("texts").isNull(), "stray_quote")
    parse_error = parse_error.when(F.size("texts") != len(raw_fields), "field_count")
    for name, raw in raw_fields.items():
        parse_error = parse_error.when(
            F.col(name).isNull() & (raw != ""), f"bad_{name}"
        )
    return block_filter_pushdown(
        lines_df.withColumn("texts", split_fields(F.col("line"), feed.separator))
        .withColumns(
            {
                name: parse_field(raw, feed.fields[name])
                for name, raw in raw_fields.items()
            }
        )
        .withColumn("fault", parse_error)
        .withColumn("well_formed", F.col("fault").isNull())
        .withColumns(
            {name: F.when(F.col("well_formed"), F.col(name)) for name in raw_fields}
        )
        .drop("texts")
    )


def parse_data_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse all lines except each file's header."""
    return parse_lines(lines_df.where(F.col("line_no") > 1), feed)


def parse_well_formed_rows(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed data lines with their parsed fields and derived columns."""
    return (
        parse_data_lines(lines_df, feed).where("well_formed").withColumns(feed.derive())
    )
