"""Strict parsing of delimited text.

Spark's CSV reader and casts are permissive: they repair stray quotes, drop thousands
separators and complete partial dates. Ingestion must reject such input instead of coercing it.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for typed fields.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on separators outside double quotes; null if the quoting is malformed.

    Enclosing quotes are stripped. Inner quotes stay doubled until ``parse_field`` unescapes them.
    """
    escaped_sep = re.escape(separator)
    unquoted_pattern = f'[^"{escaped_sep}]*+'
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{unquoted_pattern})'
    capture_pattern = (
        f'"?((?<="){_QUOTED_CONTENT_PATTERN}|{unquoted_pattern})"?{escaped_sep}'
    )
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        line.rlike(rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"),
        F.regexp_extract_all(
            F.concat(line, F.lit(separator)), F.lit(capture_pattern), 1
        ),
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``; null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(text != "", F.replace(text, F.lit('""'), F.lit('"')))
    if data_type.startswith("decimal"):
        # Normalize zeros first so the decimal cast does not expand exponents such as 1e-99999999.
        normalized = F.when(text.try_cast("double") == 0, "0").otherwise(text)
        return F.when(
            _matches_pattern(text, _NUMBER_PATTERN), normalized.try_cast(data_type)
        )
    pattern = {
        "date": _DATE_PATTERN,
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
    }[data_type]
    return F.when(_matches_pattern(text, pattern), text.try_cast(data_type))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")
