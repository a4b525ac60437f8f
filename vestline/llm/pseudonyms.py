"""Format-preserving pseudonymisation of PII.

Each validated value is mapped by a keyed permutation within its format. The mapping is therefore
one-to-one and consistent across documents, with no lookup table or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.feistel import permute
from vestline.llm.frames import bind_once, pack_columns, make_struct, unpack_columns
from vestline.llm.personal_formats import PII_FORMATS, PiiFormat

# Cheap prefilter: every PII format contains one of these characters, while most prose does not.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymise PII in ``text`` and count the replacements in ``n_pseudonyms`` and ``n_<kind>``.

    Matches that fail their format's validation are left unchanged. ``inverse`` restores the
    originals, except for the leading zero in a date such as "05 May 1990". The key must therefore
    be kept secret, along with this job's query plans and event logs.

    Rows are processed independently, so null or duplicate ids have no effect. Null text stays null
    with zero counts. Other columns are preserved unless they share a name with an output column.
    """
    if not key:
        raise ValueError("the key must not be empty")
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    pattern = F.lit(
        rf"(?<![A-Za-z0-9])(?:{alternatives})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
    )
    matches = F.regexp_extract_all(docs["text"], pattern, 0)
    replacements = F.transform(
        matches, lambda value: _build_pseudonym(value, formats, key, inverse)
    )
    packed_df = pack_columns(
        docs, found=F.when(docs["text"].rlike(_PII_PREFILTER_PATTERN), replacements)
    )

    text = F.col("row.text")
    pseudonyms = F.col("found")
    parts = F.zip_with(
        F.split(text, pattern), pseudonyms["value"], lambda a, b: F.concat_ws("", a, b)
    )
    kinds = list(dict.fromkeys(fmt.kind for fmt in formats))

    def count_pseudonyms(*selected_kinds: str) -> Column:
        matching = F.filter(pseudonyms["kind"], lambda kind: kind.isin(*selected_kinds))
        return F.zeroifnull(F.array_size(matching)).cast("long")

    return unpack_columns(
        packed_df,
        text=F.when(F.size(pseudonyms) > 0, F.array_join(parts, "")).otherwise(text),
        n_pseudonyms=count_pseudonyms(*kinds),
        **{f"n_{kind}": count_pseudonyms(kind) for kind in kinds},
    )


def _build_pseudonym(
    value: Column, formats: Sequence[PiiFormat], key: bytes, inverse: bool
) -> Column:
    def try_encode(format_index: int, fmt: PiiFormat) -> Column:
        encoded = make_struct(
            format=F.lit(format_index),
            kind=F.lit(fmt.kind),
            digits=fmt.digits(value),
            radices=fmt.radices(value),
        )
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), encoded)
        )

    def build_replacement(encoded: Column) -> Column:
        def render(digits: Column) -> Column:
            branches = (
                F.when(encoded["format"] == format_index, fmt.render(value, digits))
                for format_index, fmt in enumerate(formats)
            )
            return F.coalesce(*branches, value)

        digits = permute(
            encoded["digits"], encoded["radices"], encoded["kind"], key, inverse
        )
        return make_struct(kind=encoded["kind"], value=bind_once(digits, render))

    return bind_once(
        F.coalesce(*(try_encode(*entry) for entry in enumerate(formats))),
        build_replacement,
    )
