"""PII formats and the logic to match, validate, encode and render each one.

A format encodes a valid value as a mixed-radix number such that every number with those radices
decodes to a valid value. Check digits are excluded from the encoding and recomputed on rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    31: "MT",
}
# English month names.
_MONTH_NAMES_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"


class PiiFormat:
    """Base class for PII matching ``pattern``. Formats of the same ``kind`` share pseudonyms."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def digits(self, value: Column) -> Column:
        raise NotImplementedError

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    def render(self, value: Column, digits: Column) -> Column:
        """Render ``digits`` as a string with the same formatting as ``value``."""
        raise NotImplementedError


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _drop_first(values: Column, n_skipped: int) -> Column:
    return F.slice(values, n_skipped + 1, F.size(values))


def _replace_matches(
    value: Column, replacements: Column, pattern: str = r"\d"
) -> Column:
    parts = F.split(value, pattern), replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(*parts, lambda prefix, char: F.concat_ws("", prefix, char)), ""
    )


class Email(PiiFormat):
    """Email address. Preserves character classes (upper, lower, digit) and the top-level domain."""

    kind = "email"
    pattern = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    _HIDDEN = r"[A-Za-z0-9](?=.*\.)"

    def _each(self, value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(self._HIDDEN), 0)

    def _origin(self, character: Column) -> Column:
        return F.ascii(
            F.when(character >= "a", "a").when(character >= "A", "A").otherwise("0")
        )

    def digits(self, value: Column) -> Column:
        return F.transform(self._each(value), lambda c: F.ascii(c) - self._origin(c))

    def radices(self, value: Column) -> Column:
        return F.transform(
            self._each(value), lambda c: F.when(c >= "A", 26).otherwise(10)
        )

    def render(self, value: Column, digits: Column) -> Column:
        characters = F.zip_with(
            self._each(value), digits, lambda c, d: F.char(self._origin(c) + d)
        )
        return _replace_matches(value, characters, self._HIDDEN)


class PaymentCard(PiiFormat):
    """Card number that passes the Luhn check. Preserves the first digit (the card network)."""

    kind = "card"
    pattern = r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"

    def _completed(self, value: Column, digits: Column) -> Column:
        payload = F.array_prepend(digits, _extract_numbers(value)[0])
        weighted = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        return F.array_append(payload, F.pmod(-total, F.lit(10)))

    def is_valid(self, value: Column) -> Column:
        return self._completed(value, self.digits(value)) == _extract_numbers(value)

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<!^)\d(?!$)")

    def render(self, value: Column, digits: Column) -> Column:
        return _replace_matches(value, self._completed(value, digits))


class BankAccount(PiiFormat):
    """IBAN with a valid length for its country and a valid mod-97 checksum. Preserves letters."""

    kind = "iban"
    _BY_COUNTRY = "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    pattern = rf"(?=[A-Z][A-Z]\d)(?:{_BY_COUNTRY})"

    def is_valid(self, value: Column) -> Column:
        return self.render(value, self.digits(value)) == value

    def digits(self, value: Column) -> Column:
        return _drop_first(_extract_numbers(value), 2)

    def render(self, value: Column, digits: Column) -> Column:
        with_zero_checksum = _replace_matches(value, F.concat(F.lit([0, 0]), digits))
        rotated = F.regexp_replace(with_zero_checksum, "^(.{4})(.*)", "$2$1")
        characters = F.regexp_extract_all(rotated, F.lit(r"\w"), 0)
        numbers = F.transform(characters, lambda c: F.conv(c, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        check_digits = _extract_numbers(F.format_string("%02d", 98 - remainder))
        return _replace_matches(value, F.concat(check_digits, digits))


class SocialSecurityNumber(PiiFormat):
    """US SSN with area 001 to 899 (except 666), group 01 to 99 and serial 0001 to 9999."""

    kind = "ssn"
    pattern = r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"

    def digits(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def render(self, value: Column, digits: Column) -> Column:
        area, group, serial = (digits[i] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class NorthAmericanPhone(PiiFormat):
    """Ten-digit phone number whose area code and exchange start with 2 to 9, unless prefixed by +1.

    If a number violates the leading-digit rule (e.g. because of a typo), so does its pseudonym.
    """

    kind = "phone"
    pattern = (
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    )

    def _national(self, value: Column) -> Column:
        return F.slice(_extract_numbers(value), -10, 10)

    def _lowest(self, value: Column) -> Column:
        return F.transform(
            self.radices(value), lambda radix: F.when(radix == 8, 2).otherwise(0)
        )

    def digits(self, value: Column) -> Column:
        return F.zip_with(
            self._national(value), self._lowest(value), lambda d, offset: d - offset
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            self._national(value),
            lambda digit, i: F.when(~i.isin(0, 3), 10).when(digit >= 2, 8).otherwise(2),
        )

    def render(self, value: Column, digits: Column) -> Column:
        country_code = _extract_numbers(value, r"(?<=^|^\+)1")
        national_digits = F.zip_with(
            digits, self._lowest(value), lambda d, offset: d + offset
        )
        return _replace_matches(value, F.concat(country_code, national_digits))


class InternationalPhone(PiiFormat):
    """Phone number with "+" and 8 to 15 digits. Preserves the first three to keep the country code."""

    kind = "phone"
    pattern = r"\+[2-9](?:[ .-]?\d){7,14}"

    def digits(self, value: Column) -> Column:
        return _drop_first(_extract_numbers(value), 3)

    def render(self, value: Column, digits: Column) -> Column:
        return _replace_matches(
            value, F.concat(F.slice(_extract_numbers(value), 1, 3), digits)
        )


class IpAddress(PiiFormat):
    """IPv4 address that is not part of a longer dotted number."""

    kind = "ip"
    _OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value, r"\d+")

    def radices(self, value: Column) -> Column:
        return F.lit([256] * 4)

    def render(self, value: Column, digits: Column) -> Column:
        return F.array_join(digits.cast("array<string>"), ".")


@dataclass(frozen=True)
class Date(PiiFormat):
    """Valid date from 1800 to 2199, a range of one Gregorian cycle (189 x 773 days).

    ``iso_order`` is a regex replacement that reorders the three matched numbers to year, month, day.
    """

    pattern: str
    layout: str
    iso_order: str
    kind = "date"
    _FIRST_DAY = "1800-01-01"
    _RADICES = (189, 773)

    def _day(self, value: Column) -> Column:
        return F.regexp_replace(
            value, r"(\d+)\D+(\d+)\D+(\d+)", self.iso_order
        ).try_cast("date")

    def _number(self, date: Column) -> Column:
        return F.datediff(date, F.lit(self._FIRST_DAY))

    def _numbered_day(self, ordinal: Column) -> Column:
        return F.date_add(F.lit(self._FIRST_DAY), ordinal)

    def is_valid(self, value: Column) -> Column:
        return F.year(self._day(value)).between(1800, 2199)

    def digits(self, value: Column) -> Column:
        ordinal = self._number(self._day(value))
        return F.array(
            F.floor(ordinal / self._RADICES[1]).cast("int"), ordinal % self._RADICES[1]
        )

    def radices(self, value: Column) -> Column:
        return F.lit(list(self._RADICES))

    def render(self, value: Column, digits: Column) -> Column:
        date = self._numbered_day(digits[0] * self._RADICES[1] + digits[1])
        return F.date_format(date, self.layout)


class WrittenDate(Date):
    """Date with a spelled-out month. A leading zero in the day is not preserved."""

    def _day(self, value: Column) -> Column:
        month_name = F.regexp_extract(value, _MONTH_NAMES_PATTERN, 0)
        month = F.array_position(F.lit(_MONTH_NAMES_PATTERN.split("|")), month_name)
        return super()._day(F.replace(value, month_name, month.cast("string")))


class UnambiguousDate(Date):
    """Date whose day is above 12 and cannot be mistaken for a month (9 x 9833 dates per cycle).

    The pseudonym also has a day above 12, so it differs from the same date's in other formats.
    """

    _RADICES = (9, 9833)
    _DAYS_PER_MONTH = 9 * 9833 / 4800

    def _number(self, date: Column) -> Column:
        month_ordinal = 12 * (F.year(date) - 1800) + F.month(date)
        return super()._number(date) - 12 * month_ordinal

    def _numbered_day(self, ordinal: Column) -> Column:
        def matches_ordinal(date: Column) -> Column:
            return (F.day(date) > 12) & (self._number(date) == ordinal)

        # The mean month length estimates the month ordinal to within one.
        min_month = F.floor(ordinal / self._DAYS_PER_MONTH).cast("int")
        to_date = super()._numbered_day
        candidates = F.transform(
            F.sequence(min_month, min_month + 2), lambda n: to_date(ordinal + 12 * n)
        )
        return F.filter(candidates, matches_ordinal)[0]


PII_FORMATS = (
    Email(),
    BankAccount(),
    PaymentCard(),
    SocialSecurityNumber(),
    NorthAmericanPhone(),
    InternationalPhone(),
    IpAddress(),
    Date(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd", "$1-$2-$3"),
    Date(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy", "$3-$2-$1"),
    Date(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy", "$3-$1-$2"),
    Date(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd", "$1-$2-$3"),
    UnambiguousDate(r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", "dd/MM/yyyy", "$3-$2-$1"),
    WrittenDate(
        rf"\d\d? (?:{_MONTH_NAMES_PATTERN}) \d{{4}}", "d MMMM yyyy", "$3-$2-$1"
    ),
    WrittenDate(
        rf"(?=[A-Z])(?:{_MONTH_NAMES_PATTERN}) \d\d?, \d{{4}}",
        "MMMM d, yyyy",
        "$3-$1-$2",
    ),
)
