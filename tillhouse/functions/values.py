"""Column functions for parsing raw strings into typed values.

Parsers return null for invalid input. No function raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?+\d++"

_CANONICAL_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_DIGITS = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?"
_UTC_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)?"
_ISO_DATE = rf"{_YEAR}-\d{{1,2}}-\d{{1,2}}"

# Maps each additional timestamp pattern to a replacement that yields ISO format with no offset.
_TIMESTAMP_FORMATS = {
    rf"({_ISO_DATE}{_TIME_OF_DAY}){_UTC_OFFSET}": "$1",
    rf"(\d{{1,2}})/(\d{{1,2}})/({_YEAR})(?:({_TIME_OF_DAY}){_UTC_OFFSET})?": "$3-$1-$2$4",
    rf"({_YEAR})(\d\d)(\d\d)": "$1-$2-$3",
    rf"({_YEAR})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d){_UTC_OFFSET}": "$1-$2-$3 $4:$5:$6",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``$12.30``, ``-$5`` or ``1e3``, rounding half away from zero.

    Dollar signs and surrounding whitespace are stripped. Returns null for thousands separators,
    other currencies and magnitudes above 9999999999.99.
    """
    cleaned = F.btrim(F.replace(text, F.lit("$")), F.lit(" \t\r\n"))
    # The decimal cast is exact but cannot handle extreme exponents, so range-check as a double.
    magnitude = F.abs(cleaned.try_cast("double"))
    scientific = F.when(magnitude < 0.001, "0").when(magnitude < 1e11, cleaned)
    plain = F.when(matches(cleaned, _NUMBER), cleaned)
    return plain.when(matches(cleaned, _NUMBER + _EXPONENT), scientific).try_cast(
        AMOUNT_TYPE
    )


def normalize_uuid(text: Column) -> Column:
    """Normalize a UUID to the lowercase, hyphenated 8-4-4-4-12 format.

    Accepts either case, one pair of braces, and a hyphen after any group of four digits.
    """
    digits = F.lower(F.translate(text, "{}-", ""))
    formatted = F.regexp_replace(
        digits, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    is_uuid = matches(text, rf"{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}}")
    return F.when(matches(text, _CANONICAL_UUID), text).when(is_uuid, formatted)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO, month-first or compact timestamp string as ``timestamp_ntz``.

    Any UTC offset is dropped rather than applied, because sales are dated in the till's local time.
    """
    trimmed = F.trim(text)
    iso = F.when(matches(trimmed, f"{_ISO_DATE}(?:{_TIME_OF_DAY})?"), trimmed)
    for pattern, replacement in _TIMESTAMP_FORMATS.items():
        iso = iso.when(
            matches(trimmed, pattern), F.regexp_replace(trimmed, pattern, replacement)
        )
    return iso.try_cast("timestamp_ntz")


def is_within_length(text: Column, max_length: int) -> Column:
    """Check whether text is null or at most ``max_length`` characters, ignoring trailing spaces."""
    return text.isNull() | (F.length(F.rtrim(text)) <= max_length)


def trim_to_length(text: Column, max_length: int) -> Column:
    """Trim excess trailing spaces from text that passes `is_within_length`; null if empty."""
    return F.when(text != "", F.substring(text, 1, max_length))


def is_missing(text: Column) -> Column:
    """Check whether a raw field is null or empty."""
    return text.isNull() | (text == "")
