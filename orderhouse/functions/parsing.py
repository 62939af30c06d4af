"""Parse raw strings into typed values. Unparseable input returns null instead of raising.

Spark's casts are too lenient for data-quality rules: they accept ``1d`` and ``NaN`` as numbers
and ``2024`` as a date. Each parser therefore validates the format before casting, checking the
most common format first. No parser depends on the session time zone or ANSI mode.

The expressions are deliberately short. Order classification runs five of them in one generated
method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace (the highest is U+3000) and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_EXPONENT = r"(?:[eE][+-]?\d++)?+"
_DECIMAL = rf"[+-]?+(?:\d++\.?+\d*+|\.\d++){_EXPONENT}"
_ZERO = rf"[+-]?+(?:0++\.?+0*+|\.0++){_EXPONENT}"
# Matches the first 19 significant digits of a number, the maximum for a bigint.
_BIGINT_DIGITS = r"\A[^1-9eE]*+(?:\d\.?+){19}"
_EXACT_TYPE = "decimal(38,19)"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_SECONDS_PER_DAY = 86_400

# Formats that a source may declare per row. Each pattern letter matches exactly one digit.
SUPPORTED_DATE_FORMATS = (
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "MM/dd/yyyy HH:mm:ss",
    "dd.MM.yyyy HH:mm:ss",
)
# Either patterns applied to all rows, or an array column of supported formats per row.
DateFormats = Sequence[str] | Column


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def currency_code(text: Column) -> Column:
    """Strip and uppercase a currency code, returning null if it is blank."""
    return F.when(_contains_only(text, "A-Z"), text).otherwise(
        empty_to_null(F.upper(strip(text)))
    )


def positive_number(text: Column) -> Column:
    """Parse a double if the entire string is a finite, positive decimal number."""
    numeric_text = F.when(_contains_only(text, r"\d."), text).when(
        _matches_pattern(text, _DECIMAL), strip(text)
    )
    positive_value = F.nullif(
        F.greatest(numeric_text.try_cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    return F.nullif(positive_value, F.lit(float("inf")))


def leading_number(text: Column) -> Column:
    """Parse the numeric prefix, defaulting to 0: ``12abc`` is 12 and ``$5`` is 0."""
    prefix = F.regexp_extract(text, rf"\A\s*+({_DECIMAL})", 1)
    return F.coalesce(empty_to_null(prefix).cast("double"), F.lit(0.0))


def exact_id(text: Column) -> Column:
    """Parse an integer value as a bigint: accepts ``007``, ``+7`` and ``7.0``, but not ``7.5``.

    Parses via decimal because doubles lose precision above 2^53. Values that the decimal cast
    would round are too long or too small to be ids, and are rejected beforehand.
    """
    decimal_value = strip(text).try_cast(_EXACT_TYPE)
    is_integer = (
        _matches_pattern(text, _DECIMAL)
        & ~text.rlike(rf"{_BIGINT_DIGITS}[0.]*+[1-9]")
        & F.abs(strip(text).try_cast("double")).between(1, 1e19)
        & (decimal_value % 1 == 0)
    )
    return (
        F.when(_is_short_integer(text), text.try_cast("bigint"))
        .when(is_integer, decimal_value.try_cast("bigint"))
        .when(_matches_pattern(text, _ZERO), 0)
    )


def truncated_id(text: Column) -> Column:
    """Parse a bigint, truncating any fractional part: ``7.5`` becomes 7."""
    # Zero the 20th significant digit so that trailing nines cannot round up to the next id.
    no_carry_text = F.regexp_replace(
        strip(text), rf"(?<head>{_BIGINT_DIGITS})\d", "${head}0"
    )
    return (
        F.when(_is_short_integer(text), text.try_cast("bigint"))
        .when(~_matches_pattern(text, _DECIMAL), None)
        .when(F.abs(strip(text).try_cast("double")) < 0.5, 0)
        .otherwise(no_carry_text.try_cast(_EXACT_TYPE).try_cast("bigint"))
    )


def instant(text: Column, formats: DateFormats = ()) -> Column:
    """Parse an ISO date with optional time and offset as a timestamp, defaulting to UTC.

    ``formats`` are fallback Spark datetime patterns without a time zone, such as ``dd/MM/yyyy``,
    tried in order on non-ISO input. If ``formats`` is a column, unsupported formats are ignored.
    """
    iso_suffix = (
        F.when(_matches_pattern(text, _DATE), "T00:00:00Z")
        .when(_matches_pattern(text, _DATE + _TIME), "Z")
        .when(_matches_pattern(text, _DATE + _TIME + _ZONE), "")
    )
    is_complete = text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z")
    iso = F.when(is_complete, text).otherwise(F.concat(strip(text), iso_suffix))
    if isinstance(formats, Column):
        return F.coalesce(
            iso.try_cast("timestamp_ltz"), _parse_with_formats(text, formats)
        )
    utc_text = F.concat(strip(text), F.lit(" Z"))
    fallbacks = (
        F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in formats
    )
    return F.coalesce(iso.try_cast("timestamp_ltz"), *fallbacks)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def instant_day(text: Column, formats: DateFormats = ()) -> Column:
    """Return the UTC date of ``instant``. ISO input with no offset skips time zone conversion."""
    is_utc = text.rlike(rf"\A{_DATE}(?:{_TIME}Z?+)?+\z")
    return F.when(is_utc, text.try_cast("date")).otherwise(
        utc_day(instant(text, formats))
    )


def _parse_with_formats(text: Column, formats: Column) -> Column:
    def to_iso(date_format: Column) -> Column:
        return F.coalesce(
            *(
                F.when(date_format == fmt, _to_iso_format(text, fmt))
                for fmt in SUPPORTED_DATE_FORMATS
            )
        )

    timestamps = F.transform(F.transform(formats, to_iso), lambda iso: instant(iso))
    return F.get(F.array_compact(timestamps), 0)


def _to_iso_format(text: Column, pattern: str) -> Column:
    """Rewrite strings that fully match ``pattern`` in ISO format, leaving others unchanged."""
    fields_regex = re.sub(
        r"(\w)\1+", lambda m: rf"(?<{m[0]}>\d{{{len(m[0])}}})", re.escape(pattern)
    )
    replacement = "${yyyy}-${MM}-${dd}T" + (
        "${HH}:${mm}:${ss}Z" if "HH" in pattern else "00:00:00Z"
    )
    return F.regexp_replace(
        text, rf"\A{_PADDING}{fields_regex}{_PADDING}\z", replacement
    )


def _is_short_integer(text: Column) -> Column:
    return (F.octet_length(text) <= 18) & _contains_only(text, r"\d")


def _contains_only(text: Column, char_class: str) -> Column:
    """Check that the string is non-empty and contains only characters in ``char_class``.

    Searching for a disallowed character takes half the time of a full regex match.
    """
    return (text != "") & ~text.rlike(f"[^{char_class}]")


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check that the entire string matches ``pattern``, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")
