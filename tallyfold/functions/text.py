"""Strict parsers for string columns. Malformed input returns null instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, split_part, translate, trim, when

# Anchor with \z because $ would also match before a trailing newline.
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_STRICT_DURATION_PATTERN = rf"\A{_NUMBER_PATTERN}:{_NUMBER_PATTERN}\z"
_LENIENT_DURATION_PATTERN = rf"\A{_NUMBER_PATTERN}(?::(?:{_NUMBER_PATTERN})?)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,38}\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?\z"


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def has_token(text: Column, token: str) -> Column:
    """Check whether `token` is a case-sensitive substring of `text`. Null text returns false."""
    return coalesce(text.contains(token), lit(False))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, following the rules for hostname comparison."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, so skip it in the common case of no uppercase letters.
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def clock_minutes(text: Column) -> Column:
    """Parse 'M:S' as M + S/60 minutes, and 'M' or 'M:' as M, ignoring surrounding spaces."""
    trimmed = trim(text)
    minutes = split_part(trimmed, lit(":"), lit(1))
    seconds = split_part(trimmed, lit(":"), lit(2))
    fraction = when(seconds != "", seconds.try_cast("double") / 60).otherwise(0.0)
    return when(
        trimmed.rlike(_LENIENT_DURATION_PATTERN), minutes.try_cast("double") + fraction
    )


def clock_form(text: Column) -> Column:
    """Classify a `clock_minutes` input as missing, clock, minutes_only or malformed."""
    trimmed = trim(text)
    return (
        when(is_blank(text), "missing")
        .when(trimmed.rlike(_STRICT_DURATION_PATTERN), "clock")
        .when(trimmed.rlike(_LENIENT_DURATION_PATTERN), "minutes_only")
        .otherwise("malformed")
    )


def whole_number(text: Column) -> Column:
    """Parse an optional minus sign and up to 38 ASCII digits as an exact decimal(38,0).

    A plain cast would round fractions and accept exponents, causing distinct IDs to collide.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("decimal(38,0)"))


def iso_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD', optionally with ' ' or 'T' and 'HH:MM:SS[.ffffff]', as timestamp_ntz.

    A plain cast would also silently coerce year-month values and values with a time zone suffix.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))
