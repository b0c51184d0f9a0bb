"""Strict parsers for the feed's string fields. Malformed values become null instead of raising an error.

Spark's casts are too lenient (tabs, partial dates, time zones), so each parser validates the
format first. None of them depends on the session time zone or ANSI mode.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, trim, upper, when

from claimloom.schemas import MONEY

_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DIGITS_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"^ *[+-]?{_DIGITS_PATTERN} *\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"^ *[+-]?{_DIGITS_PATTERN}[eE][+-]?0*\d{{1,4}} *\z"
_SCIENTIFIC_ZERO_PATTERN = rf"^ *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_DIGITS_PATTERN}[eE]-0*+\d{{5,}}) *\z"


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def parse_date(text: Column) -> Column:
    """Parse a date from exactly eight digits in ``yyyyMMdd`` format."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_stamp(text: Column) -> Column:
    """Parse a string in strict ``yyyy-MM-ddTHH:mm:ss`` format as ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Convert a whole-second ``timestamp_ntz`` to the string format that ``parse_stamp`` accepts."""
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def validate_timestamp(text: str) -> str:
    """Return a timestamp parameter unchanged, or raise ``ValueError`` if it is malformed."""
    if datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").isoformat() != text:
        raise ValueError(f"{text!r} is not written yyyy-MM-ddTHH:mm:ss")
    return text


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces. Decimals such as ``12.0`` are invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a decimal amount, rounding half away from zero to the cent. Commas and currency symbols are invalid.

    Exponents of five or more digits are resolved by their sign alone, because expanding them would stall a task.
    """
    amount = text.try_cast(MONEY)
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), amount)
        .when(text.rlike(_SCIENTIFIC_ZERO_PATTERN), lit(0).cast(MONEY))
        .when(text.rlike(_SCIENTIFIC_NUMBER_PATTERN), amount)
    )


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase a diagnosis or procedure code to match the crosswalk."""
    return upper(trim(text))
