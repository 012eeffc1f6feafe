"""Strict parsers for string columns. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_SCIENTIFIC_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Excel serial dates count days from this epoch; the accepted range covers years 1 to 9999.
_SERIAL_ORIGIN = "1899-12-30 00:00:00"
_SERIAL_RANGE = (-693593, 2958465.99999)
_SECONDS_PER_DAY = 86400


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def plain_integer(text: Column) -> Column:
    """Parse an integer with an optional minus sign and optional all-zero fraction, such as ``17850.0``."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast("long")


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fraction as a double."""
    return _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a finite number in plain or scientific notation."""
    number = _null_unless_matches(text, _SCIENTIFIC_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse an integer in plain or scientific notation without floating-point precision loss."""
    decimal = _null_unless_matches(text, _SCIENTIFIC_PATTERN).try_cast("decimal(38,19)")
    return F.coalesce(
        plain_integer(text),
        F.when(decimal == F.floor(decimal), decimal.try_cast("long")),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return _null_unless_matches(
        text, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
    ).try_cast("timestamp_ntz")


def short_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp that may omit the seconds or the entire time part."""
    return _null_unless_matches(
        text, _DATE_PATTERN + "(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
    ).try_cast("timestamp_ntz")


def serial_to_timestamp(serial: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest second."""
    seconds = F.floor(
        F.when(serial.between(*_SERIAL_RANGE), serial) * _SECONDS_PER_DAY + 0.5
    )
    return F.lit(_SERIAL_ORIGIN).cast("timestamp_ntz") + seconds.cast("interval second")
