"""Scalar column helpers: keys, strict and lenient parsing, sentinels.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  Strict parsers return null instead of raising, because one bad value
must fail only its own file (the caller turns a non-null input that became null
into a failure reason), never the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Pitch coordinates are stored with six decimal places.
DECIMAL_POSITION = DecimalType(18, 6)

#: Sentinel the feeds use for an unknown modification time.
ZERO_TIMESTAMP = "0000-00-00T00:00:00"

#: Text shapes accepted as integers and decimals in numeric attributes.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_key(prefix: str, c) -> Column:
    """Source key with its entity letter in front (``t``, ``p`` or ``g``); null stays null."""
    return F.concat(F.lit(prefix), _col(c))


def strip_key_prefix(c) -> Column:
    """A source key without its first character."""
    c = _col(c)
    return F.substring(c, 2, 2147483647)


def is_integer_text(c) -> Column:
    """True when the text is a whole number that fits an int."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number."""
    c = _col(c)
    return c.rlike(DECIMAL_PATTERN) & c.try_cast(DECIMAL_POSITION).isNotNull()


def parse_int(c) -> Column:
    """Integer value of a whole-number text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(c) -> Column:
    """Decimal(18,6) value of a plain decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(DECIMAL_POSITION))


def _wall_clock(text: Column, middle: str, between: str) -> Column:
    """A date and time as written, read without any time zone."""
    exact = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){middle}([0-9]{{2}}){between}([0-9]{{2}}){between}([0-9]{{2}})$"
    return F.when(text.rlike(exact), F.regexp_replace(text, exact, "$1 $2:$3:$4").try_cast("timestamp_ntz"))


_DAY_MICROS = 86_400_000_000


def utc_date(instant) -> Column:
    """The UTC day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(_DAY_MICROS)).cast("int"))


def utc_wall_clock(instant) -> Column:
    """A timestamp as UTC wall-clock time, whatever the session's zone."""
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_instant(wall_clock) -> Column:
    """The timestamp at which UTC clocks show a wall-clock time, whatever the session's zone."""
    c = _col(wall_clock)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    micros = F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)
    return F.timestamp_micros(
        days * F.lit(_DAY_MICROS) + (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000) + micros.cast("long")
    )


def parse_iso_timestamp(c) -> Column:
    """Wall-clock value of ``yyyy-MM-ddTHH:mm:ss`` text, else null."""
    return _wall_clock(_col(c), "T", ":")


def parse_results_timestamp(c) -> Column:
    """Wall-clock value of the results feed's ``yyyy-MM-dd HH-mm-ss`` text, else null."""
    return _wall_clock(_col(c), " ", "-")


def parse_match_date(c) -> Column:
    """Wall-clock kick-off of ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return _wall_clock(_col(c), " ", ":")


def parse_date_lenient(c) -> Column:
    """Year-month-day with one- or two-digit month and day, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))


def null_sentinel(c, sentinel: str) -> Column:
    """Null in place of a sentinel text."""
    return F.nullif(_col(c), F.lit(sentinel))


def loan_flag(c) -> Column:
    """True only for a loan marker of 1; absent means false."""
    return F.coalesce(_col(c) == F.lit("1"), F.lit(False))
