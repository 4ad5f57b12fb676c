"""Column expressions for the ledger's ``yyyymmdd`` numeric dates and ``timestamp_ntz`` values."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_format,
    date_sub,
    expr,
    lit,
    substring,
    timestamp_seconds,
    unix_micros,
    when,
)

from ledgerwright.functions.text import ColumnOrName, as_column

UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1)


def ymd_to_date(ymd: ColumnOrName) -> Column:
    """Convert an eight-digit ``yyyymmdd`` number to a date, returning null for 0, null and invalid dates.

    Uses date arithmetic, which never raises and avoids string parsing. An invalid month or day is detected
    because it rolls over into a different month.
    """
    number = as_column(ymd)
    year = (number / 10000).cast("int")
    month = (number / 100).cast("int") % 100
    day = (number % 100).cast("int")
    decoded = date_add(
        add_months(expr("DATE '0001-01-01'"), year * 12 + month - 13), day - 1
    )
    return when(
        number.between(10000101, 99991231), when(F.month(decoded) == month, decoded)
    )


def lookback_cutoff(day: ColumnOrName, days: ColumnOrName | int) -> Column:
    """Return ``day`` minus ``days`` calendar days as ``yyyymmdd``, so stored dates can be compared without decoding."""
    return date_format(date_sub(day, days), "yyyyMMdd").cast("int")


def accounting_period(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, or return ``undated`` if it is null."""
    return coalesce(substring(as_column(day).cast("string"), 1, 7), lit(UNDATED))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def ntz_to_utc(timestamp: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` value as UTC. Watermarks require an instant, and UTC has no DST transitions."""
    return timestamp_seconds(
        (as_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18, 6)")
    )


def utc_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC ``timestamp_ntz`` value. Inverse of :func:`ntz_to_utc`."""
    return timestamp_ntz_literal(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )
