"""The vehicle clock: converting the payload's TimeStamp text into a date-time.

Units send ``yyyy-MM-dd HH:mm:ss``; some send an ISO ``T`` separator or a fraction. A value is
stored only when it is exactly that shape (space or ``T``, optional fraction of one to six
digits) and names a real date and time. Anything else, a zone suffix such as ``Z`` included,
is stored as NULL rather than failing the write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a vehicle TimeStamp: date, space or T, time, optional 1-6 digit fraction.
VEHICLE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def vehicle_time(text: Column) -> Column:
    """TimeStamp text as TIMESTAMP_NTZ, or NULL when it does not convert."""
    return F.when(text.rlike(VEHICLE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ntz_as_utc(local: Column) -> Column:
    """A TIMESTAMP_NTZ read as a UTC wall clock, as a TIMESTAMP, whatever the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)
    return F.timestamp_micros(micros)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day (0-23) of a TIMESTAMP, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def vehicle_time_as_utc(text: Column) -> Column:
    """The vehicle clock read as UTC, as a TIMESTAMP (for windows and clock offsets)."""
    return ntz_as_utc(vehicle_time(text))
