"""Log times: the written request time, its instant, UTC day, week and hour.

Calendar fields are derived from the instant with integer arithmetic on epoch
microseconds, so they are UTC whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern of the bracketed time, e.g. 06/Jan/2024:23:30:00 -0800.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# The exact shape a valid time must have: two-digit day, English month
# abbreviation with its case, four-digit year, two-digit clock fields, one space,
# a sign and four offset digits. Spark's parser alone would also accept a
# lower-case month.
LOG_TIME_SHAPE = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_log_time(datetime_text: Column) -> Column:
    """The instant a written log time names, in whole seconds; NULL when invalid.

    Invalid covers any other shape, a missing offset, a one-digit day and
    impossible dates such as 31 Feb. Never raises.
    """
    return F.when(
        datetime_text.rlike(LOG_TIME_SHAPE),
        F.try_to_timestamp(datetime_text, F.lit(LOG_TIME_FORMAT)),
    )


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    days = (_floor_micros(ts, _MICROS_PER_DAY) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_key(ts: Column) -> Column:
    """The yyyyMMdd text of the UTC day of an instant: the log table's partition key."""
    return F.date_format(utc_day(ts), "yyyyMMdd")


def week_start(ts: Column) -> Column:
    """The Sunday on or before the UTC day of an instant, as a DATE.

    Day 0 of the epoch, 1970-01-01, was a Thursday, so (days + 4) mod 7 counts
    the days since the last Sunday.
    """
    day = utc_day(ts)
    return F.date_sub(day, F.pmod(F.unix_date(day) + F.lit(4), F.lit(7)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, _MICROS_PER_HOUR))


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


# DuckDB SQL fragments for the same derivations, used by SQL that states
# expected results. `expr` is a SQL expression.
LOG_TIME_SHAPE_RE2 = (
    r"[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)


def log_time_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{LOG_TIME_SHAPE_RE2}') "
            f"THEN try_strptime({expr}, '%d/%b/%Y:%H:%M:%S %z') END")


def utc_day_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def day_key_sql(expr: str) -> str:
    return f"strftime(timezone('UTC', {expr}), '%Y%m%d')"


def week_start_sql(expr: str) -> str:
    day = utc_day_sql(expr)
    return f"({day} - CAST(dayofweek({day}) AS INTEGER))"


def utc_hour_sql(expr: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {expr})))"
