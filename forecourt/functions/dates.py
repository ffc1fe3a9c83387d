"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofyear,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    trunc,
    unix_seconds,
    when,
)

from forecourt.settings import TIME_ZONE


def _local_hours(instant: Column, zone: str) -> Column:
    return floor(unix_seconds(from_utc_timestamp(instant, zone)) / 3600)


def local_date(instant: Column, zone: str = TIME_ZONE) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return date_from_unix_date(floor(_local_hours(instant, zone) / 24))


def local_hour_stamp(instant: Column, zone: str = TIME_ZONE) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` in ``zone``."""
    hour = format_string("%02d", pmod(_local_hours(instant, zone), lit(24)))
    return concat(date_format(local_date(instant, zone), "yyyyMMdd"), hour)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def week_label(day: Column) -> Column:
    """Return the two-digit week number, in seven-day blocks from 1 January (not ISO weeks)."""
    return format_string("%02d", floor((dayofyear(day) - 1) / 7) + 1)


def extract_year(model_year: Column) -> Column:
    """Extract the year from ``model_year``; null unless it starts with four ASCII digits."""
    return when(
        model_year.rlike(r"\A[0-9]{4}"), model_year.substr(1, 4).try_cast("int")
    )


def age_in_months(model_year: Column, day: Column) -> Column:
    """Count calendar months from a ``YYYY-MM`` model year to ``day``; null for other formats."""
    is_valid = model_year.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z")
    year = model_year.substr(1, 4).try_cast("int")
    month = model_year.substr(6, 2).try_cast("int")
    return when(is_valid, (F.year(day) - year) * 12 + F.month(day) - month)
