"""Date and time functions for epoch milliseconds, all independent of the session time zone."""

import re
import zoneinfo

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

UTC = "UTC"
_FIXED_OFFSET_ZONE = re.compile(
    r"UTC|(UTC|GMT)?[+-]([0-9]|(0[0-9]|1[0-7])(:[0-5][0-9])?)"
)


def validate_time_zone(zone: str) -> str:
    """Return ``zone`` if it is a valid name (``Asia/Shanghai``) or offset (``UTC+08:00``), else raise ValueError."""
    if not isinstance(zone, str) or not (
        _FIXED_OFFSET_ZONE.fullmatch(zone) or zone in zoneinfo.available_timezones()
    ):
        raise ValueError(f"not the name or offset of a time zone: {zone!r}")
    return zone


def wall_clock_ms(t_ms: str, zone: str) -> str:
    """Return SQL converting an instant to local time. The result's UTC hour and date are the local hour and date."""
    return _convert_time_zone("from_utc_timestamp", t_ms, zone)


def instant_ms(local_ms: str, zone: str) -> str:
    """Return SQL converting local time to an instant. Ambiguous times resolve to the earlier instant."""
    return _convert_time_zone("to_utc_timestamp", local_ms, zone)


def _convert_time_zone(function: str, t_ms: str, zone: str) -> str:
    return (
        t_ms
        if zone == UTC
        else f"unix_millis({function}(timestamp_millis({t_ms}), '{validate_time_zone(zone)}'))"
    )


def floor_ms(t_ms: str, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_ms``."""
    return expr(f"({t_ms}) - pmod({t_ms}, {interval_ms})")


def utc_hour(t_ms: str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return expr(f"int(pmod({t_ms}, {DAY_MS}) DIV {HOUR_MS})")


def utc_date(t_ms: str) -> Column:
    """Return the UTC calendar date."""
    return expr(
        f"date_from_unix_date(int((({t_ms}) - pmod({t_ms}, {DAY_MS})) DIV {DAY_MS}))"
    )


def format_slash_date(date: Column) -> Column:
    """Format a date as ``yyyy/MM/dd``, as used in the result tables."""
    return translate(date.cast("string"), "-", "/")
