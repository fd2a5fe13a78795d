"""Parse GPS reports into pings, from the archive's string columns or from JSON lines.

A ping consists of ``monitor_id``, ``lon``, ``lat`` and ``t_ms``. If any of these is missing or invalid,
the report gets a rejection ``reason`` instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopwise.functions.evaluation import computed_once
from stopwise.functions.grid import is_on_grid
from stopwise.functions.parsing import (
    parse_decimal,
    parse_json_object,
    parse_report_time_ms,
)
from stopwise.functions.times import UTC
from stopwise.sources.schemas import GPS_RECORDS, JSON_MEMBERS

PING_COLUMNS = ["monitor_id", "lon", "lat", "t_ms"]
PING_ORDER = ["t_ms", "lon", "lat"]

_REPORT_FIELDS = ("monitor_id", "lon", "lat", "send_date")
_JSON_MEMBER_BY_COLUMN = dict(zip(GPS_RECORDS.columns, JSON_MEMBERS, strict=True))
_REJECT_REASON_SQL = """CASE
    WHEN monitor_id IS NULL OR monitor_id = '' THEN 'no_monitor'
    WHEN lon IS NULL OR lat IS NULL THEN 'bad_position'
    WHEN t_ms IS NULL THEN 'bad_time' END"""


def decode_records(
    records: DataFrame, keep_columns: Sequence[str] = (), time_zone: str = UTC
) -> DataFrame:
    """Parse records and return ``keep_columns``, the ping columns and ``reason``, which is null for a valid report."""
    parsed = computed_once(
        records,
        lon=parse_decimal("lon"),
        lat=parse_decimal("lat"),
        t_ms=parse_report_time_ms("send_date", time_zone),
    )
    return parsed.selectExpr(
        *keep_columns, *PING_COLUMNS, f"{_REJECT_REASON_SQL} AS reason"
    )


def with_json_members(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``body`` as JSON, adding an ``is_object`` flag and the given archive columns as strings."""
    report = parse_json_object(
        "body", [_JSON_MEMBER_BY_COLUMN[column] for column in columns]
    )
    return computed_once(lines, report=report).selectExpr(
        *lines.columns,
        "report IS NOT NULL AS is_object",
        *(f"report.{_JSON_MEMBER_BY_COLUMN[column]} AS {column}" for column in columns),
    )


def decode_lines(lines: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Parse each ``body`` as a single JSON object, adding the ping columns and ``reason``."""
    return decode_records(
        with_json_members(lines, _REPORT_FIELDS),
        [*lines.columns, "is_object"],
        time_zone,
    ).selectExpr(
        *lines.columns, *PING_COLUMNS, "IF(is_object, reason, 'bad_json') AS reason"
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded reports that passed validation."""
    return decoded.where("reason IS NULL").drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded reports that failed validation, with their rejection reason."""
    return decoded.where("reason IS NOT NULL").drop(*PING_COLUMNS)


def clean_pings(
    records: DataFrame, keep_columns: Sequence[str] = (), time_zone: str = UTC
) -> DataFrame:
    """Return ``keep_columns`` and the ping columns for each valid record, without deduplicating."""
    return filter_accepted(decode_records(records, keep_columns, time_zone))


def filter_on_grid(pings: DataFrame) -> DataFrame:
    """Return the pings within the bounds of the map grid."""
    return pings.where(is_on_grid("lon", "lat"))


def speed_reports(records: DataFrame, min_kmh: float, max_kmh: float) -> DataFrame:
    """Return on-grid pings with a reported speed (``kmh``) in the given range, dropping duplicate records."""
    in_range = computed_once(records, kmh=parse_decimal("speed")).where(
        col("kmh").between(min_kmh, max_kmh)
    )
    return filter_on_grid(clean_pings(in_range, ["record_id", "kmh"])).distinct()


def stationary_pings(records: DataFrame) -> DataFrame:
    """Return on-grid pings with a reported speed of zero."""
    return speed_reports(records, 0, 0)
