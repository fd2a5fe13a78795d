"""Append day folders to the GPS archive, preserving every field as the tracker sent it.

Only records with new IDs are appended, and existing records are never overwritten. Loading a folder is therefore
idempotent, and an interrupted run can be completed by rerunning it.

Records are many times larger in a shuffle than in Parquet, so only IDs are shuffled to find the few that are
duplicated or already archived. The remaining records are written directly to their date partition.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from stopwise.functions.parsing import parse_report_time_ms
from stopwise.functions.times import DAY_MS, floor_ms, utc_date
from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.lineage import materialize_with_metrics
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.folders import file_day, read_day
from stopwise.sources.gps import with_json_members
from stopwise.sources.schemas import GPS_RECORDS, Table

# This table name allows the store's folder to be read as an archive.
RECORDS = Table(
    f"{GPS_RECORDS.name}.parquet", f"{GPS_RECORDS.schema}, received_date date"
)
UNARCHIVED_LINES = Table(
    "unarchived_lines", "file_day string, body string, reason string"
)

_ID_BYTES = 16
# A date with at least this share of the records justifies an extra scan to write its partition directly.
_MAIN_DATE_SHARE = 1 / 8

_REJECT_REASON_EXPR = """CASE
    WHEN NOT is_object THEN 'bad_json'
    WHEN record_id IS NULL THEN 'bad_id'
    WHEN received_at IS NULL THEN 'bad_receipt_time' END"""


def add_records(records: DataFrame, store: ParquetStore) -> None:
    """Append new records from a table, such as an earlier archive. Rows sharing a ``record_id`` must be identical."""
    _append_new_records(
        records, lambda df: df.dropDuplicates(["record_id"]), store.read(RECORDS), store
    )


def add_day(folder: str, store: ParquetStore) -> None:
    """Append a day folder's new records and overwrite that day's rejected lines (no valid ID or receipt time).

    Tracker payloads are not validated here. For duplicate IDs, the lexicographically smallest line is kept.
    """
    lines = with_json_members(
        read_day(store.spark, folder), GPS_RECORDS.columns
    ).withColumns(
        {
            "record_id": when(
                col("record_id").rlike(r"^[0-9]{1,18}\z"),
                col("record_id").try_cast("bigint"),
            ),
            "received_at": timestamp_millis(parse_report_time_ms("received_at")),
        }
    )
    lines, min_id, max_id = materialize_with_metrics(
        lines.withColumn("reason", expr(_REJECT_REASON_EXPR)),
        "min(record_id)",
        "max(record_id)",
    )
    store.store_day(
        UNARCHIVED_LINES, file_day(folder), lines.where("reason IS NOT NULL")
    )
    # Gateway IDs increase monotonically, so Parquet min/max statistics let this filter skip most of a large archive.
    archived = store.read(RECORDS).where(col("record_id").between(min_id, max_id))
    _append_new_records(
        lines.where("reason IS NULL"), _deduplicate_lines, archived, store
    )


def read_archived_records(store: ParquetStore) -> DataFrame:
    """Read the archived records, one row per ``record_id``."""
    return store.read(RECORDS).select(*GPS_RECORDS.columns)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    record = min_by(struct(*GPS_RECORDS.without("record_id").columns), "body")
    return (
        lines.groupBy("record_id")
        .agg(record.alias("record"))
        .select("record_id", "record.*")
    )


def _append_new_records(
    incoming: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    archived: DataFrame,
    store: ParquetStore,
) -> None:
    """Append one record per ID that is not yet archived. ``deduplicate`` selects among rows that share an ID."""
    daily_counts = incoming.groupBy(
        floor_ms("unix_millis(received_at)", DAY_MS).alias("day_ms")
    ).count()
    daily_counts = daily_counts.select(
        "day_ms", utc_date("day_ms").cast("string"), "count"
    ).collect()
    total_count = sum(count for _, _, count in daily_counts)
    conflicting_ids, conflict_count, already_archived_count = materialize_with_metrics(
        union(
            incoming.selectExpr("record_id", "true AS offered"),
            archived.selectExpr("record_id", "false AS offered"),
        )
        .groupBy("record_id")
        .agg(
            count_if("offered").alias("offers"),
            expr("bool_or(NOT offered) AS is_archived"),
        )
        .where("offers > IF(is_archived, 0, 1)"),
        "count(*)",
        "coalesce(sum(IF(is_archived, offers, 0)), 0)",
    )
    if already_archived_count == total_count:
        return
    conflicting_ids = LookupTable(conflicting_ids, conflict_count * _ID_BYTES)
    if conflicting_ids.is_small:
        duplicate_ids = conflicting_ids.reshaped(
            lambda ids: ids.where("NOT is_archived")
        )
        unique_records = lookup_join(
            incoming, conflicting_ids, ["record_id"], "left_anti"
        ).select(*GPS_RECORDS.columns)
        on_main_date = lit(False)
        for day_ms, date, count in daily_counts:
            if date and count >= _MAIN_DATE_SHARE * total_count:
                start, end = (
                    timestamp_millis(lit(ms)) for ms in (day_ms, day_ms + DAY_MS)
                )
                on_date = (col("received_at") >= start) & (col("received_at") < end)
                store.append_partition(
                    RECORDS, "received_date", date, unique_records.where(on_date)
                )
                on_main_date |= on_date
        remaining = union(
            deduplicate(
                lookup_join(incoming, duplicate_ids, ["record_id"], "left_semi")
            ),
            unique_records.where(~on_main_date | col("received_at").isNull()),
        )
    else:
        archived_ids = conflicting_ids.reshaped(lambda ids: ids.where("is_archived"))
        remaining = deduplicate(
            lookup_join(incoming, archived_ids, ["record_id"], "left_anti")
        )
    store.append(
        RECORDS,
        remaining.withColumn("received_date", utc_date("unix_millis(received_at)")),
        ["received_date"],
    )
