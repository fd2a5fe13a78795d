"""Tests for archiving and deduplicating synthetic records, most of which are unique."""

from stopwise.jobs import archiving
from stopwise.sources.schemas import GPS_RECORDS
from tests.compare import assert_same_rows, collect_rows
from tests.files import list_parquet_files
from tests.shuffles import shuffled


def records(spark, start, end, step=1):
    """Generate records with long pseudorandom strings. Most fall on two dates; a few have a third or null date."""
    day_expr = "CASE id % 100 WHEN 7 THEN 5 WHEN 8 THEN NULL ELSE id % 2 END"
    string_exprs = (
        f"md5(id || '{name}') AS {name}" for name in GPS_RECORDS.columns[2:]
    )
    received_at = f"timestamp_seconds(86400 * {day_expr}) AS received_at"
    return spark.range(start, end, step, 2).selectExpr(
        "id AS record_id", received_at, *string_exprs
    )


def test_records_with_unique_ids_are_not_shuffled(spark, store):
    with shuffled(spark) as shuffle_metrics:
        archiving.add_records(
            records(spark, 0, 3000).union(records(spark, 0, 3000, 101)), store
        )
    assert shuffle_metrics.bytes < 100 * 3000
    assert_same_rows(
        archiving.read_archived_records(store), collect_rows(records(spark, 0, 3000))
    )
    assert (
        store.read(archiving.RECORDS)
        .where("unix_date(received_date) * 86400 != bigint(received_at)")
        .isEmpty()
    )
    files = list_parquet_files(store.root)
    archiving.add_records(records(spark, 0, 3000), store)
    assert list_parquet_files(store.root) == files
    archiving.add_records(records(spark, 2900, 3100), store)
    assert_same_rows(
        archiving.read_archived_records(store), collect_rows(records(spark, 0, 3100))
    )


def test_deduplicates_records_when_duplicate_ids_exceed_broadcast_limit(
    spark, store, no_broadcasts
):
    archiving.add_records(records(spark, 0, 200), store)
    archiving.add_records(
        records(spark, 100, 300).union(records(spark, 150, 250)), store
    )
    assert_same_rows(
        archiving.read_archived_records(store), collect_rows(records(spark, 0, 300))
    )
