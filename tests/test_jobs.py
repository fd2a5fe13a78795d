"""End-to-end tests for the batch jobs, from daily folders or a database to output tables, with reruns and failures."""

import csv
import io
import os
import uuid
import zipfile
from itertools import pairwise

import pytest
from stopwise.jobs import archiving, assignments, delivery, gtfs, network_model, restate
from stopwise.plans.archive import Archive
from stopwise.sinks.text import TextStore
from stopwise.sources.schemas import ASSIGNMENT_CHANGES, BUS_FLEET, BUS_STOPS, Table
from tests.bruteforce import answers
from tests.compare import assert_same_rows, collect_rows
from tests.files import FailingStore, Killed, list_parquet_files, write_day_files

NOTES = Table("notes", "file_day string, note string, size bigint")


@pytest.fixture(scope="module")
def folders(town, tmp_path_factory):
    return write_day_files(tmp_path_factory.mktemp("days"), town.chain.lines)


def test_late_arriving_data_restates_only_affected_partitions(town, folders, store):
    for folder in folders:
        restate.restate(folder, town.archive.network, store)
    later_partition = f"{store.path(restate.DATED_DELAYS)}/service_date=2024-03-01"
    files_before = list_parquet_files(later_partition)
    restate.restate(folders[0], town.archive.network, store)
    assert files_before and list_parquet_files(later_partition) == files_before
    assert_same_rows(
        store.read(restate.DATED_DELAYS), answers.restate_late_days(town.chain)
    )


def test_restating_corrected_folder_clears_stale_partitions(town, store, tmp_path):
    lines = [line for line in town.chain.lines if line.file_day == "20240229"]
    (folder,) = write_day_files(tmp_path, lines)
    restate.restate(folder, town.archive.network, store)
    assert not store.read(restate.DATED_DELAYS).isEmpty()
    write_day_files(tmp_path, [line for line in lines if line.reason])
    restate.restate(folder, town.archive.network, store)
    assert store.read(restate.DATED_DELAYS).isEmpty()


def test_text_store_round_trips_special_characters(spark, store):
    # Synthetic values that cover quoting, escaping and encoding edge cases in delimited text.
    notes = [
        "",
        " padded ",
        'say "hi", twice',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\n",
        "#1",
        "东站",
        "null",
        "\t",
    ]
    rows = [(note, len(note)) for note in notes]
    text_store = TextStore(spark, store.root)
    assert text_store.read(NOTES).isEmpty()
    text_store.store_day(
        NOTES,
        "01",
        spark.createDataFrame([("replaced", 0)], "note string, size bigint"),
    )
    text_store.store_day(
        NOTES, "01", spark.createDataFrame(rows, "note string, size bigint")
    )
    assert_same_rows(text_store.read(NOTES), [("01", *row) for row in rows])


def test_archiving_is_idempotent_and_preserves_existing_records(
    spark, town, folders, store
):
    archiving.add_records(town.archive.records, store)
    for folder in [*folders, folders[1]]:
        archiving.add_day(folder, store)
    expected = list(answers.archive_day_folders(town.chain))
    assert len(expected) > len(town.chain.records)
    assert_same_rows(Archive(spark, store.root).records.drop("received_date"), expected)
    reasons = set(collect_rows(store.read(archiving.UNARCHIVED_LINES).select("reason")))
    assert reasons == {("bad_json",), ("bad_id",)}


def test_delivery_report_overwrites_stale_output_and_quarantines_incomplete_timetable_rows(
    spark, town, store
):
    stale = spark.sql("SELECT 'x', 0, DATE'2020-01-01', 1L, 1L, 1D, 1D, 0D").toDF(
        *delivery.DELIVERY.columns
    )
    store.replace(delivery.DELIVERY, stale, ["service_date"])
    assert_same_rows(
        delivery.report_delivery(town.archive, store),
        answers.service_delivery_report(town.chain),
    )
    assert store.read(delivery.INCOMPLETE_TIMETABLE_ROWS).count() == 5


def test_apply_changes_recovers_from_crash_and_is_idempotent(town, store):
    fleet = town.archive.table(BUS_FLEET)
    changes = town.archive.table(ASSIGNMENT_CHANGES)
    with pytest.raises(Killed):
        assignments.apply_changes(
            fleet, changes, FailingStore(store, "assignments/version=2")
        )
    for _ in range(2):
        assignments.apply_changes(fleet, changes, store)
    assert_same_rows(
        assignments.read_current_assignments(store),
        answers.merge_assignment_changes(town.chain),
    )
    assert_same_rows(
        store.read(assignments.IGNORED_CHANGES).select("change_id"), [(5,), (6,), (7,)]
    )


def test_late_arriving_change_in_earlier_batch_is_applied(town, store):
    fleet = town.archive.table(BUS_FLEET)
    changes = town.archive.table(ASSIGNMENT_CHANGES)
    for change_log in (changes.where("change_id != 2"), changes):
        assignments.apply_changes(fleet, change_log, store)
    assert_same_rows(
        assignments.read_current_assignments(store),
        answers.merge_assignment_changes(town.chain),
    )


def test_network_model_build_is_idempotent(town, store):
    for _ in range(2):
        network_model.build_model(town.archive.network, store)
    assert_same_rows(
        network_model.check_readiness(store), answers.build_network_model(town.chain)
    )
    assert store.read(network_model.UNUSABLE_STOPS).count() == 7


def test_zipped_gtfs_feed_has_referential_integrity_and_no_overlaps_within_blocks(
    spark, town, store, tmp_path
):
    gtfs.export_feed(
        town.plan, store.root, gtfs.Agency("Town, Ltd", "https://town.example")
    )
    gtfs.zip_feed(spark, store.root, str(tmp_path / "feed.zip"))
    with zipfile.ZipFile(tmp_path / "feed.zip") as feed_zip:
        texts = {
            table: feed_zip.read(f"{table.name}.txt").decode() for table in gtfs.TABLES
        }
    feed = {
        table: list(csv.DictReader(io.StringIO(text))) for table, text in texts.items()
    }
    assert [list(row.values()) for row in feed[gtfs.AGENCY]] == [
        ["Town, Ltd", "https://town.example", "UTC"]
    ]
    assert len(
        {(row["trip_id"], row["stop_id"]) for row in feed[gtfs.STOP_TIMES]}
    ) == len(town.chain.calls)

    intervals = {
        f"trip:{d.monitor_id}:{d.session_ms}:{d.drive_no}": (d.start_ms, d.end_ms)
        for d in town.chain.drives
    }
    block_trips = sorted(
        (row["block_id"], *intervals[row["trip_id"]]) for row in feed[gtfs.TRIPS]
    )
    layovers = [
        (end, start)
        for (block, _, end), (next_block, start, _) in pairwise(block_trips)
        if block == next_block
    ]
    assert layovers and all(end <= start for end, start in layovers)

    def get_ids(table, column):
        return [row[column] for row in feed[table]]

    foreign_keys = [
        (gtfs.STOP_TIMES, "trip_id", gtfs.TRIPS),
        (gtfs.STOP_TIMES, "stop_id", gtfs.STOPS),
        (gtfs.TRIPS, "route_id", gtfs.ROUTES),
        (gtfs.TRIPS, "service_id", gtfs.CALENDAR_DATES),
    ]
    for child_table, column, parent_table in foreign_keys:
        child_ids = set(get_ids(child_table, column))
        parent_ids = get_ids(parent_table, column)
        assert (
            child_ids
            and child_ids <= set(parent_ids)
            and len(set(parent_ids)) == len(parent_ids)
        )
