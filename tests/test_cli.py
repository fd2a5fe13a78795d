"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from stopwise.cli import get_archive_queries, main
from stopwise.jobs.assignments import read_current_assignments
from stopwise.streaming.fleet import LatestPositions
from tests.bruteforce import answers
from tests.compare import assert_same_rows
from tests.files import Feed


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_archive_queries())


def test_query_writes_its_result(spark, town, tmp_path):
    output = str(tmp_path / "lines")
    main(["query", "vehicle_lines", town.archive.data_dir, "--output", output])
    assert_same_rows(spark.read.parquet(output), answers.vehicle_lines(town.chain))


def test_stream_processes_available_data_and_stops(town, store, tmp_path):
    feed = Feed(town.archive.data_dir, tmp_path / "feed")
    feed.deliver()
    main(
        [
            "stream",
            "positions",
            str(feed.folder),
            "--data-dir",
            town.archive.data_dir,
            "--output",
            store.root,
        ]
    )
    assert_same_rows(
        LatestPositions(store, town.archive.network).result(),
        answers.stream_latest_positions(town.chain),
    )


@pytest.mark.parametrize(
    ("option", "message"),
    [("--delay-factor=0", "positive"), ("--cell-size=50", "no such")],
)
def test_user_errors_are_reported_without_traceback(
    town, store, tmp_path, capsys, option, message
):
    with pytest.raises(SystemExit):
        main(
            [
                "daily",
                str(tmp_path / "20240101"),
                "--data-dir",
                town.archive.data_dir,
                "--output",
                store.root,
                option,
            ]
        )
    assert message in capsys.readouterr().err


def test_assignments_merges_changes_from_archive(town, store):
    main(["assignments", town.archive.data_dir, "--output", store.root])
    assert_same_rows(
        read_current_assignments(store), answers.merge_assignment_changes(town.chain)
    )
