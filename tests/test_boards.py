"""Tests that the headway board avoids redundant work in each micro-batch."""

from stopwise.streaming import boards
from stopwise.streaming.base import FinalizedBatch
from tests.compare import assert_same_rows
from tests.test_streaming import create_single_link_trips
from tests.town import build_straight_line_network


def test_affected_stops_are_aggregated_once_per_batch(spark, store, monkeypatch):
    job = boards.HeadwayBoard(store, build_straight_line_network(spark, ["m"]))
    job.publish(
        FinalizedBatch(0, None, 0, False),
        create_single_link_trips(spark, [(s, 0, t) for s in "BC" for t in (1, 2, 9)]),
    )
    written_dfs, original_write = [], job._board.write
    monkeypatch.setattr(
        job._board,
        "write",
        lambda batch_id, rows: written_dfs.append(rows)
        or original_write(batch_id, rows),
    )
    job.publish(
        FinalizedBatch(1, None, 0, False),
        create_single_link_trips(spark, [("B", 0, 5)]),
    )
    assert not any(boards.EVENTS.name in path for path in written_dfs[0].inputFiles())
    assert_same_rows(
        job.result().where("prev_stop = 'A'"),
        [("L", "A", "B", 4, 9, 4, 4), ("L", "A", "C", 3, 9, 7, 7)],
    )
