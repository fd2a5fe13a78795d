"""Tests for matching pings to stops at multiple grid cell sizes in one pass."""

from stopwise.analytics import quality
from stopwise.operators.joins import MAX_BROADCAST_BYTES
from stopwise.operators.visits import build_timeline
from stopwise.plans.archive import Archive
from tests.bruteforce import answers
from tests.compare import assert_same_rows
from tests.shuffles import shuffled


def test_stop_matching_avoids_shuffle_when_lines_exceed_broadcast_limit(
    town, configure, capsys
):
    network = town.archive.network
    configure(MAX_BROADCAST_BYTES, network.lines.size_bytes // 3)
    build_timeline(
        network.place(town.plan.pings), network.stop_cells, town.plan.rules
    ).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_pings_are_shuffled_once_for_all_cell_sizes(spark, town):
    archive = Archive(spark, town.archive.data_dir)
    num_stop_rows = archive.network.bus_stops.count()
    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            quality.sweep_cell_sizes(archive.plan), answers.cell_size_sweep(town.chain)
        )
    assert shuffle_metrics.rows < len(town.chain.pings) + 8 * num_stop_rows


def test_sweep_is_unchanged_when_tracker_exceeds_group_row_limit(town, configure):
    max_tracker_rows = town.archive.tracker_sizes.selectExpr("max(count)").first()[0]
    configure("spark.stopwise.maxGroupRows", max_tracker_rows - 1)
    assert_same_rows(
        quality.sweep_cell_sizes(town.plan), answers.cell_size_sweep(town.chain)
    )
