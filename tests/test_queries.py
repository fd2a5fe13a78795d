"""Compare every exact query with its brute-force reference implementation."""

import pyarrow.parquet as pq
import pytest

from stopwise.analytics.fleet import infer_lines
from stopwise.cli import get_archive_queries
from stopwise.operators.simplify import simplify_paths
from stopwise.plans.archive import Archive
from stopwise.sources.gps import filter_on_grid
from tests.bruteforce import answers
from tests.compare import TABLES, assert_same_rows
from tests.conftest import Dataset

EXACT_QUERIES = [name for name in get_archive_queries() if hasattr(answers, name)]
SPLIT_QUERIES = [
    "stop_headways",
    "trip_points",
    "off_route_episodes",
    "ping_assignments_as_of",
    "ping_steps",
    "driven_calls",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force(town, name):
    expected = list(getattr(answers, name)(town.chain))
    assert expected, "the town should give every query something to do"
    assert_same_rows(town.query(name), expected)


def test_town_fixture_covers_every_rule(town):
    chain = town.chain
    assert {hit.method for hit in chain.hits} == {"direct", "reversed", "single"}
    assert {arrival.source for arrival in chain.arrivals} == {
        "observed",
        "filled",
        "head",
        "tail",
    }
    assert any(hit.stop_name == "Lone" for hit in chain.hits)
    assert all(count for _, _, count in answers.ping_funnel(chain))
    assert len({issue for _, issue, _ in answers.stop_table_audit(chain)}) == 8
    assert len({line.reason for line in chain.lines}) == 5


@pytest.mark.parametrize(
    "name", ["stop_arrivals", "stop_headways", "link_delay_hourly", "hub_travel_times"]
)
def test_query_matches_brute_force_on_sample_data(sample, name):
    assert_same_rows(sample.query(name), getattr(answers, name)(sample.chain))


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_split_groups_and_shuffle_joins_preserve_results(
    spark, town, small_groups, no_broadcasts, name
):
    result = get_archive_queries()[name](spark, town.archive.data_dir)
    assert_same_rows(result, getattr(answers, name)(town.chain))


def test_long_paths_are_split_before_simplification(town, configure):
    points = filter_on_grid(town.archive.plan.keep("points").points)
    configure("spark.stopwise.maxGroupRows", 16)
    assert_same_rows(simplify_paths(points), answers.simplify_trip_paths(town.chain))


@pytest.mark.parametrize("name", ["simplify_trip_paths", "most_likely_stop_matching"])
def test_query_plan_has_single_python_udf_node(town, capsys, name):
    town.query(name).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_overtakes_are_detected_across_blocks(town, configure):
    configure("spark.stopwise.maxGroupRows", 16)
    assert_same_rows(town.query("bus_overtakes"), answers.bus_overtakes(town.chain))


def test_dense_cells_do_not_change_inferred_line(town):
    result = infer_lines(town.archive.pings, town.archive.network, crowded_from=2)
    assert_same_rows(result, answers.infer_vehicle_lines(town.chain))


@pytest.fixture(scope="module")
def empty(spark, town, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{town.archive.data_dir}/{name}.parquet").slice(0, 0),
            folder / f"{name}.parquet",
        )
    return Dataset.open(spark, folder)


@pytest.mark.parametrize(
    "name",
    [
        "stop_headways",
        "delay_rollup",
        "ping_funnel",
        "hub_travel_times",
        "standing_zones",
        "quarantine_ping_lines",
        "simplify_trip_paths",
        "approx_heavy_trackers",
        "approx_link_time_quantiles",
        "predict_link_times",
        "predict_late_runs",
        "cluster_links",
        "most_likely_stop_matching",
        "hub_journey_times",
        "shared_tracker_tracks",
        "link_delays_as_driven",
        "peak_buses",
        "schedule_adherence",
        "service_delivery_report",
        "walking_transfers",
    ],
)
def test_query_handles_empty_tables(empty, name):
    assert_same_rows(
        empty.query(name), getattr(answers, name, lambda chain: [])(empty.chain)
    )


def test_step_and_trip_queries_scan_source_table_for_regular_trackers(
    spark, town, capsys
):
    for name in ("ping_steps", "directional_trips"):
        get_archive_queries()[name](spark, town.archive.data_dir).explain()
        assert "send_date" in capsys.readouterr().out


def test_query_does_not_modify_session_config(spark, town):
    session = spark.newSession()
    conf_before = session.conf.getAll
    get_archive_queries()["directional_trips"](session, town.archive.data_dir)
    assert session.conf.getAll == conf_before


def test_ping_scan_prunes_unused_columns(spark, town, capsys):
    Archive(spark, town.archive.data_dir).pings.explain("formatted")
    assert (
        "ReadSchema: struct<monitor_id:string,lat:string,lon:string,send_date:string>"
        in capsys.readouterr().out
    )
