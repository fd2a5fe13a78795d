"""Tests for driven trips and their reports, using handcrafted tracks with known results."""

import pytest

from stopwise import TripPlan
from stopwise.analytics import connectivity, planning, schedule
from stopwise.functions.times import HOUR_MS, MINUTE_MS
from stopwise.operators.sessions import sessions
from tests.compare import assert_same_rows, collect_rows
from tests.town import grid_position, build_straight_line_network

ROUND_TRIP_STOPS = [0, 1, 2, 3, 4, 5, 5, 5, 5, 4, 3, 2, 1, 0, 1]
START_MS = 8 * HOUR_MS


def build_plan(spark, **tracks):
    """Build a TripPlan with one ping per minute from 08:00 for each tracker, at the given stops on a straight line."""
    pings = [
        (name, *grid_position(stop), START_MS + n * MINUTE_MS)
        for name in tracks
        for n, stop in enumerate(tracks[name])
    ]
    pings = spark.createDataFrame(
        pings, "monitor_id string, lon double, lat double, t_ms bigint"
    )
    return TripPlan(pings, build_straight_line_network(spark, tracks))


def to_minute_offsets(*columns):
    return [f"({name} - {START_MS}) / {MINUTE_MS}" for name in columns]


@pytest.fixture(scope="module")
def round_trip(spark):
    return build_plan(spark, bus=ROUND_TRIP_STOPS)


def test_layover_is_excluded_from_both_trips(round_trip):
    drives_df = round_trip.drives.selectExpr(
        "drive_no", "direction", "stays", *to_minute_offsets("start_ms", "end_ms")
    )
    assert_same_rows(drives_df, [(1, 0, 6, 0.0, 5.0), (2, 1, 6, 8.0, 13.0)])


def test_observed_timetable_reaches_terminal_after_five_minutes(round_trip):
    timetable_df = planning.build_observed_timetable(round_trip.drives).select(
        "direction", "stop_seq", "trips", "p50_ms"
    )
    assert_same_rows(
        timetable_df,
        [
            (direction, stop + 1, 1, stop * MINUTE_MS)
            for direction in (0, 1)
            for stop in range(6)
        ],
    )


def test_every_stop_is_served_once_in_each_direction(round_trip):
    spans_df = planning.compute_service_spans(round_trip.calls).select(
        "direction", "stop_name", "arrivals"
    )
    assert_same_rows(
        spans_df,
        [(direction, f"P{stop}", 1) for direction in (0, 1) for stop in range(6)],
    )


def test_calls_record_dwell_and_interpolate_missed_stops_from_departure(spark):
    calls_df = build_plan(spark, bus=[0, 0, 1, 1, 4]).calls
    expected = [
        (1, True, 1.0, 1.0),
        (2, True, 2.0, 3.0),
        (3, False, 10 / 3, 10 / 3),
        (4, False, 11 / 3, 11 / 3),
    ]
    result_df = calls_df.selectExpr(
        "stop_seq", "observed", *to_minute_offsets("arrive_ms", "depart_ms")
    )
    assert_same_rows(result_df, [*expected, (5, True, 4.0, 4.0)])


def test_journeys_exclude_stops_beyond_short_turn(spark):
    plan = build_plan(spark, bus=[0, 1, 2, 3, 3, 3, 2, 1, 0])
    journeys_df = connectivity.compute_journey_times(
        plan.calls, plan.network.stops, start_hour=8
    )
    assert_same_rows(
        journeys_df.select("stop_name", "journey_ms"),
        [(f"P{stop}", stop * MINUTE_MS) for stop in range(4)],
    )


def test_mostly_idle_bus_has_low_utilisation(spark):
    plan = build_plan(spark, bus=[0, 1, 2, 3, 4] + [5] * 301 + [4, 3, 2, 1, 0])
    utilisation_df = planning.compute_vehicle_utilisation(
        sessions(plan.pings, plan.rules), plan.drives
    )
    assert collect_rows(utilisation_df.select("trips", "utilisation")) == [
        (2, 10 / 310)
    ]


def test_matches_nearest_scheduled_trip_and_prefers_earlier_on_tie(spark, round_trip):
    minutes = {7: {1: -2, 3: 4, 6: -1}, 8: {1: 2, 6: 7}}
    rows = [
        (trip, seq, minute)
        for trip, times in minutes.items()
        for seq, minute in times.items()
    ]
    planned_at = f"timestamp_millis({START_MS} + minute * {MINUTE_MS}) AS planned_at"
    timetable_df = spark.createDataFrame(
        rows, "trip_id bigint, stop_seq int, minute int"
    ).selectExpr("*", "1 AS plan_id", "'L' AS line_no", "0 AS direction", planned_at)
    result_df = schedule.compute_schedule_adherence(
        round_trip.drives, schedule.get_planned_calls(timetable_df)
    )
    expected = [
        (1, 0, 7, 3, 1, 1, 2 * MINUTE_MS, 6 * MINUTE_MS),
        (2, 1, None, 0, 0, 0, None, None),
    ]
    assert_same_rows(result_df.drop("monitor_id", "session_ms", "line_no"), expected)
