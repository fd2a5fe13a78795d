"""Edge-case tests for reports, using hand-written rows."""

from datetime import date

from stopwise.analytics.planning import peak_buses
from stopwise.analytics.service import (
    compute_headway_sensitivity,
    compute_transfer_waits,
)
from stopwise.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from stopwise.operators.assignments import assignments_as_driven
from stopwise.operators.joins import LookupTable
from tests.compare import assert_same_rows

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def test_peak_bus_count_treats_trips_as_half_open_intervals(spark):
    trips = [
        ("touching", 0, 10),
        ("touching", 10, 20),
        ("overlapping", 0, 10),
        ("overlapping", 9, 20),
        ("overlapping", 15, 30),
        ("overnight", DAY_MS - 5, DAY_MS + 5),
        ("until midnight", 5, DAY_MS),
        ("instant", 7, 7),
    ]
    assert_same_rows(
        peak_buses(
            spark.createDataFrame(
                trips, "line_no string, start_ms bigint, end_ms bigint"
            )
        ),
        [
            ("touching", FIRST_DAY, 1, 0),
            ("overlapping", FIRST_DAY, 2, 9),
            ("overnight", FIRST_DAY, 1, DAY_MS - 5),
            ("overnight", SECOND_DAY, 1, DAY_MS),
            ("until midnight", FIRST_DAY, 1, 5),
        ],
    )


def test_headway_sensitivity_recovers_known_slope_and_handles_zero_variance(spark):
    departures_by_line = {
        "sensitive": [(0, 0), (1, 1500), (3, 2000), (6, 2500), (67, 99_000)],
        "steady": [(0, 900), (1, 900), (3, 900), (6, 900)],
        "even": [(0, 100), (2, 200), (4, 400), (6, 300)],
        "rare": [(0, 100), (2, 200)],
    }
    runs = spark.createDataFrame(
        [
            (line, 0, 1, "A", "B", minute * MINUTE_MS, duration)
            for line, departures in departures_by_line.items()
            for minute, duration in departures
        ],
        """line_no string, direction int, from_seq int, from_stop string, to_stop string, from_ms bigint,
        duration_ms bigint""",
    )
    assert_same_rows(
        compute_headway_sensitivity(runs, min_runs=3).select(
            "line_no", "runs", "ms_per_gap_minute", "correlation"
        ),
        [
            ("sensitive", 3, 500.0, 1.0),
            ("steady", 3, 0.0, None),
            ("even", 3, None, None),
        ],
    )


def test_transfer_window_is_30_minutes_inclusive_at_high_volume_stop(
    spark, small_groups
):
    half_hour = 30 * MINUTE_MS
    rows = [("hub", "busy", 1000 * second) for second in range(200)] + [
        ("hub", "rare", half_hour + 150_000)
    ] * 2
    rows += [("side", "a", 5), ("side", "b", 5), ("side", "b", 2 * half_hour)]
    assert_same_rows(
        compute_transfer_waits(
            spark.createDataFrame(rows, "stop_name string, line_no string, t_ms bigint")
        ),
        [
            ("hub", "busy", "rare", 200, 50, half_hour - 24_500.0),
            ("hub", "rare", "busy", 2, 0, None),
            ("side", "a", "b", 1, 1, 0.0),
            ("side", "b", "a", 2, 1, 0.0),
        ],
    )


def test_inferred_line_overrides_registry_only_with_sufficient_score_on_same_date(
    spark,
):
    registry = spark.createDataFrame(
        [("moved", "1"), ("unclear", "1")], "monitor_id string, line_no string"
    )
    inferred = spark.createDataFrame(
        [
            (name, FIRST_DAY, "2", score, False)
            for name, score in [("moved", 0.5), ("unclear", 0.49), ("new", 1.0)]
        ],
        "monitor_id string, service_date date, best_line string, score double, agrees boolean",
    )
    expected = [
        ("moved", HOUR_MS, "2"),
        ("moved", HOUR_MS, "2"),
        ("moved", DAY_MS, "1"),
        ("unclear", 0, "1"),
        ("new", 0, "2"),
        ("new", DAY_MS, None),
    ]
    pings = spark.createDataFrame(
        [row[:2] for row in expected], "monitor_id string, t_ms bigint"
    )
    assert_same_rows(
        assignments_as_driven(pings, LookupTable.of(registry), inferred), expected
    )
