"""Test the streaming jobs on the synthetic town feed, including restarts between batches and mid-batch failures."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from stopwise import Rules, TripPlan
from stopwise.operators.lineage import materialize
from stopwise.operators.ordered import MAX_GROUP_ROWS
from stopwise.operators.visits import order_timeline, build_timeline
from stopwise.plans.archive import Archive
from stopwise.streaming import boards, fleet, intake, trips
from stopwise.streaming.base import WAITING_PINGS, DoubleBufferedTable, FinalizedBatch
from stopwise.streaming.feed import read_feed
from tests.bruteforce import answers
from tests.compare import assert_same_rows, collect_rows
from tests.files import FailingStore, Feed, list_parquet_files
from tests.shuffles import shuffled
from tests.town import (
    START,
    format_report_time,
    grid_position,
    build_straight_line_network,
)

# Job name -> (job factory, write path that fails). Each path is a table's second version or batch.
JOBS = {
    "stream_latest_positions": (fleet.LatestPositions, "positions/side-1"),
    "stream_signal_loss": (
        lambda store, network: fleet.SignalLoss(store),
        "last_seen/side-1",
    ),
    "stream_stop_arrivals": (trips.StopArrivals, "arrivals/batch_id=1"),
    "stream_stop_headways": (boards.HeadwayBoard, "headway_board/side-1"),
    "stream_link_delays": (boards.LinkDelays, "waiting_pings/side-1"),
}
WINDOWED_JOBS = {
    "stream_line_activity": fleet.LineActivity,
    "stream_vehicle_sessions": lambda store, network: fleet.VehicleSessions(store),
}


@pytest.fixture
def feed(town, tmp_path):
    return Feed(town.archive.data_dir, tmp_path / "feed")


@pytest.fixture
def stream(spark, feed):
    return read_feed(spark, str(feed.folder), maxFilesPerTrigger="1")


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(town, feed, stream, store, name):
    make_job, failing_path = JOBS[name]
    feed.deliver(3)
    with pytest.raises(StreamingQueryException, match="Killed"):
        make_job(FailingStore(store, failing_path), town.archive.network).catch_up(
            stream
        )
    make_job(store, town.archive.network).catch_up(stream)
    feed.deliver()
    expected = list(getattr(answers, name)(town.chain))
    assert expected
    assert_same_rows(make_job(store, town.archive.network).finish(stream), expected)


@pytest.mark.parametrize("name", WINDOWED_JOBS)
def test_windowed_job_recovers_from_mid_batch_failure(town, feed, stream, store, name):
    make_job = WINDOWED_JOBS[name]
    feed.deliver(3)
    failing_stream = stream.where(
        "assert_true(_metadata.file_name != 'part-2.parquet', 'Killed') IS NULL"
    )
    with pytest.raises(StreamingQueryException, match="Killed"):
        make_job(store, town.archive.network).catch_up(failing_stream)
    job = make_job(store, town.archive.network)
    job.catch_up(stream)
    partial_rows = set(collect_rows(job.result()))
    feed.deliver()
    final_df = make_job(store, town.archive.network).finish(stream)
    assert partial_rows and partial_rows < set(collect_rows(final_df))
    assert_same_rows(final_df, getattr(answers, name)(town.chain))


def test_line_activity_matches_reference_with_salted_joins(
    spark, town, feed, store, no_broadcasts
):
    feed.deliver()
    assert not town.archive.network.trackers.is_small
    result_df = fleet.LineActivity(store, town.archive.network).finish(
        read_feed(spark, str(feed.folder))
    )
    assert_same_rows(result_df, answers.stream_line_activity(town.chain))


def test_final_windows_close_with_constraint_propagation_enabled(
    spark, town, feed, store, configure
):
    configure("spark.sql.constraintPropagation.enabled", "true")
    feed.deliver()
    job = fleet.LineActivity(store, Archive(spark, town.archive.data_dir).network)
    assert_same_rows(
        job.finish(read_feed(spark, str(feed.folder))),
        answers.stream_line_activity(town.chain),
    )


def test_late_ping_merges_sessions_and_exact_one_hour_gap_does_not_split(
    spark, store, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    job = fleet.VehicleSessions(store)
    ping_seconds = {
        "exact": [0, 1, 3601, 3602],
        "cut": [0, 1, 2, 3, 3604],
        "bridged": [0, 1, 3700],
    }
    on_time_pings = [
        (tracker, second, second)
        for tracker in ping_seconds
        for second in ping_seconds[tracker]
    ]
    for batch in (on_time_pings, [("bridged", 3100, 3700)]):
        rows = [
            (
                tracker,
                f"{datetime.fromtimestamp(sent, UTC):%b %d, %Y %I:%M:%S %p}",
                received,
            )
            for tracker, sent, received in batch
        ]
        records_df = spark.createDataFrame(
            rows, "monitor_id string, send_date string, got int"
        )
        records_df = records_df.selectExpr(
            "*", "timestamp_seconds(got) AS received_at", "'0' AS lon", "'0' AS lat"
        )
        records_df.write.parquet(feed_dir, mode="append")
        job.catch_up(read_feed(spark, feed_dir))
    expected = [
        ("exact", 0, 3_602_000, 4),
        ("cut", 0, 3000, 4),
        ("bridged", 0, 3_700_000, 4),
    ]
    assert_same_rows(job.finish(read_feed(spark, feed_dir)), expected)


def test_intake_accounts_for_every_record_across_restart(town, feed, stream, store):
    feed.deliver(2)
    intake.PingIntake(store).catch_up(stream)
    feed.deliver()
    assert_same_rows(
        intake.PingIntake(store).finish(stream), answers.stream_ping_intake(town.chain)
    )
    untimely_pings = [
        ping
        for ping in town.chain.pings
        if not 0 <= ping.received_at - ping.t_ms <= 600_000
    ]
    assert_same_rows(
        store.read(intake.UNTIMELY_PINGS).select("record_id", "t_ms"), untimely_pings
    )
    invalid_records = [record for record in town.chain.records if record.reason]
    assert_same_rows(
        store.read(intake.INVALID_RECORDS).select("record_id", "reason"),
        invalid_records,
    )


def test_completed_trips_are_published_incrementally_with_split_groups(
    spark, town, feed, store, configure
):
    configure(MAX_GROUP_ROWS, 120)
    job = trips.StopArrivals(store, town.archive.network)
    stream = read_feed(spark, str(feed.folder))
    feed.deliver(3)
    job.catch_up(stream)
    partial_rows = set(collect_rows(job.result()))
    feed.deliver()
    final_df = job.finish(stream)
    assert partial_rows and partial_rows < set(collect_rows(final_df))
    assert_same_rows(final_df, answers.stream_stop_arrivals(town.chain))


def test_session_state_stays_bounded_for_parked_oscillating_and_shuttling_vehicles(
    spark, store
):
    rng = random.Random(1)
    tracks = {
        "parked": [1, 2, 3, 4] + [4] * 1000 + [5, 4],
        "rocking": [1, 4] * 503,
        "shuttle": [1, 2, 3, 4, 5] + [4, 3, 2, 3] * 249 + [4, 3, 4, 3, 4],
        "erratic": [
            stop
            for _ in range(200)
            for stop in (0, 1, 2, 3, 4, 5, 4, 3, 2, 1)
            if rng.random() < 0.7
        ][:1006],
    }
    rows = [
        (tracker, *grid_position(stop), 1000 * n)
        for tracker, track in tracks.items()
        for n, stop in enumerate(track)
    ]
    pings_df = (
        spark.createDataFrame(
            rows, "monitor_id string, lon double, lat double, t_ms bigint"
        )
        .coalesce(1)
        .cache()
    )
    job = trips.StopArrivals(store, build_straight_line_network(spark, tracks))
    state_sizes = []
    for batch_id in range(11):
        job.process(
            FinalizedBatch(
                batch_id,
                pings_df.where(f"t_ms DIV 100000 = {batch_id}"),
                0,
                batch_id == 10,
            )
        )
        state_df = (
            DoubleBufferedTable(store, trips.OPEN_TIMELINE)
            .latest()
            .where("monitor_id != 'erratic'")
        )
        state_sizes.append(
            tuple(
                state_df.selectExpr(
                    "count(*)", "sum(array_size(earlier_stays))"
                ).first()
            )
        )
    assert len(set(state_sizes)) == 1 and sum(state_sizes[0]) < 30
    assert_same_rows(
        job.result(), collect_rows(TripPlan(pings_df, job.network).arrivals)
    )


def create_single_link_trips(spark, runs):
    """Create two-stop trips departing from stop A, one per (destination stop, start ms, end ms) tuple."""
    rows = [
        (n, [(1, "A", start, "filled"), (2, stop, end, "filled")])
        for n, (stop, start, end) in enumerate(runs)
    ]
    arrivals_type = (
        "array<struct<stop_seq: int, stop_name: string, t_ms: bigint, source: string>>"
    )
    trip_exprs = [
        "'m' AS monitor_id",
        "0L AS session_ms",
        "'L' AS line_no",
        "0 AS direction",
    ]
    return spark.createDataFrame(
        rows, f"trip_no int, arrivals {arrivals_type}"
    ).selectExpr("*", *trip_exprs)


def test_headway_board_is_exact_when_late_events_split_all_tracked_headways(
    spark, town, store
):
    rng = random.Random(2)
    job = boards.HeadwayBoard(store, town.archive.network, known_waits=1)
    times_by_stop = {}
    for batch_id in range(4):
        runs = [(f"stop {rng.randrange(40)}", 0, rng.randrange(60)) for _ in range(90)]
        job.publish(
            FinalizedBatch(batch_id, None, 0, False),
            create_single_link_trips(spark, runs),
        )
        for stop, _, t_ms in runs:
            times_by_stop[stop] = sorted([*times_by_stop.get(stop, []), t_ms])
    headways = {
        stop: [curr - prev for prev, curr in pairwise(times)]
        for stop, times in times_by_stop.items()
        if len(times) > 2
    }
    expected = [
        ("L", "A", stop, len(gaps) + 1, times_by_stop[stop][-1], gaps[-1], max(gaps))
        for stop, gaps in headways.items()
    ]
    assert_same_rows(job.result().where("prev_stop = 'A'"), expected)


def test_link_delays_reread_run_counts_only_when_baseline_decreases(
    spark, town, store, monkeypatch
):
    job = boards.LinkDelays(store, town.archive.network)
    original_read = store.read_partitions
    tables_read, day_ms = [], 86_400_000
    monkeypatch.setattr(
        store,
        "read_partitions",
        lambda table, *args: tables_read.append(table) or original_read(table, *args),
    )
    batches = [
        [("B", 0, 100), ("C", 0, 100), ("B", day_ms, day_ms + 7)],
        [("B", 0, 140)],
    ]
    batches += [[("B", 3_600_000, 3_600_080)]]
    for batch_id, runs in enumerate(batches):
        assert boards.RUN_COUNTS not in tables_read
        day2_files = list_parquet_files(
            f"{store.path(boards.LINK_DELAYS)}/service_date=1970-01-02"
        )
        job.publish(
            FinalizedBatch(batch_id, None, 0, False),
            create_single_link_trips(spark, runs),
        )
    assert (
        list_parquet_files(f"{store.path(boards.LINK_DELAYS)}/service_date=1970-01-02")
        == day2_files
    )
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    expected = [
        ("B", day1, 0, 80, 2, 120, 0.5),
        ("B", day1, 1, 80, 1, 80, 0.0),
        ("C", day1, 0, 100, 1, 100, 0.0),
    ]
    assert_same_rows(
        job.result().drop("line_no", "from_stop"),
        [*expected, ("B", day2, 0, 7, 1, 7, 0.0)],
    )


def test_streaming_jobs_handle_local_time_feed_dominated_by_one_duplicated_record(
    spark, store, tmp_path
):
    visits = [
        (START + timedelta(minutes=n), stop)
        for n, stop in enumerate([0, 1, 2, 3, 4, 5, 4])
    ]
    rows = [
        (
            "m",
            ts,
            format_report_time(ts + timedelta(hours=8)),
            *map(str, grid_position(stop)),
        )
        for ts, stop in visits
    ]
    records_df = spark.createDataFrame(
        rows, ["monitor_id", "received_at", "send_date", "lon", "lat"]
    )
    duplicates_df = (
        records_df.limit(1).selectExpr("*", "explode(sequence(1, 50000))").drop("col")
    )
    records_df.union(duplicates_df).write.parquet(str(tmp_path / "feed"))
    rules = Rules(time_zone="+08:00")
    stream = read_feed(spark, str(tmp_path / "feed"))

    pings_df = intake.PingIntake(store, rules).finish(stream)
    assert_same_rows(
        pings_df.select("t_ms"), [(int(ts.timestamp()) * 1000,) for ts, _ in visits]
    )
    delays_df = boards.LinkDelays(
        store, build_straight_line_network(spark, ["m"]), rules
    ).finish(stream)
    assert set(collect_rows(delays_df.select("service_date", "hour"))) == {
        (date(2024, 3, 1), 5)
    }


def test_signal_loss_alert_is_stored_before_tracker_reconnects(spark, feed, store):
    job = fleet.SignalLoss(store)
    stream = read_feed(spark, str(feed.folder))
    feed.deliver(4)
    job.catch_up(stream)
    open_alerts = {
        (tracker, last_seen)
        for tracker, last_seen, resumed_at in collect_rows(job.result())
        if resumed_at is None
    }
    feed.deliver()
    resolved_alerts = {
        (tracker, last_seen)
        for tracker, last_seen, resumed_at in collect_rows(job.finish(stream))
        if resumed_at is not None
    }
    assert open_alerts & resolved_alerts


def test_empty_stream_returns_empty_result(town, stream, store):
    assert boards.HeadwayBoard(store, town.archive.network).finish(stream).isEmpty()


def test_computing_open_session_state_does_not_shuffle_evicted_pings(spark, store):
    job = trips.StopArrivals(store, build_straight_line_network(spark, ["m"]))
    ping_rows = [
        ("m", *grid_position(stop), 1000 * n)
        for n, stop in enumerate([0, 1, 2, 3, 4, 5, 4, 3, 2, 1] * 100)
    ]
    pings_df = spark.createDataFrame(
        ping_rows, "monitor_id string, lon double, lat double, t_ms bigint"
    )
    timeline_df = build_timeline(
        job.network.place(pings_df), job.network.stop_cells, job.rules
    )
    ordered_df = order_timeline(
        timeline_df.selectExpr("*", "0 AS earlier_trips", "-1 AS last_direction")
    )
    segments_df = materialize(job._pieces(ordered_df, store.empty(trips.OPEN_TIMELINE)))
    with shuffled(spark) as shuffle_metrics:
        state_rows = (
            job._still_open(ordered_df, segments_df, 0).where("NOT is_span").collect()
        )
    assert {row.t_ms for row in state_rows} == {998_000, 999_000}
    assert shuffle_metrics.rows < len(ping_rows) / 10


def test_pings_between_stops_are_compacted_before_shuffle(spark, store):
    job, (lon, lat) = trips.StopArrivals(
        store, build_straight_line_network(spark, ["m"])
    ), grid_position(20)
    pings_df = spark.range(20_000).selectExpr(
        "'m' AS monitor_id", f"{lon}D AS lon", f"{lat}D AS lat", "id * 1000 AS t_ms"
    )
    with shuffled(spark) as shuffle_metrics:
        job._settle(pings_df.union(pings_df), 0)
    assert shuffle_metrics.rows < 2000
    pending_df = DoubleBufferedTable(store, WAITING_PINGS).latest()
    assert_same_rows(
        pending_df.select("t_ms"),
        [(1000 * second,) for second in range(19_399, 20_000)],
    )


def test_duplicate_pings_do_not_affect_streaming_trips_even_in_short_sessions(
    spark, store
):
    tracks = {
        "short": [0, 1, 2],
        "shortest trip": [0, 1, 2, 1],
        "long": [0, 1, 2, 3, 4, 5, 4, 3, 2, 3],
    }
    rows = [
        (tracker, *grid_position(stop), 1000 * n)
        for tracker, track in tracks.items()
        for n, stop in enumerate(track)
    ]
    pings_df = spark.createDataFrame(
        rows * 5, "monitor_id string, lon double, lat double, t_ms bigint"
    ).coalesce(1)
    job = trips.StopArrivals(store, build_straight_line_network(spark, tracks))
    for batch_id, condition in enumerate(
        ["t_ms = 0", "t_ms IN (1000, 2000)", "t_ms > 2000"]
    ):
        job.process(
            FinalizedBatch(batch_id, pings_df.where(condition), 0, batch_id == 2)
        )
    expected = collect_rows(TripPlan(pings_df.distinct(), job.network).arrivals)
    assert {row[0] for row in expected} == {"shortest trip", "long"}
    assert_same_rows(job.result(), expected)
