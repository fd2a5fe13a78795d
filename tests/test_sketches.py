"""Compare sketch estimates with exact values, on the town fixture and on groups large enough to be compressed."""

import math
from collections import Counter

from stopwise.analytics import sketches
from tests.bruteforce.basics import day_of, with_fields, groups
from tests.bruteforce.chain import LINK_KEY
from tests.compare import collect_rows


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values, count = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * count)
    high = math.ceil((quantile + rank_error) * count) + 1
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


def test_approx_link_time_quantiles(town):
    runs_by_link = groups(town.chain.runs, *LINK_KEY)
    rows = collect_rows(town.query("approx_link_time_quantiles"))
    assert len(rows) == len(runs_by_link)
    for *link, num_runs, min_ms, max_ms, p50, p90, p99 in rows:
        durations = [run.duration_ms for run in runs_by_link[tuple(link)]]
        assert (num_runs, min_ms, max_ms) == (
            len(durations),
            min(durations),
            max(durations),
        )
        for estimate, quantile in ((p50, 0.5), (p90, 0.9), (p99, 0.99)):
            assert_near_rank(estimate, durations, quantile, 0.02)


def test_link_time_sketches_have_bounded_size_and_merge_across_dates(spark):
    count = 300_000
    link_exprs = (f"'x' AS {name}" for name in LINK_KEY)
    runs = spark.range(count).selectExpr(
        *link_exprs, "id * 1000 AS to_ms", "id * id % 999983 AS duration_ms"
    )
    daily_sketches = sketches.build_link_time_sketches(runs)
    assert daily_sketches.selectExpr("max(length(sketch))").first()[0] < 25_000
    result = sketches.estimate_link_time_quantiles(daily_sketches).first()
    for estimate, quantile in (
        (result.p50_ms, 0.5),
        (result.p90_ms, 0.9),
        (result.p99_ms, 0.99),
    ):
        assert_near_rank(
            estimate, [n * n % 999983 for n in range(count)], quantile, 0.02
        )


def test_approx_distinct_trackers_per_cell(town):
    pings_by_cell = groups([ping for ping in town.chain.pings if ping.cell], "cell")
    rows = collect_rows(town.query("approx_cell_trackers"))
    assert len(rows) == len(pings_by_cell)
    for cell, num_pings, num_dates, num_trackers in rows:
        assert (num_pings, num_dates) == (
            len(pings_by_cell[cell,]),
            len({day_of(ping.t_ms) for ping in pings_by_cell[cell,]}),
        )
        assert (
            abs(num_trackers - len({ping.monitor_id for ping in pings_by_cell[cell,]}))
            <= 1
        )


def test_tracker_count_deduplicates_across_dates(spark):
    pings = spark.range(300_000).selectExpr(
        "string(id % 70000) AS monitor_id",
        "121.47D AS lon",
        "31.23D AS lat",
        "id * 1000 AS t_ms",
    )
    result = sketches.estimate_trackers_per_cell(
        sketches.build_cell_tracker_sketches(pings, 100)
    ).first()
    assert result.dates == 4 and abs(result.trackers - 70_000) < 0.05 * 70_000


def test_approx_report_lag_quantiles(sample):
    pings = [
        with_fields(ping, hour_ms=ping.received_at // 3_600_000 * 3_600_000)
        for ping in sample.chain.pings
    ]
    pings_by_hour = groups(pings, "hour_ms")
    rows = collect_rows(sample.query("approx_report_lag"))
    assert len(rows) == len(pings_by_hour)
    for hour_ms, count, *estimates in rows:
        lags = [ping.received_at - ping.t_ms for ping in pings_by_hour[hour_ms,]]
        assert count == len(lags)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, lags, quantile, 0.002)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    def make_tracker_id(n):
        return (
            "shared"
            if n % 3 == 0
            else "busy" if n % 90 == 1 else "calm" if n % 210 == 2 else str(n)
        )

    id_expr = """CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 90 = 1 THEN 'busy' WHEN id % 210 = 2 THEN 'calm'
        ELSE string(id) END"""
    total = 200_000
    missing_ids = spark.createDataFrame([("",), (None,)] * 5000, "monitor_id string")
    rows = collect_rows(
        sketches.find_heavy_hitter_trackers(
            missing_ids.union(spark.range(total).selectExpr(id_expr))
        )
    )
    counts = Counter(map(make_tracker_id, range(total)))
    assert {name for name, _, _ in rows} == {"shared", "busy"}
    assert all(
        abs(estimate - counts[name]) <= total / 200 and actual_total == total
        for name, estimate, actual_total in rows
    )
