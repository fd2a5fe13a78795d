"""Tests for model accuracy on held-out runs and on tracks with known ground truth."""

from collections import Counter
from datetime import timedelta
from itertools import combinations_with_replacement, pairwise
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stopwise.models import devices, lateness, progress, travel_time, viterbi
from stopwise.queries.models import DEFAULT_CUTOFF_MS as CUT_MS
from tests.bruteforce.basics import with_fields, groups
from tests.bruteforce.chain import LINK_KEY, TRIP_KEY
from tests.compare import assert_same_rows, collect_rows
from tests.town import (
    START,
    format_report_time,
    grid_position,
    build_straight_line_network,
)


def error_ratio(actual, predicted, baseline, power=1):
    """Return the ratio of the mean prediction error to the mean error of a constant baseline."""
    errors = (
        abs(y_true - y_pred) ** power
        for y_true, y_pred in zip(actual, predicted, strict=True)
    )
    return fmean(errors) / fmean(abs(y_true - baseline) ** power for y_true in actual)


def split_train_test(examples):
    return [row for row in examples if row.to_ms < CUT_MS], [
        row for row in examples if row.from_ms >= CUT_MS
    ]


def test_link_time_predictions_beat_median_baseline(sample):
    training, held_out = split_train_test(sample.chain.observed_runs)
    result = sample.query("predict_link_times")
    assert_same_rows(result.drop("predicted_ms"), held_out)
    actual, predicted = zip(
        *collect_rows(result.select("duration_ms", "predicted_ms")), strict=True
    )
    assert min(predicted) >= 0
    assert (
        error_ratio(actual, predicted, median(run.duration_ms for run in training))
        < 0.75
    )


def test_arrival_time_predictions_beat_median_baseline(sample):
    examples = []
    for arrivals in groups(
        [a for a in sample.chain.arrivals if a.source == "observed"], *TRIP_KEY
    ).values():
        for index, origin in enumerate(arrivals):
            for target in [
                later
                for later in arrivals[index + 1 :]
                if later.stop_seq == origin.stop_seq + 3
            ][:1]:
                times = {
                    "from_ms": origin.t_ms,
                    "to_ms": target.t_ms,
                    "actual_ms": target.t_ms - origin.t_ms,
                }
                examples.append(
                    with_fields(origin, target_stop=target.stop_name, **times)
                )
    training, held_out = split_train_test(examples)
    result = sample.query("predict_arrival_times")
    assert_same_rows(result.drop("predicted_ms"), held_out)
    actual, predicted = zip(
        *collect_rows(result.select("actual_ms", "predicted_ms")), strict=True
    )
    assert (
        error_ratio(
            actual, predicted, median(example.actual_ms for example in training)
        )
        < 0.75
    )


def test_lateness_probabilities_beat_base_rate(sample):
    training, held_out = split_train_test(sample.chain.observed_runs)
    baselines = {
        link: min(run.duration_ms for run in runs)
        for link, runs in groups(training, *LINK_KEY).items()
    }

    def label_runs(runs):
        matched = [
            with_fields(run, std_ms=baselines[link])
            for link in baselines
            for run in groups(runs, *LINK_KEY)[link]
        ]
        return [
            with_fields(run, late=run.duration_ms > 1.5 * run.std_ms) for run in matched
        ]

    result = sample.query("predict_late_runs")
    assert_same_rows(result.drop("probability"), label_runs(held_out))
    labels, probabilities = zip(
        *collect_rows(result.select("late", "probability")), strict=True
    )
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    assert (
        error_ratio(
            labels,
            probabilities,
            fmean(run.late for run in label_runs(training)),
            power=2,
        )
        < 0.85
    )


def test_predictions_do_not_leak_future_data(town, store):
    now_ms = CUT_MS + 30 * 60_000
    runs = town.plan.observed_runs
    stretches = travel_time.build_stretches(town.archive.network.stops, 1)
    delay = when(col("to_ms") > now_ms, 500_000).otherwise(0)
    delayed_runs = runs.withColumns(
        {name: col(name) + delay for name in ("to_ms", "duration_ms")}
    )

    def predict(examples):
        times = travel_time.backtest(examples, stretches, CUT_MS, store).where(
            f"from_ms <= {now_ms}"
        )
        probabilities = lateness.backtest(examples, 1.5, CUT_MS, store)
        return times.join(probabilities, [*TRIP_KEY, "run_no"], "left").select(
            *TRIP_KEY, "run_no", "predicted_ms", F.round("probability", 4)
        )

    expected = collect_rows(predict(runs))
    assert len(expected) > 20
    assert_same_rows(predict(delayed_runs), expected)


def test_stretch_without_history_falls_back_to_distance_based_estimate(town, store):
    runs = town.plan.observed_runs
    stretches = travel_time.build_stretches(town.archive.network.stops, 1)
    result = travel_time.backtest(
        runs.where(f"line_no != '10' OR from_ms >= {CUT_MS}"), stretches, CUT_MS, store
    )
    predicted = [
        time
        for (time,) in collect_rows(
            result.where("line_no = '10'").select("predicted_ms")
        )
    ]
    assert predicted and 45_000 < min(predicted) <= max(predicted) < 300_000


def test_links_form_four_compact_clusters(sample):
    rows = np.array(collect_rows(sample.query("cluster_links").drop(*LINK_KEY)))
    labels = rows[:, -1].astype(int)
    features = (rows[:, :-1] - rows[:, :-1].mean(0)) / rows[:, :-1].std(0)
    assert len(rows) > 100 and set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.65 * (features**2).sum()
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_exhaustive_search(seed):
    emission_scores = np.random.default_rng(seed).uniform(
        0, 3, (1 + seed % 5, 1 + seed % 7)
    )

    def score_path(path):
        skipped = sum(max(b - a - 1, 0) for a, b in pairwise(path))
        return emission_scores[list(path), range(len(path))].sum() - 0.5 * skipped

    best_score, path = viterbi.best_path(emission_scores, skip_cost=0.5)
    assert list(path) == sorted(path) and score_path(path) == pytest.approx(best_score)
    assert best_score == pytest.approx(
        max(
            map(
                score_path,
                combinations_with_replacement(
                    range(len(emission_scores)), emission_scores.shape[1]
                ),
            )
        )
    )


@pytest.mark.parametrize("seed", range(10))
def test_blockwise_viterbi_matches_full_sequence_decoding(seed):
    emission_scores = np.random.default_rng(seed).uniform(0, 3, (1 + seed, 40))
    blocks = np.array_split(emission_scores, 7, axis=1)
    matrices = [viterbi.block_matrix(block, 0.5) for block in blocks]
    subpaths = [
        viterbi.best_path(block, 0.5, ends)[1]
        for block, ends in zip(blocks, viterbi.block_ends(matrices))
    ]
    best_score, path = viterbi.best_path(emission_scores, 0.5)
    assert np.array_equal(np.concatenate(subpaths), path) and viterbi.chain_matrices(
        matrices
    ).max() == pytest.approx(best_score)


def infer_likely_stops(spark, pings):
    """Infer the most likely stop sequence of one trip on a straight route from (position, t_ms) pairs."""
    points = spark.createDataFrame(
        [("m", 0, "L", 1, *position, t_ms) for position, t_ms in pings],
        "monitor_id string, session_ms bigint, line_no string, trip_no int, lon double, lat double, t_ms bigint",
    )
    return progress.infer_stop_sequence(
        points, build_straight_line_network(spark, ["m"]).stops
    )


def test_all_stops_are_observed_despite_outliers_with_same_timestamp(spark):
    pings = [
        (grid_position(index + offset, offset), 60_000 * index)
        for index in range(6)
        for offset in (0, -9, 9)
    ]
    expected = [(index + 1, 60_000 * index, True) for index in range(6)]
    assert_same_rows(
        infer_likely_stops(spark, pings).select("stop_seq", "t_ms", "seen"), expected
    )


def test_splitting_long_trip_into_blocks_preserves_inferred_stops(spark, configure):
    positions = [0, 0.4, 1, 1.6] + [2, 2, 2, 0, 2, 5] * 40 + [2.4, 3.6, 4, 4.4, 5]
    pings = [
        (grid_position(position), 30_000 * n) for n, position in enumerate(positions)
    ]
    expected = collect_rows(infer_likely_stops(spark, pings))
    configure("spark.stopwise.maxGroupRows", 6)
    assert len(expected) == 6
    assert_same_rows(infer_likely_stops(spark, pings), expected)


def test_stop_inference_tolerates_backward_jump_and_missed_stop(spark):
    result = infer_likely_stops(
        spark,
        [
            (grid_position(position), 60_000 * n)
            for n, position in enumerate([0, 1, 2, 0, 2, 4, 5])
        ],
    )
    minutes = {1: 0, 2: 1, 3: 4, 4: 4.5, 5: 5, 6: 6}
    expected = [
        (0, seq, int(minute * 60_000), seq != 4) for seq, minute in minutes.items()
    ]
    assert_same_rows(result.select("direction", "stop_seq", "t_ms", "seen"), expected)


def test_stop_inference_agrees_with_strict_matching_and_recovers_more_trips(sample):
    result = sample.query("most_likely_stop_matching").select(
        *TRIP_KEY, "direction", "stop_seq", "t_ms"
    )
    inferred = {row[:-1]: row[-1] for row in collect_rows(result)}
    strict = groups(sample.chain.hits, *TRIP_KEY, "direction", "stop_seq")
    errors = [
        min(abs(hit.t_ms - inferred[key]) for hit in hits)
        for key, hits in strict.items()
        if key in inferred
    ]
    assert len(errors) > 0.95 * len(strict)
    assert fmean(error <= 60_000 for error in errors) > 0.9
    assert len({key[:3] for key in inferred}) > len({key[:3] for key in strict})


def test_route_shapes_capture_bends_between_stops(town):
    shape = (
        town.query("learn_route_shapes")
        .where("line_no = '1' AND direction = 0")
        .orderBy("point_no")
        .collect()
    )
    assert [point.point_no for point in shape] == list(range(1, len(shape) + 1))
    assert [point.stop_name for point in shape if point.stop_name] == [
        s.stop_name for s in town.chain.lists["1", 0]
    ]
    assert [point.lon for point in shape] == sorted(point.lon for point in shape)
    # Midway between two stops, the road in the town fixture is 0.0006 degrees north of the straight line.
    for from_seq in (2, 3, 4):
        lat_offset = (
            max(point.lat for point in shape if point.from_seq == from_seq)
            - grid_position(0)[1]
        )
        assert lat_offset == pytest.approx(0.0006, abs=0.00015)


def test_fleet_sharing_one_tracker_id_is_split_into_per_bus_tracks(sample):
    bus_by_record = {
        record.record_id: record.monitor_id
        for record in sample.chain.records
        if record.monitor_id
    }
    factory_id = Counter(bus_by_record.values()).most_common(1)[0][0]
    records = sample.archive.records.where(~col("monitor_id").isin("", factory_id))
    actual = devices.assign_device_tracks(
        records.withColumn("monitor_id", lit("shared"))
    ).collect()
    tracks = [
        Counter(bus_by_record[row.record_id].strip() for row in rows)
        for rows in groups(actual, "track_id").values()
    ]
    expected_pings = {
        (p.lon, p.lat, p.t_ms)
        for p in sample.chain.pings
        if p.cell and p.monitor_id != factory_id
    }
    assert {(row.lon, row.lat, row.t_ms) for row in actual} == expected_pings
    assert sum(max(track.values()) for track in tracks) > 0.95 * len(actual)
    assert sum(track.total() for track in tracks if track.total() >= 30) > 0.9 * len(
        actual
    )


def assign_track_ids(spark, reports):
    """Assign track IDs to (tracker ID, sequence number, second, position in stops along a street) reports."""
    records = spark.createDataFrame(
        [
            (
                record_id,
                tracker_id,
                seq,
                format_report_time(START + timedelta(seconds=second)),
                *map(str, grid_position(position)),
            )
            for record_id, (tracker_id, seq, second, position) in enumerate(reports)
        ],
        "record_id bigint, monitor_id string, data_sequence string, send_date string, lon string, lat string",
    )
    return devices.assign_device_tracks(records).select("record_id", "track_id")


def test_rarely_shared_id_is_split_even_for_nearby_stationary_buses(spark):
    shared_day = [
        ("id", str(n), 60 * n, position) for n in range(5) for position in (0, 0.3, 50)
    ]
    other_days = [
        ("id", str(n), 86_400 * day + 60 * n, 0)
        for day in range(1, 30)
        for n in range(5)
    ]
    expected = [0, 1, 2] * 5 + [
        record_id - record_id % 5 for record_id in range(15, 160)
    ]
    assert_same_rows(
        assign_track_ids(spark, shared_day + other_days), enumerate(expected)
    )


def test_tracks_span_missing_reports_and_counter_wraparound_but_not_ambiguous_matches(
    spark,
):
    west = [
        ("shared", "254", 0, 0),
        ("shared", "255", 20, 0.3),
        ("shared", "1", 59, 0.9),
    ]
    east = [("shared", "254", 0, 50), ("shared", "255", 20, 50.3)]
    ambiguous = [
        ("shared", "7", 0, 90),
        ("shared", "7", 1, 90),
        ("shared", "8", 20, 90),
        ("shared", "x", 30, 90),
    ]
    reports = [
        *west,
        *east,
        *ambiguous,
        west[1],
        ("alone", "1", 0, 0),
        ("alone", "2", 20, 0.3),
        (None, None, 0, 0),
    ]
    assert_same_rows(
        assign_track_ids(spark, reports), enumerate([0, 0, 0, 3, 3, 5, 6, 7, 8])
    )


def test_decoding_is_batched_and_matches_per_trip_results(monkeypatch):
    rng = np.random.default_rng(5)
    forward_calls = []
    original_forward = viterbi._forward
    positions = [
        np.sort(rng.uniform(0, 5, 1 + index % 9)) + 900 * (index == 7)
        for index in range(60)
    ]
    tracks = pa.array(
        [
            [
                dict(zip(("lon", "lat"), grid_position(p)), t_ms=n)
                for n, p in enumerate(trip)
            ]
            for trip in positions
        ]
    )
    stop_lists = pa.array(
        [
            [dict(zip(("lng", "lat"), grid_position(p))) for p in range(num_stops)]
            for num_stops in (1, 4, 6, 6) * 15
        ]
    )
    ends = pa.array([None, None, None, [1, 8]] * 15)
    expected = [
        progress._decode_paths(
            *(array.slice(n, 1) for array in (tracks, stop_lists, ends))
        )[0].as_py()
        for n in range(60)
    ]
    monkeypatch.setattr(
        viterbi,
        "_forward",
        lambda *args: forward_calls.append(1) or original_forward(*args),
    )
    assert progress._decode_paths(tracks, stop_lists, ends).to_pylist() == expected
    assert len(forward_calls) == 3 and expected[7]["stays"] == []
