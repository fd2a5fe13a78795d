"""Expected results for each query, computed with a brute-force :class:`ReferencePipeline` and named after the query."""

import heapq
import math
import re
import statistics
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, permutations
from types import SimpleNamespace as Row

from stopwise.sources.schemas import JSON_MEMBERS
from tests.bruteforce.basics import (
    DAY_MS,
    nearest_rank_percentile,
    centre_of,
    closest_point,
    components,
    day_of,
    distinct,
    with_fields,
    groups,
    hour_of,
    parse_timestamp_ms,
    parse_json_object,
    mean,
    mesh_box,
    mesh_of,
    parse_number,
    is_on_grid,
    ping_order,
    vincenty,
)
from tests.bruteforce.chain import (
    DRIVE_KEY,
    LINK_KEY,
    TRIP_KEY,
    ReferencePipeline,
    aggregate_link_delays,
    is_usable,
    scan_signs,
)


def _get_tracks(chain):
    located = sorted((ping for ping in chain.pings if ping.cell), key=ping_order)
    return groups(distinct(located, "monitor_id", "t_ms", "lon", "lat"), "monitor_id")


def _get_stationary_pings(chain):
    return [
        ping
        for ping in distinct(chain.pings, "record_id")
        if ping.cell and parse_number(ping.speed) == 0
    ]


def _with_standard_time(runs):
    min_durations = {
        link: min(run.duration_ms for run in group)
        for link, group in groups(runs, *LINK_KEY).items()
    }
    return [
        with_fields(run, std_ms=min_durations[run.line_no, run.from_stop, run.to_stop])
        for run in runs
    ]


def clean_pings(chain):
    return chain.pings


def ping_cells(chain):
    return [
        with_fields(ping, mesh=mesh_of(ping.lon, ping.lat) if ping.cell else None)
        for ping in chain.pings
    ]


def mesh_coverage(chain):
    for (mesh,), pings in groups(ping_cells(chain), "mesh").items():
        if mesh is not None:
            west, south, columns, rows = mesh_box(mesh)
            counts = (
                len(pings),
                len({p.monitor_id for p in pings}),
                len({p.cell for p in pings}),
            )
            yield mesh, west, west + 1 / 8, south, south + 1 / 12, columns, rows, *counts


def ping_steps(chain):
    for track in _get_tracks(chain).values():
        for a, b in pairwise(track):
            if (elapsed := b.t_ms - a.t_ms) <= 3_600_000:
                metres = vincenty(a.lon, a.lat, b.lon, b.lat)
                kmh = 3600 * metres / elapsed if elapsed else None
                yield with_fields(
                    b,
                    elapsed_ms=elapsed,
                    metres=metres,
                    kmh=kmh,
                    is_jump=kmh is None or kmh > 120,
                )


def quarantine_ping_lines(chain):
    return [line for line in chain.lines if line.reason]


def line_stop_lists(chain):
    for key, stops in chain.lists.items():
        yield *key, len(stops), [
            (s.stop_seq, s.stop_name, s.lng, s.lat, s.cell) for s in stops
        ]


def vehicle_lines(chain):
    for (monitor_id,), buses in chain.fleet.items():
        yield monitor_id, chain.line_of[monitor_id], len(
            {bus.line_no for bus in buses}
        ), len(buses)


def line_terminals(chain):
    for line, stops in chain.main_list.items():
        first, last = stops[0], stops[-1]
        yield line, first.direction, first.stop_name, first.lng, first.lat, last.stop_name, last.lng, last.lat


def line_links(chain):
    pairs = (
        pair for _, stops in sorted(chain.lists.items()) for pair in pairwise(stops)
    )
    names = {(a.line_no, a.cell, b.cell): (a.stop_name, b.stop_name) for a, b in pairs}
    return [(*link, *pair) for link, pair in names.items()]


def line_cells(chain):
    line_counts = Counter(cell for _, cell in chain.cells)
    return [
        (*key, sorted({s.stop_name for s in stops}), line_counts[key[1]])
        for key, stops in chain.cells.items()
    ]


def build_network_model(chain):
    tracker_counts = Counter(chain.line_of.values())
    cell_counts = Counter(line for line, _ in chain.cells)
    for line in {line for line, _ in chain.lists} | set(tracker_counts):
        stop_lists = {
            direction: stops
            for (line_no, direction), stops in chain.lists.items()
            if line_no == line
        }
        terminal = (
            chain.main_list[line][-1].stop_name if line in chain.main_list else None
        )
        is_ready = (
            terminal is not None and cell_counts[line] > 0 and tracker_counts[line] > 0
        )
        yield line, sorted(stop_lists), sum(map(len, stop_lists.values())), cell_counts[
            line
        ], tracker_counts[line], terminal, is_ready


def vehicle_sessions(chain):
    return [
        (s.monitor_id, s.session_ms, s.pings[-1].t_ms, len(s.pings))
        for s in chain.sessions
    ]


def stop_visits(chain):
    return [visit for _, visits in chain.visits for visit in visits]


def directional_trips(chain):
    return chain.trips


def sliding_trips(chain):
    return chain.cut(sliding=True)


def open_trips(chain):
    for session, visits in chain.visits:
        emitted, direction, start = scan_signs([visit.sign for visit in visits])
        if start:
            bounds = start, len(visits), visits[start - 1].t_ms, visits[-1].t_ms
            yield session.monitor_id, session.session_ms, session.line_no, direction, *bounds, len(
                emitted
            )


def open_trip_arrivals(chain):
    return chain.unfinished.arrivals


def driven_trips(chain):
    return chain.drives


def driven_calls(chain):
    return chain.calls


def trip_points(chain):
    return [
        with_fields(
            p, **vars(trip), point_no=n, at_stop=(trip.line_no, p.cell) in chain.cells
        )
        for trip in chain.trips
        for n, p in enumerate(trip.pings, 1)
    ]


def trip_stop_hits(chain):
    return chain.hits


def stop_arrivals(chain):
    return chain.arrivals


def link_runs(chain):
    return chain.runs


def stop_events(chain):
    return chain.events


def stop_headways(chain):
    return chain.headways


def link_delay_hourly(chain):
    return aggregate_link_delays(chain.runs)


def resample_pings(chain):
    for session in chain.sessions:
        for pair_no, (p, q) in enumerate(pairwise(session.pings), 1):
            seconds = (q.t_ms - p.t_ms) // 1000
            num_steps = seconds // 5 + 1
            for step in range(num_steps):
                position = p.lon + step / num_steps * (
                    q.lon - p.lon
                ), p.lat + step / num_steps * (q.lat - p.lat)
                yield p.monitor_id, session.session_ms, pair_no, step, p.t_ms + step * (
                    seconds // num_steps
                ) * 1000, *position


def snap_pings_to_links(chain):
    segments = defaultdict(list)
    for (line, _), stops in sorted(chain.lists.items()):
        segments[line] += pairwise(stops)
    for (monitor_id,), track in _get_tracks(chain).items():
        line = chain.line_of.get(monitor_id)
        for ping in track if segments[line] else []:
            candidates = [
                (*closest_point(ping.lon, ping.lat, a.lng, a.lat, b.lng, b.lat), a)
                for a, b in segments[line]
            ]
            min_distance = min(candidate[0] for candidate in candidates)
            _, lon, lat, start = next(
                candidate
                for candidate in candidates
                if candidate[0] <= min_distance + 1e-12
            )
            segment = dict(
                line_no=line, direction=start.direction, from_seq=start.stop_seq
            )
            yield with_fields(ping, **segment, snap_lon=lon, snap_lat=lat)


def simplify_trip_paths(chain):
    for points in groups(
        [point for point in trip_points(chain) if point.cell], *TRIP_KEY
    ).values():
        retained_indices, spans = {0, len(points) - 1}, [(0, len(points) - 1)]
        while spans:
            first, last = spans.pop()
            a, b = points[first], points[last]
            distances = [
                closest_point(p.lon, p.lat, a.lon, a.lat, b.lon, b.lat)[0]
                for p in points[first + 1 : last]
            ]
            max_distance = max(distances, default=0)
            split_offset = next(
                (
                    i
                    for i, distance in enumerate(distances)
                    if distance >= max_distance - 1e-12
                ),
                None,
            )
            if split_offset is not None and distances[split_offset] > 0.00025:
                retained_indices.add(first + 1 + split_offset)
                spans += [
                    (first, first + 1 + split_offset),
                    (first + 1 + split_offset, last),
                ]
        yield from (points[index] for index in retained_indices)


def observed_link_delays_daily(chain):
    return aggregate_link_delays(chain.observed_runs, "service_date")


def delay_factor_sweep(chain):
    for (line,), runs in groups(_with_standard_time(chain.runs), "line_no").items():
        for percent in (110, 125, 150, 200, 300):
            late_count = sum(
                100 * run.duration_ms > percent * run.std_ms for run in runs
            )
            yield line, percent, len(runs), late_count, late_count / len(runs)


def delay_rollup(chain):
    levels = {
        "line_hour": ("line_no", "hour"),
        "line": ("line_no",),
        "hour": ("hour",),
        "network": (),
    }
    for level, group_cols in levels.items():
        for key, runs in groups(_with_standard_time(chain.runs), *group_cols).items():
            group = dict(zip(group_cols, key, strict=True))
            late_count = sum(r.duration_ms > 1.5 * r.std_ms for r in runs)
            delay_ms = sum(run.duration_ms - run.std_ms for run in runs)
            yield level, group.get("line_no"), group.get("hour"), len(
                runs
            ), late_count, late_count / len(runs), delay_ms


def worst_links(chain):
    for (day,), runs in groups(_with_standard_time(chain.runs), "service_date").items():
        by_link = groups(runs, *LINK_KEY)
        links = [
            (sum(r.std_ms - r.duration_ms for r in group), link, len(group))
            for link, group in by_link.items()
        ]
        for rank, (negated_delay_ms, link, count) in enumerate(sorted(links)[:20], 1):
            yield day, rank, *link, count, -negated_delay_ms


def link_time_percentiles(chain):
    for link, runs in groups(chain.observed_runs, *LINK_KEY).items():
        durations = [run.duration_ms for run in runs]
        p50, p85, p95 = (
            nearest_rank_percentile(durations, percent) for percent in (50, 85, 95)
        )
        yield *link, len(durations), min(durations), p50, p85, p95, max(durations), (
            (p95 - p50) / p50 if p50 else None
        )


def link_speeds(chain):
    hourly = groups(chain.observed_runs, "line_no", "direction", "from_seq", "hour")
    for (line, direction, seq, hour), runs in hourly.items():
        a, b = (
            stop
            for stop in chain.lists[line, direction]
            if stop.stop_seq in (seq, seq + 1)
        )
        length = vincenty(a.lng, a.lat, b.lng, b.lat)
        total_ms = sum(run.duration_ms for run in runs)
        yield line, direction, seq, hour, length, len(runs), total_ms, (
            3600 * length * len(runs) / total_ms if total_ms else None
        )


def link_incidents(chain):
    for runs in groups(chain.observed_runs, *LINK_KEY).values():
        median = nearest_rank_percentile([run.duration_ms for run in runs], 50)
        median_abs_deviation = nearest_rank_percentile(
            [abs(run.duration_ms - median) for run in runs], 50
        )
        for run in runs:
            if len(runs) >= 10 and run.duration_ms - median > max(
                120_000, 5 * median_abs_deviation
            ):
                yield with_fields(run, median_ms=median, spread_ms=median_abs_deviation)


def headway_regularity(chain):
    dated = [with_fields(h, day=day_of(h.arrival_ms)) for h in chain.headways]
    same_day = [h for h in dated if h.day == day_of(h.arrival_ms + h.wait_ms)]
    for key, rows in groups(
        same_day, "line_no", "prev_stop", "stop_name", "day"
    ).items():
        waits = [row.wait_ms for row in rows]
        coeff_of_variation = (
            statistics.pstdev(waits) / mean(waits) if any(waits) else None
        )
        expected_wait = (
            sum(wait**2 for wait in waits) / (2 * sum(waits)) if any(waits) else None
        )
        yield *key, len(waits), mean(waits), max(
            waits
        ), coeff_of_variation, expected_wait


def bus_bunching(chain):
    observed = [arrival for arrival in chain.arrivals if arrival.source == "observed"]
    observed.sort(
        key=lambda a: (a.t_ms, a.monitor_id, a.session_ms, a.trip_no, a.arrival_no)
    )
    for arrivals in groups(observed, "line_no", "direction", "stop_seq").values():
        for a, b in pairwise(arrivals):
            if a.monitor_id != b.monitor_id and b.t_ms - a.t_ms <= 60_000:
                yield with_fields(b, leader_id=a.monitor_id, gap_ms=b.t_ms - a.t_ms)


def corridor_headways(chain):
    for key, runs in groups(chain.runs, "from_stop", "to_stop", "service_date").items():
        if len(lines := sorted({run.line_no for run in runs})) > 1:
            headways = [b - a for a, b in pairwise(sorted(run.to_ms for run in runs))]
            yield *key, lines, len(runs), mean(headways), max(headways)


def transfer_waits(chain):
    for (stop,), arrivals in groups(chain.arrivals, "stop_name").items():
        times = {
            line: sorted(a.t_ms for a in group)
            for (line,), group in groups(arrivals, "line_no").items()
        }
        for from_line, to_line in permutations(times, 2):
            connections = [*times[to_line], math.inf]
            waits = [
                wait
                for t in times[from_line]
                if (wait := connections[bisect_left(connections, t)] - t) <= 1_800_000
            ]
            yield stop, from_line, to_line, len(times[from_line]), len(waits), mean(
                waits
            )


def stop_dwell_times(chain):
    dwells = defaultdict(list)
    for session in chain.sessions:
        for cell, cell_pings in groupby(session.pings, lambda ping: ping.cell):
            if (session.line_no, cell) in chain.cells:
                times = [ping.t_ms for ping in cell_pings]
                dwells[session.line_no, cell].append(times[-1] - times[0])
    terminal_cells = {
        (stop.line_no, stop.cell)
        for stops in chain.lists.values()
        for stop in (stops[0], stops[-1])
    }
    return [
        (*key, len(times), mean(times), max(times), key in terminal_cells)
        for key, times in dwells.items()
    ]


def trip_run_times(chain):
    trips = []
    for arrivals in groups(chain.arrivals, *TRIP_KEY).values():
        times, first = [arrival.t_ms for arrival in arrivals], arrivals[0]
        complete = {a.stop_seq for a in arrivals} == {
            s.stop_seq for s in chain.lists[first.line_no, first.direction]
        }
        trips.append(
            with_fields(
                first,
                hour=hour_of(min(times)),
                running=max(times) - min(times),
                complete=complete,
            )
        )
    for key, group in groups(trips, "line_no", "direction", "hour").items():
        times = [trip.running for trip in group if trip.complete]
        yield *key, len(group), len(times), min(times, default=None), mean(times), max(
            times, default=None
        )


def buses_in_service(chain):
    active_trips = [
        with_fields(trip, mark=sample_ms)
        for trip in chain.trips
        for sample_ms in range(trip.start_ms // 900_000 * 900_000, trip.end_ms, 900_000)
        if sample_ms >= trip.start_ms
    ]
    for key, trips in groups(active_trips, "line_no", "mark").items():
        directions = [trip.direction for trip in trips]
        yield *key, len({trip.monitor_id for trip in trips}), directions.count(
            0
        ), directions.count(1)


def vehicle_daily_mileage(chain):
    dated = [with_fields(step, day=day_of(step.t_ms)) for step in ping_steps(chain)]
    for (monitor_id, day), steps in groups(dated, "monitor_id", "day").items():
        valid_steps = [step for step in steps if not step.is_jump]
        totals = sum(step.metres for step in valid_steps) / 1000, sum(
            step.elapsed_ms for step in valid_steps
        )
        yield monitor_id, day, chain.line_of.get(monitor_id), len(steps), len(
            steps
        ) - len(valid_steps), *totals


def off_route_episodes(chain):
    for (monitor_id,), rows in groups(snap_pings_to_links(chain), "monitor_id").items():
        episodes = [[]]
        for row in rows:
            offset = vincenty(row.lon, row.lat, row.snap_lon, row.snap_lat)
            if offset <= 150 or (
                episodes[-1] and row.t_ms - episodes[-1][-1][0] > 3_600_000
            ):
                episodes.append([])
            if offset > 150:
                episodes[-1].append((row.t_ms, offset))
        for n, episode in enumerate(
            [episode for episode in episodes if len(episode) >= 4], 1
        ):
            times, offsets = zip(*episode, strict=True)
            yield monitor_id, n, rows[0].line_no, times[0], times[-1], len(
                episode
            ), max(offsets)


def cell_speed_map(chain):
    readings = [
        with_fields(p, kmh=parse_number(p.speed), hour=hour_of(p.t_ms))
        for p in distinct(chain.pings, "record_id")
    ]
    valid = [
        p
        for p in readings
        if p.cell and p.validate_flag == "A" and p.kmh is not None and 0 <= p.kmh <= 120
    ]
    for key, pings in groups(valid, "cell", "hour").items():
        tracker_count = len({ping.monitor_id for ping in pings})
        yield *key, len(pings), tracker_count, mean(p.kmh for p in pings), mean(
            p.kmh == 0 for p in pings
        )


def match_quality(chain):
    methods = {
        key: hits[0].method for key, hits in groups(chain.hits, *TRIP_KEY).items()
    }
    runs_by_trip = groups(chain.runs, *TRIP_KEY)
    for (line,), trips in groups(chain.trips, "line_no").items():
        keys = list(groups(trips, *TRIP_KEY))
        counts = [
            sum(methods.get(key) == method for key in keys)
            for method in ("direct", "reversed", "single", None)
        ]
        without_runs = sum(key in methods and key not in runs_by_trip for key in keys)
        yield line, len(keys), *counts, without_runs, counts[3] / len(keys)


def ping_funnel(chain):
    matched_trips = groups(chain.hits, *TRIP_KEY)
    in_trip = {id(ping) for trip in chain.trips for ping in trip.pings}
    matched = {
        id(p)
        for t in chain.trips
        if (t.monitor_id, t.session_ms, t.trip_no) in matched_trips
        for p in t.pings
    }
    in_session = {id(ping) for session in chain.sessions for ping in session.pings}
    counts = Counter(invalid=len(chain.records) - len(chain.pings))
    for ping in chain.pings:
        line = chain.line_of.get(ping.monitor_id)
        drop_conditions = {
            "short_session": id(ping) not in in_session,
            "no_line": line is None,
            "no_terminal": line not in chain.main_list,
            "outside_trip": id(ping) not in in_trip,
            "unmatched": id(ping) not in matched,
        }
        counts[
            next(
                (outcome for outcome, applies in drop_conditions.items() if applies),
                "matched",
            )
        ] += 1
    outcomes = "invalid short_session no_line no_terminal outside_trip unmatched matched".split()
    return [
        (stage, outcome, counts[outcome]) for stage, outcome in enumerate(outcomes, 1)
    ]


def stop_table_audit(chain):
    issue_counts = Counter()
    for stop in chain.tables["bus_stops"]:
        issue_counts[
            stop.line_no, "repeated_seq" if is_usable(stop) else "unusable_row"
        ] += 1
    for (line, _), stops in chain.lists.items():
        issue_counts[line, "repeated_seq"] -= len(stops)
        issue_counts[line, "seq_gap"] += sum(
            b.stop_seq - a.stop_seq > 1 for a, b in pairwise(stops)
        )
        issue_counts[line, "hidden_stop"] += len(stops) - len(
            {stop.cell for stop in stops}
        )
        issue_counts[line, "repeated_name"] += sum(
            a.stop_name == b.stop_name for a, b in pairwise(stops)
        )
        issue_counts[line, "single_stop"] += len(stops) == 1
        issue_counts[line, "no_terminal"] = int(line not in chain.main_list)
    lines_with_stops = {line for line, _ in chain.lists}
    issue_counts.update(
        (line, "no_stops")
        for line in chain.line_of.values()
        if line not in lines_with_stops
    )
    return [
        (line, issue, count)
        for (line, issue), count in issue_counts.items()
        if count and line is not None
    ]


def cell_size_sweep(chain):
    for size in (50, 100, 200):
        pipeline = ReferencePipeline(chain.tables, chain.pings, size)
        observed_count = sum(
            arrival.source == "observed" for arrival in pipeline.arrivals
        )
        counts = (
            len(stop_visits(pipeline)),
            len(pipeline.trips),
            len(groups(pipeline.hits, *TRIP_KEY)),
        )
        yield size, *counts, observed_count, len(
            pipeline.arrivals
        ) - observed_count, len(pipeline.runs)


def stop_detection_rates(chain):
    counts = Counter(
        (a.line_no, a.direction, a.stop_seq, a.source) for a in chain.arrivals
    )
    for stop in chain.stops:
        key = stop.line_no, stop.direction, stop.stop_seq
        observed, filled, head, tail = (
            counts[*key, source] for source in ("observed", "filled", "head", "tail")
        )
        total = observed + filled + head + tail
        yield *key, stop.stop_name, observed, filled, head + tail, (
            observed / total if total else None
        )


def stop_position_drift(chain):
    stationary_by_line = groups(
        [
            with_fields(p, line_no=chain.line_of.get(p.monitor_id))
            for p in _get_stationary_pings(chain)
        ],
        "line_no",
    )
    for stop in chain.stops:
        candidates = [
            p
            for p in stationary_by_line[stop.line_no,]
            if abs(p.lat - stop.lat) < 0.002
        ]
        if (
            len(
                nearby := [
                    p
                    for p in candidates
                    if vincenty(p.lon, p.lat, stop.lng, stop.lat) <= 150
                ]
            )
            >= 5
        ):
            median_position = nearest_rank_percentile(
                [p.lon for p in nearby], 50
            ), nearest_rank_percentile([p.lat for p in nearby], 50)
            yield stop.line_no, stop.direction, stop.stop_seq, len(
                nearby
            ), *median_position, vincenty(stop.lng, stop.lat, *median_position)


def tracker_health(chain):
    dated = [
        with_fields(record, day=day_of(record.received_at))
        for record in chain.records
        if record.monitor_id
    ]
    for key, rows in groups(dated, "monitor_id", "day").items():
        records = distinct(rows, "record_id")
        valid = [record for record in records if not record.reason]
        off_grid_count = sum(not (60 <= r.lon < 160 and 0 <= r.lat < 90) for r in valid)
        lags = [record.received_at - record.t_ms for record in valid]
        counts = (
            len(records) - len(valid),
            off_grid_count,
            len(valid) - len(set(map(ping_order, valid))),
        )
        yield *key, len(rows), len(records), *counts, sum(
            lag > 600_000 for lag in lags
        ), sum(lag < 0 for lag in lags)


def infer_vehicle_lines(chain):
    cells_by_line = defaultdict(set)
    for line, cell in chain.cells:
        cells_by_line[line].add(cell)
    stop_cells = {cell for _, cell in chain.cells}
    dated = [
        with_fields(ping, day=day_of(ping.t_ms))
        for ping in chain.pings
        if ping.cell in stop_cells
    ]
    for (monitor_id, day), pings in groups(dated, "monitor_id", "day").items():
        visited, assigned_line = {ping.cell for ping in pings}, chain.line_of.get(
            monitor_id
        )
        negated_jaccard, line = min(
            (-len(visited & cells) / len(visited | cells), line)
            for line, cells in cells_by_line.items()
        )
        yield monitor_id, day, line, -negated_jaccard, len(
            visited & cells_by_line[line]
        ), assigned_line, line == assigned_line


def _get_valid_assignment_changes(chain):
    valid = [
        c
        for c in chain.tables["assignment_changes"]
        if c.monitor_id and c.effective_at is not None
    ]
    return sorted(valid, key=lambda change: (change.effective_at, change.change_id))


def merge_assignment_changes(chain):
    assignments = {
        monitor_id: (line, None) for monitor_id, line in chain.line_of.items()
    }
    assignments.update(
        {
            change.monitor_id: (change.line_no, change.change_id)
            for change in _get_valid_assignment_changes(chain)
        }
    )
    return [
        (monitor_id, *row)
        for monitor_id, row in assignments.items()
        if row[0] is not None
    ]


def ping_assignments_as_of(chain):
    changes = groups(_get_valid_assignment_changes(chain), "monitor_id")
    for ping in chain.pings:
        initial = Row(change_id=None, line_no=chain.line_of.get(ping.monitor_id))
        effective = [
            initial,
            *(
                change
                for change in changes[ping.monitor_id,]
                if change.effective_at <= ping.t_ms
            ),
        ][-1]
        yield ping.record_id, ping.monitor_id, ping.t_ms, effective.change_id, effective.line_no


def _get_lines_by_stop(chain):
    return {
        name: {stop.line_no for stop in stops}
        for (name,), stops in groups(chain.stops, "stop_name").items()
    }


def walking_transfers(chain):
    min_distances = {}
    lines = _get_lines_by_stop(chain)
    for (a, *coords_a), (b, *coords_b) in combinations(
        sorted({(s.stop_name, s.lng, s.lat) for s in chain.stops}), 2
    ):
        if (
            a != b
            and abs(coords_a[1] - coords_b[1]) < 0.004
            and (metres := vincenty(*coords_a, *coords_b)) <= 400
        ):
            min_distances[a, b] = min(metres, min_distances.get((a, b), math.inf))
    return [
        (a, b, metres, bool(lines[a] & lines[b]))
        for (a, b), metres in min_distances.items()
    ]


def network_components(chain):
    lines = _get_lines_by_stop(chain)
    edges = [
        (stops[0].stop_name, stop.stop_name)
        for stops in groups(chain.stops, "line_no").values()
        for stop in stops
    ]
    for names in components(lines, edges):
        hub = min(names, key=lambda name: (-len(lines[name]), name))
        line_count = len(set().union(*(lines[name] for name in names)))
        yield from (
            (name, len(lines[name]), hub, len(names), line_count) for name in names
        )


def _find_shortest_paths_from_hubs(chain, edges):
    """Run Dijkstra's algorithm on (cost, hops) from all hubs at once, since each is in a separate component."""
    stops = list(network_components(chain))
    shortest = {}
    queue = sorted({(0, 0, hub) for _, _, hub, _, _ in stops})
    while queue:
        cost, hops, name = heapq.heappop(queue)
        if name not in shortest:
            shortest[name] = cost, hops
            for neighbour, weight in edges[name]:
                heapq.heappush(queue, (cost + weight, hops + 1, neighbour))
    return [
        (name, hub, *shortest.get(name, (None, None))) for name, _, hub, _, _ in stops
    ]


def fewest_rides_from_hub(chain):
    edges = defaultdict(set)
    for stops in chain.lists.values():
        for a, b in combinations(stops, 2):
            edges[a.stop_name].add((b.stop_name, 1))
    return [row[:3] for row in _find_shortest_paths_from_hubs(chain, edges)]


def hub_travel_times(chain):
    edges = defaultdict(set)
    for (start, end), runs in groups(chain.runs, "from_stop", "to_stop").items():
        edges[start].add(
            (end, nearest_rank_percentile([run.duration_ms for run in runs], 50))
        )
    return _find_shortest_paths_from_hubs(chain, edges)


def hub_journey_times(chain):
    hub_by_stop = {name: hub for name, _, hub, _, _ in network_components(chain)}
    for (day,), calls in groups(
        [with_fields(a, day=a.arrive_ms // DAY_MS * DAY_MS) for a in chain.calls], "day"
    ).items():
        start = day + 8 * 3_600_000
        earliest = {
            call.stop_name: (start, 0)
            for call in calls
            if hub_by_stop[call.stop_name] == call.stop_name
        }
        rides = [
            ride
            for trip in groups(calls, *DRIVE_KEY).values()
            for ride in combinations(trip, 2)
        ]
        previous, ride_no = None, 0
        while previous != earliest:
            previous, ride_no = dict(earliest), ride_no + 1
            for boarding, alighting in rides:
                if (
                    boarding.stop_name in previous
                    and previous[boarding.stop_name][0] <= boarding.depart_ms
                ):
                    earliest[alighting.stop_name] = min(
                        earliest.get(alighting.stop_name, (math.inf, 0)),
                        (alighting.arrive_ms, ride_no),
                    )
        yield from (
            (day_of(day), name, hub_by_stop[name], t_ms - start, count)
            for name, (t_ms, count) in earliest.items()
        )


def bus_overtakes(chain):
    for runs in groups(
        chain.observed_runs, "line_no", "direction", "from_seq"
    ).values():
        for run in runs:
            if overtaken := [
                (r.to_ms, r.monitor_id)
                for r in runs
                if r.from_ms < run.from_ms and r.to_ms > run.to_ms
            ]:
                yield with_fields(
                    run,
                    overtaken_id=max(overtaken)[1],
                    lead_ms=max(overtaken)[0] - run.to_ms,
                )


def gap_sensitivity(chain):
    sorted_runs = sorted(
        chain.observed_runs, key=lambda run: (run.from_ms, run.duration_ms)
    )
    for link, runs in groups(
        sorted_runs, "line_no", "direction", "from_seq", "from_stop", "to_stop"
    ).items():
        samples = [
            (run.from_ms - leader.from_ms, run.duration_ms)
            for leader, run in pairwise(runs)
        ]
        samples = [sample for sample in samples if sample[0] <= 3_600_000]
        if len(samples) >= 10:
            headways, durations = zip(*samples, strict=True)
            slope = (
                statistics.linear_regression(headways, durations).slope * 60_000
                if len(set(headways)) > 1
                else None
            )
            correlation = (
                statistics.correlation(headways, durations)
                if len(set(headways)) > 1 < len(set(durations))
                else None
            )
            yield *link, len(samples), mean(headways), slope, correlation


def congestion_episodes(chain):
    sorted_runs = sorted(
        chain.observed_runs, key=lambda run: (run.from_ms, run.to_ms, run.monitor_id)
    )
    for segment, runs in groups(sorted_runs, "from_stop", "to_stop").items():
        median, episodes = nearest_rank_percentile(
            [run.duration_ms for run in runs], 50
        ), [[]]
        for run in runs:
            if run.duration_ms <= 1.5 * median:
                episodes.append([])
            elif episodes[-1] and run.from_ms - episodes[-1][-1].from_ms > 1_800_000:
                episodes.append([run])
            else:
                episodes[-1].append(run)
        for slow_runs in episodes:
            if (bus_count := len({run.monitor_id for run in slow_runs})) >= 2:
                delay_ms = sum(run.duration_ms - median for run in slow_runs)
                yield *segment, median, slow_runs[0].from_ms, max(
                    run.to_ms for run in slow_runs
                ), len(slow_runs), bus_count, delay_ms


def standing_zones(chain):
    stop_cells = {cell for _, cell in chain.cells}
    counts = Counter(ping.cell for ping in _get_stationary_pings(chain))
    centres = {
        cell: centre_of(cell)
        for cell, count in counts.items()
        if count >= 10 and cell not in stop_cells
    }
    edges = [
        (a, b)
        for a, b in combinations(centres, 2)
        if vincenty(*centres[a], *centres[b]) <= 160
    ]
    for zone in components(centres, edges):
        yield from (
            (cell, counts[cell], min(zone), len(zone), sum(counts[c] for c in zone))
            for cell in zone
        )


def repaired_pings(chain):
    week_ms = 7 * 86_400_000
    for ping in chain.pings:
        rollover_candidates = (
            n
            for n in range(-3, 4)
            if abs(ping.t_ms - n * 1024 * week_ms - ping.received_at) <= week_ms
        )
        rollovers = next(rollover_candidates, 0)
        x = ping.lon
        y = ping.lat
        positions = [(x, y, None), (abs(x), abs(y), "negated"), (y, x, "swapped")]
        lon, lat, fault = next(
            (position for position in positions if is_on_grid(*position[:2])),
            positions[0],
        )
        yield ping.record_id, ping.monitor_id, lon, lat, ping.t_ms - rollovers * 1024 * week_ms, rollovers, fault


def signal_dead_zones(chain):
    tracks = _get_tracks(chain).values()
    outages = defaultdict(list)
    ping_counts = Counter(ping.cell for track in tracks for ping in track)
    for a, b in (pair for track in tracks for pair in pairwise(track)):
        if 300_000 <= b.t_ms - a.t_ms <= 3_600_000 and a.cell != b.cell:
            outages[a.cell].append((a.monitor_id, b.t_ms - a.t_ms))
    for cell, cell_outages in outages.items():
        yield cell, ping_counts[cell], len(cell_outages), len(dict(cell_outages)), sum(
            gap_ms for _, gap_ms in cell_outages
        )


def _compute_delays_for_assignments(chain, lines):
    """Compute link delays from per-ping line assignments, treating each (tracker, line) pair as a separate bus."""
    assigned = zip(chain.pings, lines, strict=True)
    pings = [
        with_fields(p, monitor_id=(p.monitor_id, line), line_no=line)
        for p, line in assigned
    ]
    return aggregate_link_delays(
        ReferencePipeline({**chain.tables, "bus_fleet": pings}, pings).runs
    )


def link_delays_as_assigned(chain):
    return _compute_delays_for_assignments(
        chain, [row[-1] for row in ping_assignments_as_of(chain)]
    )


def link_delays_as_driven(chain):
    inferred = {
        (tracker, day): line
        for tracker, day, line, score, *_ in infer_vehicle_lines(chain)
        if score >= 0.5
    }
    lines = [
        inferred.get((p.monitor_id, day_of(p.t_ms)), chain.line_of.get(p.monitor_id))
        for p in chain.pings
    ]
    return _compute_delays_for_assignments(chain, lines)


def link_time_shifts(chain):
    for link, runs in groups(
        [run for run in chain.observed_runs if run.duration_ms], *LINK_KEY
    ).items():
        for (day,), day_runs in groups(runs, "service_date").items():
            current = [math.log(run.duration_ms) for run in day_runs]
            baseline = [
                math.log(run.duration_ms) for run in runs if run.service_date < day
            ]
            if min(len(current), len(baseline)) >= 5:
                std_error = math.sqrt(
                    sum(
                        max(statistics.variance(logs), 0.05**2) / len(logs)
                        for logs in (current, baseline)
                    )
                )
                ratio = math.exp(mean(current) - mean(baseline))
                score = (mean(current) - mean(baseline)) / std_error
                yield *link, day, len(current), len(baseline), ratio, score, abs(
                    score
                ) >= 3 and abs(ratio - 1) >= 0.2


def service_spans(chain):
    calls = [with_fields(call, day=day_of(call.depart_ms)) for call in chain.calls]
    for key, stop_calls in groups(
        calls, "line_no", "direction", "stop_seq", "stop_name", "day"
    ).items():
        times = [call.depart_ms for call in stop_calls]
        yield *key, min(times), max(times), len(times), len(
            {call.monitor_id for call in stop_calls}
        )


def service_gaps(chain):
    dated = [
        with_fields(wait, service_date=day_of(wait.arrival_ms))
        for wait in chain.headways
    ]
    same_day = [
        wait
        for wait in dated
        if wait.service_date == day_of(wait.arrival_ms + wait.wait_ms)
    ]
    for waits in groups(
        same_day, "line_no", "prev_stop", "stop_name", "service_date"
    ).values():
        median = nearest_rank_percentile([wait.wait_ms for wait in waits], 50)
        for wait in waits:
            if (
                len(waits) >= 5
                and wait.wait_ms >= 600_000
                and wait.wait_ms > 3 * median
            ):
                yield with_fields(wait, median_ms=median)


def observed_timetable(chain):
    offsets = defaultdict(list)
    for call in chain.calls:
        if call.first_seq == chain.lists[call.line_no, call.direction][0].stop_seq:
            key = (
                call.line_no,
                call.direction,
                call.stop_seq,
                call.stop_name,
                hour_of(call.start_ms),
            )
            offsets[key].append(call.arrive_ms - call.start_ms)
    return [
        (
            *key,
            len(times),
            nearest_rank_percentile(times, 50),
            nearest_rank_percentile(times, 85),
        )
        for key, times in offsets.items()
    ]


def short_turns(chain):
    eligible_trips = {
        trip: hits
        for trip, hits in groups(chain.hits, *TRIP_KEY).items()
        if len(hits) >= 3
    }
    for (monitor_id, session_ms, trip_no), hits in eligible_trips.items():
        next_trip_hits = eligible_trips.get((monitor_id, session_ms, trip_no + 1))
        last_hit = max(hits, key=lambda hit: (hit.stop_seq, hit.t_ms))
        unserved_count = sum(
            stop.stop_seq > last_hit.stop_seq
            for stop in chain.lists[last_hit.line_no, last_hit.direction]
        )
        if (
            next_trip_hits
            and {last_hit.direction, next_trip_hits[0].direction} == {0, 1}
            and unserved_count >= 2
        ):
            yield with_fields(last_hit, unserved_stops=unserved_count)


def peak_buses(chain):
    for (line,), trips in groups(chain.trips, "line_no").items():
        timestamps = {trip.start_ms for trip in trips}
        timestamps |= {
            ms
            for t in trips
            for ms in range((t.start_ms // DAY_MS + 1) * DAY_MS, t.end_ms, DAY_MS)
        }
        for day, day_timestamps in groupby(sorted(timestamps), day_of):
            active_counts = {
                ms: sum(trip.start_ms <= ms < trip.end_ms for trip in trips)
                for ms in day_timestamps
            }
            if any(active_counts.values()):
                yield line, day, max(active_counts.values()), max(
                    active_counts, key=active_counts.get
                )


def vehicle_utilisation(chain):
    sessions, trips = (
        groups(
            [with_fields(row, day=day_of(row.session_ms)) for row in rows],
            "monitor_id",
            "day",
        )
        for rows in (chain.sessions, chain.drives)
    )
    for key, day_sessions in sessions.items():
        working_ms = sum(
            session.pings[-1].t_ms - session.session_ms for session in day_sessions
        )
        driving_ms = 1000 * len(
            {
                ms
                for trip in trips[key]
                for ms in range(trip.start_ms, trip.end_ms, 1000)
            }
        )
        yield *key, len(day_sessions), working_ms, len(trips[key]), driving_ms, (
            driving_ms / working_ms if working_ms else None
        )


def schedule_adherence(chain):
    by_stop = groups(chain.planned, "line_no", "direction", "stop_seq")
    for calls in groups(
        [call for call in chain.calls if call.observed], *DRIVE_KEY
    ).values():
        pairs = [
            (call, plan)
            for call in calls
            for plan in by_stop[call.line_no, call.direction, call.stop_seq]
        ]
        candidates = [
            (call.stop_seq, abs(call.depart_ms - p.planned_at), p.planned_at, p.trip_id)
            for call, p in pairs
        ]
        trip_id = min(
            (candidate for candidate in candidates if candidate[1] <= 1_800_000),
            default=[None],
        )[-1]
        delays = [
            call.depart_ms - plan.planned_at
            for call, plan in pairs
            if plan.trip_id == trip_id
        ]
        yield with_fields(
            calls[0],
            trip_id=trip_id,
            calls=len(delays),
            early_calls=sum(delay < -60_000 for delay in delays),
            late_calls=sum(delay > 300_000 for delay in delays),
            first_delay_ms=delays[0] if delays else None,
            last_delay_ms=delays[-1] if delays else None,
        )


def service_delivery_report(chain):
    chain = ReferencePipeline(chain.tables, chain.pings + ingest_ping_files(chain))
    trips = defaultdict(lambda: ([], []))
    for source_index, rows, trip_key, time_col in (
        (0, chain.planned, ["trip_id"], "planned_at"),
        (1, chain.calls, DRIVE_KEY, "depart_ms"),
    ):
        for (line, direction, *_), trip_rows in groups(
            rows, "line_no", "direction", *trip_key
        ).items():
            times = [(row.stop_seq, getattr(row, time_col)) for row in trip_rows]
            trips[line, direction, day_of(min(t_ms for _, t_ms in times))][
                source_index
            ].append(times)

    def compute_expected_wait(trip_stop_times):
        pairs = pairwise(sorted(time for times in trip_stop_times for time in times))
        headways = [
            b - a
            for (stop, a), (next_stop, b) in pairs
            if stop == next_stop and b - a <= 3_600_000
        ]
        return (
            sum(headway**2 for headway in headways) / (2 * sum(headways))
            if any(headways)
            else None
        )

    for key, (planned, driven) in trips.items():
        waits = compute_expected_wait(planned), compute_expected_wait(driven)
        yield *key, len(planned), len(driven), *waits, (
            None if None in waits else waits[1] - waits[0]
        )


def export_gtfs_feed(chain):
    def format_gtfs_time(call, t_ms):
        minutes, seconds = divmod(t_ms // 1000 - call.start_ms // DAY_MS * 86_400, 60)
        return f"{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"

    for trip, calls in groups(chain.calls, *DRIVE_KEY).items():
        for stop_sequence, call in enumerate(calls, 1):
            times = format_gtfs_time(call, call.arrive_ms), format_gtfs_time(
                call, call.depart_ms
            )
            stop_id = f"stop:{call.line_no}:{call.direction}:{call.stop_seq}"
            yield "trip:{}:{}:{}".format(*trip), *times, stop_id, stop_sequence, int(
                call.observed
            )


def ingest_ping_files(chain):
    return [line for line in chain.lines if not line.reason]


def daily_headway_job(chain):
    for day, daily in chain.days.items():
        for h in daily.headways:
            curdate = f"{day_of(h.arrival_ms):%Y/%m/%d}"
            yield day, h.line_no, h.prev_stop, h.stop_name, str(
                h.arrival_ms
            ), h.wait_ms, curdate


def daily_link_delay_job(chain):
    for day, daily in chain.days.items():
        for r in aggregate_link_delays(daily.runs):
            curdate = f"{r.last_date:%Y/%m/%d}"
            yield day, r.line_no, r.from_stop, r.to_stop, r.std_ms, r.avg_ms, r.hour, curdate, r.runs, r.rate


export_link_delay_text = daily_link_delay_job


def daily_service_run(chain):
    for day, daily in chain.days.items():
        waits, delays = groups(daily.headways, "line_no"), groups(
            aggregate_link_delays(daily.runs), "line_no"
        )
        for line in {*waits, *delays}:
            run_counts = sum(row.runs for row in delays[line]), sum(
                round(row.runs * row.rate) for row in delays[line]
            )
            yield day, *line, len(waits[line]), sum(
                row.wait_ms for row in waits[line]
            ), len(delays[line]), *run_counts


def database_service_run(chain):
    for day, daily in chain.days.items():
        for key, rows in groups(daily.headways, "line_no", "stop_name").items():
            yield "waittime", day, *key, len(rows), sum(row.wait_ms for row in rows)
        for key, rows in groups(
            aggregate_link_delays(daily.runs), "line_no", "to_stop"
        ).items():
            yield "missrate", day, *key, len(rows), sum(row.avg_ms for row in rows)


def operator_database_append(chain):
    rows = [("waittime", row[6], row[1], row[5]) for row in daily_headway_job(chain)]
    rows += [
        ("missrate", row[7], row[1], row[5]) for row in daily_link_delay_job(chain)
    ]
    rows += [(table, "old", "old", 1) for table in ("waittime", "missrate")]
    for key, group in groupby(sorted(rows), lambda row: row[:3]):
        times = [row[3] for row in group]
        yield *key, len(times), sum(times)


def local_time_service_run(chain):
    """The pipeline parses local timestamps as UTC, so its hours and dates are local but its epoch times are eight hours late."""
    for day, daily in chain.days.items():
        waits = [
            with_fields(h, last_date=day_of(h.arrival_ms), hour=hour_of(h.arrival_ms))
            for h in daily.headways
        ]
        waits, delays = (
            groups(rows, "line_no", "last_date", "hour")
            for rows in (waits, aggregate_link_delays(daily.runs))
        )
        for key in {*waits, *delays}:
            first_ms = min(
                (wait.arrival_ms - 8 * 3_600_000 for wait in waits[key]), default=None
            )
            wait_stats = len(waits[key]), sum(wait.wait_ms for wait in waits[key])
            delay_stats = len(delays[key]), sum(row.runs for row in delays[key])
            yield day, key[0], f"{key[1]:%Y/%m/%d}", key[
                2
            ], *wait_stats, *delay_stats, first_ms


def archive_day_folders(chain):
    archive = {record.record_id: record for record in chain.tables["gps_records"]}
    for line in sorted(
        chain.tables["gps_lines"], key=lambda line: (line.file_day, line.body)
    ):
        record_id, received, *rest = map(
            (parse_json_object(line.body) or {}).get, JSON_MEMBERS
        )
        if (
            re.fullmatch("[0-9]{1,18}", record_id or "")
            and parse_timestamp_ms(received) is not None
        ):
            archive.setdefault(
                int(record_id), (int(record_id), parse_timestamp_ms(received), *rest)
            )
    return archive.values()


def backfill_days_resume(chain):
    for day, daily in chain.days.items():
        line_count = sum(line.file_day == day for line in chain.lines)
        yield day, line_count, len(daily.pings), line_count - len(daily.pings), len(
            daily.headways
        ), len(aggregate_link_delays(daily.runs))


def restate_late_days(chain):
    dated = [
        with_fields(ping, day=day_of(ping.t_ms)) for ping in ingest_ping_files(chain)
    ]
    for (day,), pings in groups(dated, "day").items():
        last_file_day = max(ping.file_day for ping in pings)
        for row in aggregate_link_delays(ReferencePipeline(chain.tables, pings).runs):
            yield with_fields(row, service_date=day, last_file_day=last_file_day)


def stream_folder_ingest(chain):
    dated = [
        with_fields(ping, day=day_of(ping.t_ms)) for ping in ingest_ping_files(chain)
    ]
    for key, pings in groups(dated, "day", "monitor_id").items():
        times = [ping.t_ms for ping in pings]
        yield *key, len(times), min(times), max(times), len(
            {ping.file_day for ping in pings}
        )


def stream_ping_intake(chain):
    return chain.live.pings


def stream_latest_positions(chain):
    for (monitor_id,), track in _get_tracks(chain.live).items():
        line = chain.line_of.get(monitor_id)
        yield with_fields(
            track[-1], line_no=line, at_stop=(line, track[-1].cell) in chain.cells
        )


def stream_line_activity(chain):
    enriched_pings = [
        with_fields(
            p,
            line_no=chain.line_of.get(p.monitor_id),
            window=p.t_ms // 300_000 * 300_000,
        )
        for p in chain.live.pings
    ]
    for (line, window), pings in groups(enriched_pings, "line_no", "window").items():
        if line is not None:
            at_stop_count = sum((line, ping.cell) in chain.cells for ping in pings)
            yield line, window, len(pings), len(
                {ping.monitor_id for ping in pings}
            ), at_stop_count


def stream_vehicle_sessions(chain):
    return vehicle_sessions(chain.live)


def stream_signal_loss(chain):
    max_event_ms = max((ping.t_ms for ping in chain.live.pings), default=0)
    for (monitor_id,), pings in groups(chain.live.pings, "monitor_id").items():
        for last_seen_ms, resumed_ms in pairwise(
            [*sorted({ping.t_ms for ping in pings}), None]
        ):
            if (
                max_event_ms if resumed_ms is None else resumed_ms
            ) - last_seen_ms > 300_000:
                yield monitor_id, last_seen_ms, resumed_ms


def stream_stop_arrivals(chain):
    return chain.live.arrivals


def stream_stop_headways(chain):
    for key, rows in groups(
        chain.live.headways, "line_no", "prev_stop", "stop_name"
    ).items():
        last = rows[-1]
        yield *key, len(rows) + 1, last.arrival_ms + last.wait_ms, last.wait_ms, max(
            row.wait_ms for row in rows
        )


def stream_link_delays(chain):
    return aggregate_link_delays(chain.live.runs, "service_date")
