"""Pure-Python reference implementation that derives trips, arrivals, runs, headways and delays from the input tables."""

from functools import cached_property
from itertools import groupby, pairwise
from types import SimpleNamespace as Row

from tests.bruteforce.basics import (
    cell_of,
    day_of,
    decode,
    decode_line,
    distinct,
    with_fields,
    groups,
    hour_of,
    is_on_grid,
    ping_order,
    vincenty,
)

TRIP_KEY = ("monitor_id", "session_ms", "trip_no")
DRIVE_KEY = ("monitor_id", "session_ms", "drive_no")
LINK_KEY = ("line_no", "from_stop", "to_stop")


def is_usable(stop):
    fields = (
        stop.line_no,
        stop.stop_name,
        stop.direction,
        stop.stop_seq,
        stop.lng,
        stop.lat,
    )
    return None not in fields and is_on_grid(stop.lng, stop.lat)


def scan_signs(signs, sliding=False):
    """Return completed trips as (direction, first visit, last visit), plus the pending direction and start visit."""
    visit_no = 1
    direction = None
    start = None
    trips = []
    while visit_no <= len(signs) and signs[visit_no - 1] is not None:
        sign = signs[visit_no - 1]
        if sign == 2:
            if direction is not None:
                trips.append((direction, start or visit_no, visit_no + 2))
            start = visit_no + 2 if sliding and direction is not None else None
            visit_no += 1 if sliding else 2
        elif direction is None:
            direction, visit_no = sign, visit_no + 1
        else:
            start = start or visit_no
            direction, visit_no = sign, visit_no + (1 if sign == direction else 2)
    return trips, direction, start


def match(points, stops):
    stop_by_cell = {stop.cell: stop for stop in stops}
    candidates = [
        (stop_by_cell[point.cell], point.t_ms)
        for point in points
        if point.cell in stop_by_cell
    ]
    hits = [
        list(group)[-1]
        for _, group in groupby(candidates, lambda hit: hit[0].stop_name)
    ]
    return (
        []
        if any(a.stop_seq >= b.stop_seq for (a, _), (b, _) in pairwise(hits[:-1]))
        else hits
    )


def build_timetable(hits, last_seq):
    """Build (stop_seq, t_ms, source) entries by interpolating and extrapolating from (stop_seq, t_ms) hits."""
    entries = []
    for (seq, t), (next_seq, next_t) in pairwise(hits):
        entries.append((seq, t, "observed"))
        seq_gap = next_seq - seq
        if seq_gap > 1 and (step_ms := (next_t - t) // seq_gap) < 600_000:
            entries += [(seq + j, t + j * step_ms, "filled") for j in range(1, seq_gap)]
    if len(hits) > 1 and hits[-1][0] <= hits[-2][0]:
        entries.pop()
    entries.append((*hits[-1], "observed"))
    if len(entries) < 2:
        return entries
    (first, first_t, _), (last, last_t, _) = entries[0], entries[-1]
    head_gap = entries[1][1] - first_t
    tail_gap = last_t - entries[-2][1]
    head = [
        (s, first_t - (first - s) * head_gap, "head")
        for s in range(1, first)
        if head_gap < 600_000
    ]
    tail = [
        (s, last_t + (s - last) * tail_gap, "tail")
        for s in range(last + 1, last_seq + 1)
        if tail_gap < 600_000
    ]
    return head + entries + tail


def find_increasing_runs(pings, stops):
    """Return the maximal runs of at least three stays with strictly increasing stop_seq on one stop list."""
    seq_by_cell = {stop.cell: stop.stop_seq for stop in stops}
    hits = [ping for ping in pings if ping.cell in seq_by_cell]
    runs = []
    for cell, group in groupby(hits, lambda ping: ping.cell):
        times = [ping.t_ms for ping in group]
        for seq in [seq_by_cell[cell]] + [stops[0].stop_seq] * (
            cell == stops[0].cell == stops[-1].cell
        ):
            if not runs or seq <= runs[-1][-1].stop_seq:
                runs.append([])
            runs[-1].append(
                Row(
                    stop_seq=seq, arrive_ms=times[0], depart_ms=times[-1], observed=True
                )
            )
    return [run for run in runs if len(run) >= 3]


def aggregate_link_delays(runs, *extra_keys, factor=1.5):
    rows = []
    for key, link_runs in groups(runs, *LINK_KEY, *extra_keys).items():
        baseline_ms = min(run.duration_ms for run in link_runs)
        for (hour,), hourly_runs in groups(link_runs, "hour").items():
            durations = [run.duration_ms for run in hourly_runs]
            rows.append(
                Row(
                    **dict(zip((*LINK_KEY, *extra_keys), key, strict=True)),
                    hour=hour,
                    std_ms=baseline_ms,
                    runs=len(durations),
                    avg_ms=sum(durations) // len(durations),
                    rate=sum(duration > factor * baseline_ms for duration in durations)
                    / len(durations),
                    last_date=day_of(max(run.to_ms for run in hourly_runs)),
                )
            )
    return rows


class ReferencePipeline:
    """Computes every stage for one set of input tables. If given, ``pings`` overrides the archive's pings."""

    def __init__(self, tables, pings=None, size=100):
        self.tables, self.size = tables, size
        if pings is None:
            pings = [record for record in self.records if not record.reason]
        self.pings = [
            with_fields(ping, cell=cell_of(ping.lon, ping.lat, size)) for ping in pings
        ]

    @cached_property
    def records(self):
        return [
            with_fields(r, **vars(decode(r.monitor_id, r.lon, r.lat, r.send_date)))
            for r in self.tables["gps_records"]
        ]

    @cached_property
    def lines(self):
        return [
            with_fields(line, **vars(decode_line(line.body)))
            for line in self.tables["gps_lines"]
        ]

    @cached_property
    def days(self):
        """A separate reference pipeline for each daily partition, keyed by ``file_day``."""
        by_day = groups(self.lines, "file_day")
        return {
            day: ReferencePipeline(self.tables, [p for p in rows if not p.reason])
            for (day,), rows in sorted(by_day.items())
        }

    @cached_property
    def live(self):
        """A reference pipeline over the deduplicated pings received within ten minutes of their event time."""
        on_time_pings = [
            ping for ping in self.pings if 0 <= ping.received_at - ping.t_ms <= 600_000
        ]
        return ReferencePipeline(
            self.tables, distinct(on_time_pings, "monitor_id", "t_ms", "lon", "lat")
        )

    @cached_property
    def lists(self):
        usable = sorted(
            filter(is_usable, self.tables["bus_stops"]), key=lambda stop: -stop.stop_id
        )
        deduped = sorted(
            distinct(usable, "line_no", "direction", "stop_seq"),
            key=lambda s: (s.direction, s.stop_seq),
        )
        return dict(
            groups(
                [
                    with_fields(s, cell=cell_of(s.lng, s.lat, self.size))
                    for s in deduped
                ],
                "line_no",
                "direction",
            )
        )

    @cached_property
    def stops(self):
        return [stop for stops in self.lists.values() for stop in stops]

    @cached_property
    def fleet(self):
        return groups(
            [
                b
                for b in self.tables["bus_fleet"]
                if b.monitor_id and b.line_no is not None
            ],
            "monitor_id",
        )

    @cached_property
    def line_of(self):
        return {
            monitor_id: min(bus.line_no for bus in buses)
            for (monitor_id,), buses in self.fleet.items()
        }

    @cached_property
    def main_list(self):
        stops_by_line = {}
        for (line, direction), stops in sorted(self.lists.items()):
            if direction != 1:
                stops_by_line.setdefault(line, stops)
        return stops_by_line

    @cached_property
    def cells(self):
        return groups(
            [stop for stops in self.lists.values() if len(stops) > 1 for stop in stops],
            "line_no",
            "cell",
        )

    @cached_property
    def sessions(self):
        sessions = []
        for (monitor_id,), pings in groups(
            sorted(self.pings, key=ping_order), "monitor_id"
        ).items():
            for previous, ping in zip([None, *pings], pings, strict=False):
                if previous is None or ping.t_ms - previous.t_ms > 3_600_000:
                    line = self.line_of.get(monitor_id)
                    sessions.append(
                        Row(
                            monitor_id=monitor_id,
                            session_ms=ping.t_ms,
                            line_no=line,
                            pings=[],
                        )
                    )
                sessions[-1].pings.append(ping)
        return [session for session in sessions if len(session.pings) >= 4]

    @cached_property
    def visits(self):
        """A (session, visits) pair for each session whose line has a main stop list."""
        session_visits = []
        for session in self.sessions:
            if session.line_no not in self.main_list:
                continue
            terminal = self.main_list[session.line_no][-1]
            matched = [
                (i, ping)
                for i, ping in enumerate(session.pings)
                if (session.line_no, ping.cell) in self.cells
            ]
            entry_pings = [
                next(group) for _, group in groupby(matched, lambda item: item[1].cell)
            ]
            dist_m = [
                vincenty(ping.lon, ping.lat, terminal.lng, terminal.lat)
                for _, ping in entry_pings
            ]
            triples = zip(dist_m, dist_m[1:], dist_m[2:], strict=False)
            signs = [
                0 if a > b > c else 1 if a < b < c else 2 for a, b, c in triples
            ] + [None, None]
            visits = [
                with_fields(
                    session,
                    visit_no=n + 1,
                    index=i,
                    cell=p.cell,
                    t_ms=p.t_ms,
                    terminal_m=dist_m[n],
                    sign=signs[n],
                )
                for n, (i, p) in enumerate(entry_pings)
            ]
            session_visits.append((session, visits))
        return session_visits

    def cut(self, sliding):
        return [
            with_fields(
                session,
                trip_no=trip_no,
                direction=direction,
                first_visit=first,
                last_visit=last,
                start_ms=visits[first - 1].t_ms,
                end_ms=visits[last - 1].t_ms,
                pings=session.pings[
                    visits[first - 1].index : visits[last - 1].index + 1
                ],
            )
            for session, visits in self.visits
            for trip_no, (direction, first, last) in enumerate(
                scan_signs([v.sign for v in visits], sliding)[0], 1
            )
        ]

    @cached_property
    def trips(self):
        return self.cut(sliding=False)

    @cached_property
    def unfinished(self):
        """A reference pipeline whose ``trips`` holds only the sessions' unfinished trips."""
        pipeline = ReferencePipeline(self.tables, [])
        pipeline.trips = []
        for session, visits in self.visits:
            completed, direction, start = scan_signs([visit.sign for visit in visits])
            if start:
                pings = session.pings[visits[start - 1].index : visits[-1].index + 1]
                pipeline.trips.append(
                    with_fields(
                        session,
                        trip_no=len(completed) + 1,
                        direction=direction,
                        pings=pings,
                    )
                )
        return pipeline

    @cached_property
    def drives(self):
        drives = []
        for session in self.sessions:
            directions = [d for d in (0, 1) if (session.line_no, d) in self.lists] or [
                2
            ]
            stop_lists = {
                d: self.lists.get((session.line_no, d), []) for d in directions
            }
            runs = [
                (d, run)
                for d, stops in stop_lists.items()
                for run in find_increasing_runs(session.pings, stops)
            ]
            for drive_no, (d, run) in enumerate(
                sorted(runs, key=lambda item: (item[1][0].depart_ms, item[0])), 1
            ):
                times = {"start_ms": run[0].depart_ms, "end_ms": run[-1].arrive_ms}
                extent = {
                    "first_seq": run[0].stop_seq,
                    "last_seq": run[-1].stop_seq,
                    "stays": len(run),
                }
                drives.append(
                    with_fields(
                        session,
                        drive_no=drive_no,
                        direction=d,
                        run=run,
                        **times,
                        **extent,
                    )
                )
        return drives

    @cached_property
    def calls(self):
        rows = []
        for drive in self.drives:
            first, *middle, last = drive.run
            calls = [
                with_fields(first, arrive_ms=drive.start_ms),
                *middle,
                with_fields(last, depart_ms=drive.end_ms),
            ]
            for a, b in pairwise(drive.run):
                step_ms = (b.arrive_ms - a.depart_ms) // (b.stop_seq - a.stop_seq)
                for j in range(1, b.stop_seq - a.stop_seq) if step_ms < 600_000 else []:
                    t_ms = a.depart_ms + j * step_ms
                    calls.append(
                        Row(
                            stop_seq=a.stop_seq + j,
                            arrive_ms=t_ms,
                            depart_ms=t_ms,
                            observed=False,
                        )
                    )
            by_seq = {call.stop_seq: call for call in calls}
            rows += [
                with_fields(
                    drive, stop_name=stop.stop_name, **vars(by_seq[stop.stop_seq])
                )
                for stop in self.lists[drive.line_no, drive.direction]
                if stop.stop_seq in by_seq
            ]
        return rows

    @cached_property
    def planned(self):
        complete_rows = [
            row for row in self.tables["timetable"] if None not in vars(row).values()
        ]
        return distinct(
            sorted(complete_rows, key=lambda row: -row.plan_id), "trip_id", "stop_seq"
        )

    @cached_property
    def hits(self):
        rows = []
        for trip in self.trips:
            attempts = [("direct", trip.direction), ("reversed", 1 - trip.direction)]
            for method, direction in (
                attempts
                if (trip.line_no, trip.direction) in self.lists
                else [("single", 2)]
            ):
                if hits := match(
                    trip.pings, self.lists.get((trip.line_no, direction), [])
                ):
                    matched_trip = with_fields(trip, direction=direction, method=method)
                    rows += [
                        with_fields(
                            matched_trip,
                            hit_no=n,
                            stop_seq=stop.stop_seq,
                            stop_name=stop.stop_name,
                            t_ms=t_ms,
                        )
                        for n, (stop, t_ms) in enumerate(hits, 1)
                    ]
                    break
        return rows

    @cached_property
    def arrivals(self):
        rows = []
        for hits in groups(self.hits, *TRIP_KEY).values():
            names = {
                stop.stop_seq: stop.stop_name
                for stop in self.lists[hits[0].line_no, hits[0].direction]
            }
            entries = [
                e
                for e in build_timetable(
                    [(hit.stop_seq, hit.t_ms) for hit in hits], max(names)
                )
                if e[0] in names
            ]
            rows += [
                with_fields(
                    hits[0],
                    arrival_no=n,
                    stop_seq=seq,
                    stop_name=names[seq],
                    t_ms=t_ms,
                    source=source,
                )
                for n, (seq, t_ms, source) in enumerate(entries, 1)
            ]
        return rows

    @cached_property
    def runs(self):
        return [
            with_fields(
                a,
                run_no=run_no,
                from_seq=a.stop_seq,
                from_stop=a.stop_name,
                to_stop=b.stop_name,
                from_ms=a.t_ms,
                to_ms=b.t_ms,
                duration_ms=b.t_ms - a.t_ms,
                observed=a.source == b.source == "observed",
                hour=hour_of(b.t_ms),
                service_date=day_of(b.t_ms),
            )
            for arrivals in groups(self.arrivals, *TRIP_KEY).values()
            for run_no, (a, b) in enumerate(
                [(a, b) for a, b in pairwise(arrivals) if b.stop_seq == a.stop_seq + 1],
                1,
            )
        ]

    @cached_property
    def observed_runs(self):
        return [run for run in self.runs if run.observed]

    @cached_property
    def events(self):
        rows = []
        for runs in groups(self.runs, *TRIP_KEY).values():
            trip_events = []
            for previous, run in zip([None, *runs], runs, strict=False):
                if previous is None or previous.to_stop != run.from_stop:
                    trip_events.append(
                        (
                            previous.from_stop if previous else "",
                            run.from_stop,
                            run.from_ms,
                        )
                    )
                trip_events.append((run.from_stop, run.to_stop, run.to_ms))
            rows += [
                with_fields(
                    runs[0],
                    event_no=n,
                    prev_stop=prev_stop,
                    stop_name=stop_name,
                    t_ms=t_ms,
                )
                for n, (prev_stop, stop_name, t_ms) in enumerate(trip_events, 1)
            ]
        return rows

    @cached_property
    def headways(self):
        by_stop = groups(
            sorted(self.events, key=lambda event: event.t_ms),
            "line_no",
            "prev_stop",
            "stop_name",
        )
        return [
            with_fields(a, wait_no=n, arrival_ms=a.t_ms, wait_ms=b.t_ms - a.t_ms)
            for (line, _, _), events in by_stop.items()
            if line and len(events) >= 3
            for n, (a, b) in enumerate(pairwise(events), 1)
        ]
