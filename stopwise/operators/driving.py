"""Reconstruct trips as actually driven, along with their stop calls.

The trips in ``stopwise.operators.trips`` cover a whole session: they include layovers, end one stop after the turn and
are extrapolated to both ends of their line. That suits headways and link delays, but timetables, journey planning and
working hours need actual vehicle movements. A drive is a maximal sequence of three or more stays that only move forward
along one stop list. It runs from the departure at the first stay to the arrival at the last, with no extrapolation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.network import BACK, ONE_WAY, OUTWARD, STOP_LIST_KEY
from stopwise.operators.ordered import (
    OrderedGroups,
    before,
    greatest_before,
    row_number,
    running_sum,
)
from stopwise.operators.visits import SESSION_KEY

DRIVE_ID_COLUMNS = ["monitor_id", "session_ms", "drive_no"]
DRIVE_KEY = [*DRIVE_ID_COLUMNS, *STOP_LIST_KEY]
DRIVE_EXTENT_COLUMNS = [
    *DRIVE_KEY,
    "first_seq",
    "last_seq",
    "start_ms",
    "end_ms",
    "stays",
]

_MIN_STAYS = 3


def _select_stop_lists(lines: DataFrame) -> DataFrame:
    """Select the ``stops`` of each line's outbound and return lists, or of its one-way list if it has neither."""
    is_two_way_sql = (
        f"exists(lists, stops -> stops[0].direction IN ({OUTWARD}, {BACK}))"
    )
    return (
        lines.selectExpr(
            "line_no", f"{is_two_way_sql} AS two_way", "explode(lists) AS stops"
        )
        .selectExpr("line_no", "stops[0].direction AS direction", "stops", "two_way")
        .where(f"IF(two_way, direction IN ({OUTWARD}, {BACK}), direction = {ONE_WAY})")
        .drop("two_way")
    )


def _index_stop_cells(lines: DataFrame) -> DataFrame:
    """Map each stop list and ``cell`` to an arrival index (``place``) and a departure index (``onward_place``).

    If stops share a cell, the last one is used. The indexes differ only where a loop starts and ends in the same cell.
    """
    return (
        _select_stop_lists(lines)
        .selectExpr("*", "explode(array_distinct(stops.cell)) AS cell")
        .selectExpr(
            "*", "size(stops) - int(array_position(reverse(stops.cell), cell)) AS place"
        )
        .selectExpr(
            "*", "place + 1 = size(stops) AND cell = stops[0].cell AS closes_loop"
        )
        .selectExpr(
            *STOP_LIST_KEY, "cell", "place", "IF(closes_loop, 0, place) AS onward_place"
        )
    )


def find_drives(stays: OrderedGroups, lines: LookupTable, max_hop_s: int) -> DataFrame:
    """Return one row per drive with ``DRIVE_EXTENT_COLUMNS`` and its ``calls``. The result is cheap to reuse.

    Stop lists are matched independently, so drives on different lists can overlap. ``busy_until_ms`` is the latest end
    time of the session's earlier drives, and ``from_start`` flags drives that began at their list's first stop. A drive
    never repeats a stop index, so its row size is bounded by the length of its stop list.
    """
    cell_lookup = lines.reshaped(_index_stop_cells)
    steps_df = (
        stays.map(lambda df: lookup_join(df, cell_lookup, ["line_no", "cell"]))
        .within("direction")
        .window(origin=before("struct(place, onward_place, left_ms)"))
        .where("place != origin.place")
        .window(
            run_no=running_sum(
                "int(place <= origin.onward_place OR origin.onward_place != origin.place)"
            )
        )
        .rows.where("place > origin.onward_place")
    )
    step_sql = "struct(origin.onward_place AS from_place, origin.left_ms AS depart_ms, place, t_ms AS arrive_ms)"
    drives_df = (
        steps_df.groupBy(*SESSION_KEY, "direction", "run_no")
        .agg(expr(f"sort_array(collect_list({step_sql})) AS steps"))
        .selectExpr("*", "size(steps) + 1 AS stays")
        .where(f"stays >= {_MIN_STAYS}")
        .selectExpr(
            "*",
            "steps[0].depart_ms AS start_ms",
            "element_at(steps, -1).arrive_ms AS end_ms",
        )
    )
    numbered_drives = OrderedGroups.of(
        drives_df, SESSION_KEY, ["start_ms", "direction", "run_no"]
    ).window(drive_no=row_number(), busy_until_ms=greatest_before("end_ms"))
    return (
        lookup_join(
            numbered_drives.rows, lines.reshaped(_select_stop_lists), STOP_LIST_KEY
        )
        .withColumns(
            {
                "drive_no": col("drive_no").cast("int"),
                "first_seq": expr("stops[steps[0].from_place].stop_seq"),
                "last_seq": expr("stops[element_at(steps, -1).place].stop_seq"),
            }
        )
        .selectExpr(
            *DRIVE_EXTENT_COLUMNS,
            "busy_until_ms",
            "steps[0].from_place = 0 AS from_start",
            f"{_stop_calls_sql(max_hop_s)} AS calls",
        )
    )


def _stop_calls_sql(max_hop_s: int) -> str:
    """Build SQL for the calls along a drive's ``steps``, interpolating skipped stops for hops under ``max_hop_s``."""

    def call_sql(index: str, arrive_ms: str, depart_ms: str, observed: bool) -> str:
        stop_fields_sql = f"stops[{index}].stop_seq AS stop_seq, stops[{index}].stop_name AS stop_name"
        return f"struct({stop_fields_sql}, {arrive_ms} AS arrive_ms, {depart_ms} AS depart_ms, {observed} AS observed)"

    def seq_offset_sql(index: str) -> str:
        return f"(stops[{index}].stop_seq - bigint(stops[step.from_place].stop_seq))"

    hop_ms = f"(step.arrive_ms - step.depart_ms) DIV {seq_offset_sql('step.place')}"
    interpolated_ms = f"step.depart_ms + {seq_offset_sql('place')} * ({hop_ms})"
    observed_call_sql = call_sql(
        "place",
        "coalesce(get(steps, i - 1).arrive_ms, step.depart_ms)",
        "step.depart_ms",
        True,
    )
    indexes_sql = f"sequence(step.from_place, IF({hop_ms} < {max_hop_s * 1000}, step.place - 1, step.from_place))"
    interpolated_call_sql = call_sql("place", interpolated_ms, interpolated_ms, False)
    step_calls_sql = f"transform({indexes_sql}, place -> IF(place = step.from_place, {observed_call_sql}, {interpolated_call_sql}))"
    last_call_sql = call_sql("element_at(steps, -1).place", "end_ms", "end_ms", True)
    return f"flatten(transform(steps, (step, i) -> {step_calls_sql})) || array({last_call_sql})"


def explode_stop_calls(drives_df: DataFrame) -> DataFrame:
    """Return one row per drive and stop, with ``arrive_ms``, ``depart_ms`` and an ``observed`` flag."""
    return drives_df.selectExpr(*DRIVE_KEY, "inline(calls)")
