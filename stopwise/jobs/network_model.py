"""Write the lookup tables used for matching, and report which lines are ready to be matched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array

from stopwise.operators.joins import union
from stopwise.operators.network import (
    is_usable_stop,
    line_cells,
    collect_stop_lists,
    find_terminals,
    vehicle_lines,
)
from stopwise.plans.network import Network
from stopwise.rules import DEFAULT_RULES
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.folders import exists
from stopwise.sources.schemas import BUS_STOPS, Table

STOP_LISTS = Table(
    "line_stop_lists",
    """line_no string, direction int, stop_count int,
    stops array<struct<stop_seq:int,stop_name:string,lng:double,lat:double,cell:string>>""",
)
TERMINALS = Table(
    "line_terminals",
    """line_no string, direction int, first_stop string, first_lng double, first_lat double, last_stop string,
    last_lng double, last_lat double""",
)
LINE_CELLS = Table(
    "line_cells",
    "line_no string, cell string, stop_names array<string>, lines_in_cell bigint",
)
VEHICLE_LINES = Table(
    "vehicle_lines",
    "monitor_id string, line_no string, line_count bigint, buses bigint",
)
UNUSABLE_STOPS = Table("unusable_stops", BUS_STOPS.schema)


def build_model(network: Network, store: ParquetStore) -> None:
    """Overwrite the four lookup tables and quarantine unusable stop rows."""
    store.replace(UNUSABLE_STOPS, network.bus_stops.where(~is_usable_stop()))
    store.replace(STOP_LISTS, collect_stop_lists(network.stops))
    store.replace(TERMINALS, find_terminals(network.stops))
    store.replace(LINE_CELLS, line_cells(network.lines.rows))
    store.replace(VEHICLE_LINES, vehicle_lines(network.bus_fleet))


def load_model(
    store: ParquetStore, cell_size_m: float = DEFAULT_RULES.cell_size_m
) -> Network:
    """Load the network snapshot from the stored model, so reruns are unaffected by later changes to the stops."""
    for table in (STOP_LISTS, VEHICLE_LINES):
        if not exists(store.spark, store.path(table)):
            raise FileNotFoundError(
                f"no such table of a network model: {store.path(table)}"
            )
    stops = store.read(STOP_LISTS).selectExpr(
        "0L AS stop_id", "line_no", "direction", "inline(stops)"
    )
    return Network(stops, store.read(VEHICLE_LINES), cell_size_m)


def check_readiness(store: ParquetStore) -> DataFrame:
    """Summarise the stored model per line. A line is ready if it has a terminal, a cell and a tracker."""
    lookup_dfs = (
        store.read(STOP_LISTS).select("line_no", "direction", "stop_count"),
        store.read(TERMINALS).select("line_no", "last_stop"),
        store.read(LINE_CELLS).select("line_no", "cell"),
        store.read(VEHICLE_LINES).select("line_no", "monitor_id"),
    )
    return (
        union(*lookup_dfs)
        .groupBy("line_no")
        .agg(
            sort_array(collect_set("direction")).alias("directions"),
            expr("coalesce(sum(stop_count), 0) AS stops"),
            count("cell").alias("cells"),
            count("monitor_id").alias("trackers"),
            F.max("last_stop").alias("terminal_stop"),
        )
        .selectExpr(
            "*", "terminal_stop IS NOT NULL AND cells > 0 AND trackers > 0 AS ready"
        )
    )
