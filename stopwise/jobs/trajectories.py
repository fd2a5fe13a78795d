"""Write the trajectory of every trip."""

from pyspark.sql import DataFrame

from stopwise.plans.trips import TripPlan
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import Table

TRAJECTORIES = Table(
    "trajectories",
    """monitor_id string, session_ms bigint, trip_no int, point_no int, line_no string, direction int,
    lon double, lat double, t_ms bigint, at_stop boolean""",
)


def store_trajectories(plan: TripPlan, store: ParquetStore) -> DataFrame:
    """Overwrite and return the trajectories table, flagging pings located at a stop on the trip's line."""
    store.replace(TRAJECTORIES, plan.network.with_at_stop(plan.points))
    return store.read(TRAJECTORIES)
