"""The transit operator's archive: a directory of Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stopwise.plans.network import Network
from stopwise.plans.trips import TripPlan
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.session import new_work_path
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources import schemas
from stopwise.sources.gps import clean_pings
from stopwise.sources.tables import read_table


class Archive:
    """Entry point to the tables in ``data_dir`` and the pipelines built on them."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules

    def table(self, table: schemas.Table) -> DataFrame:
        """Read one of the input tables."""
        return read_table(self.spark, self.data_dir, table)

    def new_store(self, name: str) -> ParquetStore:
        """Create an empty store in the shared work directory. The archive itself is never written to."""
        return ParquetStore(self.spark, new_work_path(self.spark, name))

    @cached_property
    def records(self) -> DataFrame:
        """The raw GPS records."""
        return self.table(schemas.GPS_RECORDS)

    @cached_property
    def pings(self) -> DataFrame:
        """One ping per valid record."""
        return clean_pings(self.records, time_zone=self.rules.time_zone)

    @cached_property
    def tracker_sizes(self) -> DataFrame:
        """The record ``count`` per ``monitor_id``, computed by scanning only that column."""
        return self.records.groupBy("monitor_id").count()

    @cached_property
    def network(self) -> Network:
        """The network built from the stop and fleet tables."""
        return Network(
            self.table(schemas.BUS_STOPS),
            self.table(schemas.BUS_FLEET),
            self.rules.cell_size_m,
        )

    @cached_property
    def plan(self) -> TripPlan:
        """The trip matching pipeline over all pings."""
        return TripPlan(
            self.pings, self.network, self.rules, tracker_sizes=self.tracker_sizes
        )
