"""Parquet-backed table storage."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.folders import list_folder, exists
from stopwise.sources.schemas import Table
from stopwise.sources.tables import empty_table


class ParquetStore:
    """Stores each table in a directory under ``root``. A write affects only its target table or partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it doesn't exist yet."""
        return self._read(table, [self.path(table)])

    def read_partitions(
        self, table: Table, column: str, values: Iterable[object]
    ) -> DataFrame:
        """Read the given top-level partitions without listing any other directories."""
        return self._read(
            table, [f"{self.path(table)}/{column}={value}" for value in values]
        )

    def read_day(self, table: Table, file_day: str) -> DataFrame:
        """Read one ``file_day`` partition."""
        return self.read_partitions(table, "file_day", [file_day])

    def partitions(self, table: Table, column: str, parent: str = "") -> list[str]:
        """List the values of a partition column. For a nested partition, pass ``parent`` as ``column=value``."""
        names = list_folder(self.spark, f"{self.path(table)}/{parent}")
        return [
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        ]

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_table(self.spark, table)

    def replace(
        self, table: Table, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the whole table."""
        self._write(df.select(*table.columns), self.path(table), partition_by)

    def append(self, table: Table, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows as new files. The caller must filter out rows that are already in the table."""
        df = df.select(*table.columns).hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(self.path(table), mode="append")

    def append_partition(
        self, table: Table, column: str, value: object, df: DataFrame
    ) -> None:
        """Bulk append to the ``column=value`` partition. Unlike ``append``, this does not shuffle or sort."""
        output_df = df.select(*table.without(column).columns)
        output_df.write.parquet(
            f"{self.path(table)}/{column}={value}", mode="append", compression="zstd"
        )

    def replace_partition(
        self,
        table: Table,
        column: str,
        value: object,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the ``column=value`` partition. ``df`` may omit the partition column."""
        output_df = df.select(*(name for name in table.columns if name != column))
        self._write(output_df, f"{self.path(table)}/{column}={value}", partition_by)

    def store_day(self, table: Table, file_day: str, df: DataFrame) -> None:
        """Overwrite one ``file_day`` partition."""
        self.replace_partition(table, "file_day", file_day, df)

    def replace_dates(self, table: Table, df: DataFrame, *subpartition_by: str) -> None:
        """Overwrite only the partitions present in ``df``, partitioning by ``service_date`` and ``subpartition_by``."""
        self._write(
            df.select(*table.columns),
            self.path(table),
            ["service_date", *subpartition_by],
            mode="dynamic",
        )

    def _read(self, table: Table, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(self.spark, path)]
        if not existing_paths:
            return self.empty(table)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*existing_paths).select(*table.columns)

    def _write(
        self,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        mode: str = "static",
    ) -> None:
        if partition_by:
            # Rebalance so that a small partition gets one file instead of one per task. Large ones are still split.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", mode
        ).parquet(folder, mode="overwrite")


def collect_service_dates(df: DataFrame) -> set[str]:
    """Collect the distinct ``service_date`` values as partition strings. Low cardinality makes this safe."""
    return {
        day for (day,) in df.selectExpr("string(service_date)").distinct().collect()
    }
