"""Readers for Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.schemas import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.fields)
    )
