"""UTF-8 CSV table storage for export to other systems. String columns must not contain nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.sources.folders import exists
from stopwise.sources.schemas import Table
from stopwise.sources.tables import empty_table

# RFC 4180 quoting. Spark would otherwise trim whitespace and escape quotes with a backslash.
_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_text(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as CSV files, overwriting the directory at ``path``."""
    df.write.options(**_DIALECT).csv(
        path, mode="overwrite", header=header, quoteAll=True
    )


def read_text(
    spark: SparkSession, path: str, table: Table, header: bool = False
) -> DataFrame:
    """Read CSV files written by ``write_text``. A malformed record fails the read instead of producing nulls."""
    if not exists(spark, path):
        return empty_table(spark, table)
    reader = spark.read.schema(table.schema).options(**_DIALECT)
    df = reader.csv(path, header=header, multiLine=True, mode="FAILFAST")
    # The CSV reader parses empty strings as null.
    return df.select(*table.columns).fillna("")


class TextStore:
    """Stores tables as headerless CSV files, partitioned by ``file_day``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store_day(self, table: Table, file_day: str, df: DataFrame) -> None:
        """Overwrite one ``file_day`` partition."""
        output_df = df.select(*(name for name in table.columns if name != "file_day"))
        write_text(output_df, f"{self.root}/{table.name}/file_day={file_day}")

    def read(self, table: Table) -> DataFrame:
        """Read the whole table."""
        return read_text(self.spark, f"{self.root}/{table.name}", table)

    def read_day(self, table: Table, file_day: str) -> DataFrame:
        """Read one ``file_day`` partition."""
        return self.read(table).where(col("file_day") == file_day)
