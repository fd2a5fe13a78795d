"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

_COMPUTED = "_computed"


def computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Append columns that are evaluated once per row, dropping any existing columns with the same names.

    Spark inlines a column's expression into every filter and join condition that uses it. It can't do so across
    a generator, so a single-row generator acts as an optimization barrier. The values are computed in a projection
    before the generator, because Spark applies common subexpression elimination only there.
    """
    passthrough_columns = [name for name in rows.columns if name not in values]
    computed = struct(*(value.alias(name) for name, value in values.items()))
    return rows.withColumn(_COMPUTED, computed).selectExpr(
        *passthrough_columns, f"inline(array({_COMPUTED}))"
    )
