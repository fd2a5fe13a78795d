"""Column functions built from native Spark expressions.

Arguments are column names or SQL expression strings. This sends each formula to the JVM in a single call, whereas
composing Column objects would take several calls per operator.
"""
