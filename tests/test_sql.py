"""Compare the core queries with their reference SQL implementations, run in DuckDB."""

import duckdb
import pytest

from stopwise.cli import get_archive_queries
from stopwise.queries import sql
from tests.compare import TABLES, assert_same_rows


@pytest.mark.parametrize(
    "name", sorted(sql.load_relations().keys() & get_archive_queries().keys())
)
def test_query_matches_reference_sql(sample, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample.archive.data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql.build_statement(name))
        result = sample.query(name)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
