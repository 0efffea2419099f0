"""Test every query that has a reference SQL statement against DuckDB's result for that statement."""

from importlib import import_module

import duckdb
import pytest

from tests.awkward_tables import SCHEMAS
from tests.compare import assert_same_rows

TOPICS = ("articles", "texts", "vectors", "duplicates", "runs", "clusters", "changes")


def queries_with_sql():
    for topic in TOPICS:
        query_module = import_module(f"twinsift.queries.{topic}")
        sql_module = import_module(f"twinsift.queries.{topic}_sql")
        for name, statement in vars(sql_module).items():
            if name.isupper() and hasattr(query_module, name.lower()):
                yield pytest.param(
                    getattr(query_module, name.lower()), statement, id=name.lower()
                )


@pytest.fixture
def database(data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, database, query, statement):
    result_df = query(spark, data_dir)
    expected = database.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
