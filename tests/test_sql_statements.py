"""Compare Spark query results with their SQL equivalents run on DuckDB."""

import duckdb
import pytest

from sitecorpus.queries import crawl, index, scope, service, snapshots, streams
from sitecorpus.queries.sql import list_sql_queries, load_statement
from sitecorpus.schemas import TABLE_SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", list_sql_queries())
def test_spark_query_matches_duckdb_sql(spark, sample, name):
    modules = crawl, index, scope, service, snapshots, streams
    (query,) = {getattr(module, name) for module in modules if hasattr(module, name)}
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(sample.path(table_name)).create_view(table_name)
        expected = connection.sql(load_statement(name))
        actual_df = query(spark, sample.folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
