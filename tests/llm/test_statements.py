"""Compare query results with reference SQL for the columns that SQL can compute."""

import duckdb
import pytest

from clicktide.llm import queries
from tests.support import assert_tables_equal

SQL_BY_QUERY = {
    queries.source_mix: queries.SOURCE_SIZES_SQL,
    queries.secret_spans: queries.SECRET_COUNTS_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.quality_verdicts: queries.TEXT_MEASURES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_tables_equal(query(spark, small_dir).select(expected.column_names), expected)
