"""Tests that corpus jobs expressible in SQL match their reference SQL queries."""

import duckdb
import pytest

from hamsieve.llm import queries, queries_sql
from hamsieve.llm.corpus import CORPUS_TABLES
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.boilerplate_lines, queries_sql.BOILERPLATE_LINES_SQL),
    ],
    ids=["urls", "lines"],
)
def test_job_matches_reference_sql(spark, larger_tables, job, statement):
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{larger_tables}/{name}.parquet'")
    assert_matches_sql(job(spark, larger_tables), connection, statement)
