"""Check that each job with a reference SQL query matches DuckDB's result for that query."""

import pytest

from nightrate.jobs.index import discover_jobs, load_job_sql
from nightrate.jobs.ingest.queries import raw_csv_ingest
from tests.support.compare import query_duckdb, assert_same_rows

JOBS_WITH_SQL = [job for job in discover_jobs().values() if load_job_sql(job)]


def check(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), query_duckdb(data_dir, load_job_sql(job)))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_medium_dataset(spark, job, medium_data):
    check(spark, job, medium_data)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, job, awkward_data, many_tasks
):
    check(spark, job, awkward_data)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, job, empty_data):
    if job is raw_csv_ingest:
        with pytest.raises(FileNotFoundError, match="no CSV file"):
            job(spark, empty_data)
    else:
        check(spark, job, empty_data)
