"""Tests that every job with a DuckDB reference query returns the same rows as that query."""

import pytest

from crm_lake.expected import expected_sql
from crm_lake.jobs import JOBS
from crm_lake.plans.history.maintenance import purge_example_tenant
from crm_lake.plans.ingest.loads import replace_batches, check_replace_idempotency
from tests.support import assert_matches_reference_sql

parametrize_jobs_with_reference_sql = pytest.mark.parametrize(
    "job",
    [job for job in (*JOBS.values(), purge_example_tenant) if expected_sql(job)],
    ids=lambda job: job.__name__,
)


@parametrize_jobs_with_reference_sql
def test_matches_reference_sql_on_sample_data(spark, sample_dir, job):
    assert assert_matches_reference_sql(job, job(spark, sample_dir), sample_dir) > 0


@parametrize_jobs_with_reference_sql
def test_matches_reference_sql_on_edge_cases_with_skewed_groups(
    spark, tiny_groups, awkward_dir, job
):
    assert assert_matches_reference_sql(job, job(spark, awkward_dir), awkward_dir) > 0


def test_replace_batches_is_idempotent(spark, awkward_dir):
    assert (
        assert_matches_reference_sql(
            replace_batches, check_replace_idempotency(spark, awkward_dir), awkward_dir
        )
        > 0
    )
