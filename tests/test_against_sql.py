"""Test that every job with a reference SQL query returns the same columns and rows as that query in DuckDB."""

import importlib
import importlib.util

import pytest

from countyworks.jobs import discover_jobs
from tests.support.compare import assert_same_rows
from tests.support.plans import UNSCALABLE_PLAN_PATTERN, capture_physical_plans
from tests.support.tables import run_sql


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if _get_reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_and_uses_scalable_plans(spark, location, job):
    plans = capture_physical_plans(
        spark,
        lambda: assert_same_rows(
            job(spark, location), run_sql(location, _get_reference_sql(job))
        ),
    )
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))
