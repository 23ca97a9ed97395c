"""Every job with expected SQL returns the same rows as that SQL (run in
DuckDB over the same raw tables), on the test tables with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck_connection
from vitrine.plans import jobs
from vitrine.plans.expected_sql import EXPECTED_SQL


@pytest.fixture(scope="module")
def duck(sf_odd):
    return duck_connection(sf_odd)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, sf_odd, duck, name):
    extra, missing = diff(getattr(jobs, name)(spark, sf_odd), duck, EXPECTED_SQL[name])
    assert not extra and not missing, f"{name}: only Spark {extra[:3]}, only SQL {missing[:3]}"
