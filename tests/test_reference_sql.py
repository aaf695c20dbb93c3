"""Every job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from tests.frames_compare import differences, duckdb_result
from tidemark.plans.catalog import JOBS
from tidemark.plans.sql import available, reference_sql

# Payload text is compared byte for byte: object payloads keep the text as written.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {}

CASES = [name for name, job in JOBS.items() if job.sql and job.sql in available()]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name):
    job = JOBS[name]
    data_dir = os.path.join(data_root, os.environ.get("TEST_SCALE", "sf0.01"))
    got = job.run(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, reference_sql(job.sql))
    problems = differences(got, want, list(job.key), JSON_COLUMNS.get(name, ()))
    assert not problems, "\n".join(problems)
