"""Every job with expected-result SQL returns the same rows as DuckDB at scale 0.01."""

import importlib
import os

import pytest

from lendsight.jobs import job_sql, sql_jobs
from oracle import assert_same

JOB_MODULES = ("features", "profiling", "ingest", "streams", "model")


def find_job(name):
    for mod in JOB_MODULES:
        try:
            m = importlib.import_module(f"lendsight.jobs.{mod}")
        except ImportError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_jobs())
def test_job_matches_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(find_job(name)(spark, data_dir), job_sql(name), data_dir)


@pytest.mark.parametrize("name", sql_jobs())
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd-row tables")
    assert_same(find_job(name)(spark, data_dir), job_sql(name), data_dir)
