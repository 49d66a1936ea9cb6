"""Every job against its reference SQL on the sample tables and the odd tables."""

import os

import pytest

from fleetpulse.plans import jobs, reference_sql
from fleetpulse.streaming import drain
from tests.conftest import assert_same_rows, duckdb_rows

ROUNDED = {"z_score": 0.0100001}
STREAMED = {"z_score": 1e-6, "mean": 1e-6}
ROUNDING_QUERIES = {"flag_anomalies", "flag_anomalies_lagged", "detect_and_log_anomalies"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job = getattr(jobs, name, None) or getattr(drain, name)
    df = job(spark, root)
    got = df.collect()
    cols, want = duckdb_rows(root, reference_sql.BY_QUERY[name])
    assert list(df.columns) == list(cols)
    tol = ROUNDED if name in ROUNDING_QUERIES else STREAMED if name.startswith("stream_") else {}
    assert_same_rows(got, want, df.columns, tol)
