"""Every job with a SQL statement of its result returns exactly those rows.

The jobs share one curation of the small table copy with nulls, repeated rows
and repeated keys, so the model is derived once for the whole module."""

import pytest

from compare import assert_same, duck
from data_folder import data_dir
from shelfwise.plans import duckdb_sql, jobs
from shelfwise.plans.curation import Curation

NAMES = sorted(duckdb_sql.QUERIES)


@pytest.fixture(scope="module")
def shared(spark):
    d = data_dir("odd")
    return d, duck(d), Curation(spark, d).materialize()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, shared, name):
    sf_dir, con, cur = shared
    df = getattr(jobs, name)(spark, sf_dir, curation=cur)
    assert_same(df, con, duckdb_sql.QUERIES[name])
