"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from pointscore.plans import jobs
from pointscore.sql import ORACLE_SQL
from tests.helpers import assert_rows_match

TABLES = ("isolates", "isolate_feed", "drug_catalog", "scorecards")
# p-values in SQL use a closed-form erfc approximation with absolute error below 1.5e-7.
ABS_TOL = {"chi_square_yates": 5e-7}


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, tables_dir).collect()
    expected = _duck(tables_dir).execute(ORACLE_SQL[name]).fetchall()
    assert_rows_match(actual, expected, rel=1e-9, abs_tol=ABS_TOL.get(name, 1e-9))
