"""Every query with reference SQL returns the same rows as DuckDB running it.

The odd tables carry NULLs, repeated rows and repeated keys; sf0.001 is a
plain small scale.
"""

import os

import pytest

from horizonlog import runners
from horizonlog.operators import (analytics, approx, cohorts, metrics, prepare, quality,
                                  )
from horizonlog.plans import daily_job, erasure, history, ledger
from tests.compare import assert_same_rows

SQL_MODULES = [prepare, metrics, cohorts, quality, analytics, approx,
               daily_job, history, erasure, ledger]

# Runs that replay hundreds of run dates are covered at sf0.001 only.
HEAVY = {"snapshot_backfill"}


def _sql_for(name):
    for module in SQL_MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql:
            return sql
    return None


def _cases():
    names = [n for n in dir(runners) if not n.startswith("_") and _sql_for(n)
             and callable(getattr(runners, n))]
    return sorted(names)


@pytest.mark.parametrize("name", _cases())
def test_odd_tables(spark, odd, name):
    if name in HEAVY:
        pytest.skip("covered on the smallest scale")
    df = getattr(runners, name)(spark, odd)
    assert_same_rows(df, _sql_for(name), odd, ordered=(name == "customer_log_sorted"))


def test_sorted_log_is_in_code_point_order(spark, odd):
    emails = [r.email for r in runners.customer_log_sorted(spark, odd).collect()]
    assert emails == sorted(emails, key=lambda e: e.encode("utf-8"))
    assert any(e[0].isupper() for e in emails) and any(e[0].islower() for e in emails)
