"""Laws of the customer log that hold on any input."""

import pytest
from pyspark.sql import functions as F

from horizonlog.config import HORIZONS
from horizonlog.operators import metrics, quality
from horizonlog.sources.tables import read_line_items

AS_OF = "2024-12-31"


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_line_items(spark, odd)


@pytest.fixture(scope="module")
def log_rows(raw):
    return metrics.customer_log(raw, AS_OF).collect()


def test_counts_never_fall_and_never_exceed_lifetime(log_rows):
    for r in log_rows:
        freqs = [r[f"freq_{n}_days"] for n in HORIZONS]
        known = [f for f in freqs if f is not None]
        assert known == sorted(known)
        assert all(f <= r.lifetime_order_cnt for f in known)


def test_null_horizon_makes_longer_ones_null(log_rows):
    for r in log_rows:
        nulls = [r[f"spend_{n}_days"] is None for n in HORIZONS]
        first_null = nulls.index(True) if True in nulls else len(nulls)
        assert all(nulls[first_null:])




def test_checks_find_nothing(raw):
    assert quality.customer_log_checks(raw, AS_OF).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark, raw, log_rows):
    shuffled = raw.repartition(13).orderBy(F.rand(3))
    other = metrics.customer_log(shuffled, AS_OF).collect()
    key = lambda r: r.email
    assert sorted(map(tuple, other), key=str) == sorted(map(tuple, log_rows), key=str)


def test_as_of_changes_masks_not_rows(raw):
    early = metrics.customer_log(raw, "2022-01-01").select(
        "email", "lifetime_spend", "lifetime_order_cnt").collect()
    late = metrics.customer_log(raw, AS_OF).select(
        "email", "lifetime_spend", "lifetime_order_cnt").collect()
    assert sorted(map(tuple, early), key=str) == sorted(map(tuple, late), key=str)
