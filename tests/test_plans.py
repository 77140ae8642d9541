"""Physical plans: pushdown, pruning, one raw shuffle, no Python in the hot path."""

import contextlib
import io
import re

from horizonlog.operators import analytics, metrics
from horizonlog.sources.tables import read_line_items


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_customer_log_plan(spark, sf001):
    df = metrics.customer_log(read_line_items(spark, sf001), "2024-12-31")
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(email), Not(EqualTo(email,))]" in text
    assert ("ReadSchema: struct<order_id:string,email:string,order_date:string,"
            "quantity:string,price:string>") in text
    assert "Expand" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    # Node details are numbered from the scan up: the first shuffle of raw
    # rows is fed by a partial aggregate.
    details = [d for d in re.split(r"\n(?=\(\d+\) )", text.split("\n\n", 1)[1])
               if d.startswith("(")]
    kinds = [d.split("\n", 1)[0].split(" ", 1)[1].strip() for d in details]
    first = kinds.index("Exchange")
    assert kinds[first - 1] == "HashAggregate" and "partial_sum" in details[first - 1]
    assert kinds.count("Exchange") == 4


def test_point_in_time_pushes_arrival_filter(spark, sf001):
    df = metrics.point_in_time_customer_log(read_line_items(spark, sf001), "2024-07-01")
    assert "LessThan(ingested_at,2024-07-01T00:00)" in _formatted(df)


def test_customer_totals_are_added_up_in_sorted_order(spark, sf001):
    # a hash aggregate would keep wide totals of all of a task's customers in memory
    text = _formatted(metrics.customer_log(read_line_items(spark, sf001), "2024-12-31"))
    last = [line for line in text.split("\n\n", 1)[0].splitlines() if "Aggregate" in line][0]
    assert "SortAggregate" in last


def test_customer_totals_are_added_up_in_sorted_order_without_emails_in_the_result(spark, sf001):
    text = _formatted(analytics.horizon_maturity_counts(read_line_items(spark, sf001)))
    # from the last step down: two aggregates count customers, the next adds up each one
    kinds = re.findall(r"\b(\w*Aggregate)\b", text.split("\n\n", 1)[0])
    assert kinds[2] == "SortAggregate"
