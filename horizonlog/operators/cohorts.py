"""Acquisition anchors: first order day, ages, cutoffs, cohorts, orders.

A customer's first order day is a grouped ``min`` (partial aggregation, so a
customer holding a third of all rows costs no more than any other) joined
back to the lines. The join is a plain equi-join: AQE turns it into a
broadcast when the per-customer side measures small at runtime and splits a
skewed partition of the line side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.functions.calendar import date_lit, month_label
from horizonlog.functions.parsing import money_total, parse_order_day
from horizonlog.operators.prepare import TYPED_LINES_SQL, customer_lines


def _dated_lines(raw: DataFrame) -> DataFrame:
    return raw.select("line_item_id", "email", "order_id",
                      parse_order_day("order_date").alias("order_day"))


def first_order_dates(raw: DataFrame) -> DataFrame:
    """Acquisition day per non-NULL email ('' included), NULL if none dated."""
    return (_dated_lines(raw).where(F.col("email").isNotNull())
            .groupBy("email").agg(F.min("order_day").alias("first_order_date")))


def customer_first_days(lines: DataFrame) -> DataFrame:
    """First order day of each customer of already-typed customer lines."""
    return lines.groupBy("email").agg(F.min("order_day").alias("first_order_date"))


def attach_first_order(raw: DataFrame) -> DataFrame:
    """Every line with its customer's first order day (NULL for a NULL email)."""
    lines = _dated_lines(raw)
    return (lines.join(first_order_dates(raw), "email", "left")
            .select("line_item_id", "email", "order_day", "first_order_date"))


def customer_age_days(raw: DataFrame) -> DataFrame:
    """Whole days from the first order to each line; 0 on the first day."""
    return (attach_first_order(raw)
            .select("line_item_id", "email",
                    F.datediff("order_day", "first_order_date").alias("age")))


def cutoff_date(raw: DataFrame, n: int = 60) -> DataFrame:
    """First order day plus N calendar days, per customer with a first day."""
    return (first_order_dates(raw).where(F.col("first_order_date").isNotNull())
            .select("email", "first_order_date",
                    F.date_add("first_order_date", n).alias("cutoff")))


def first_order_month(raw: DataFrame) -> DataFrame:
    """Acquisition cohort label ``yyyy-MM`` per customer with a first day."""
    return (first_order_dates(raw).where(F.col("first_order_date").isNotNull())
            .select("email", month_label("first_order_date").alias("cohort")))


def _customer_lines_with_first(raw: DataFrame) -> DataFrame:
    lines = customer_lines(raw)
    return lines.join(customer_first_days(lines), "email", "inner")


def horizon_filter(raw: DataFrame, n: int = 60) -> DataFrame:
    """Lines bought within N days of the customer's first order (day N included)."""
    aged = (_customer_lines_with_first(raw)
            .withColumn("age", F.datediff("order_day", "first_order_date")))
    return (aged.where(F.col("age").between(0, n))
            .select("line_item_id", "email", "order_id", "order_day", "age"))


def maturity_filter(raw: DataFrame, n: int = 60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Lines of customers whose first order day + N <= as_of."""
    lines = _customer_lines_with_first(raw)
    return (lines.where(F.date_add("first_order_date", n) <= date_lit(as_of))
            .select("line_item_id", "email", "order_id", "order_day", "first_order_date"))


def _order_days(raw: DataFrame) -> DataFrame:
    # Imported here: metrics builds on this module's neighbours.
    from horizonlog.operators.metrics import order_day_facts
    return order_day_facts(customer_lines(raw))


def customer_orders(raw: DataFrame, order_days: DataFrame | None = None) -> DataFrame:
    """One row per (email, order_id): first and last line day, lines, revenue.

    Built from the (email, order, day) facts, a partial aggregate keyed by
    the order, so a customer with a third of all rows still spreads over
    every task.
    """
    facts = order_days if order_days is not None else _order_days(raw)
    return (facts.where(F.col("order_id").isNotNull())
            .groupBy("email", "order_id")
            .agg(F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day"),
                 F.sum("lines").alias("lines"),
                 money_total(F.sum("rev"), F.sum("rev_huge")).alias("revenue")))


def order_totals(raw: DataFrame) -> DataFrame:
    """One row per (email, order_id): day span, line count, revenue, age.

    The age is measured from the customer's first order day over all of
    its lines, including lines without an order id. Orders and first days
    come from the same (email, order, day) facts, so the lines are scanned
    and shuffled once.
    """
    facts = _order_days(raw)
    firsts = facts.groupBy("email").agg(F.min("order_day").alias("first_order_date"))
    return (customer_orders(raw, facts).join(firsts, "email", "left")
            .select("email", "order_id", "first_day", "last_day", "lines",
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.datediff("first_day", "first_order_date").alias("age_days")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_FIRSTS = """firsts AS (SELECT email, MIN(order_day) AS first_order_date FROM typed
                WHERE email IS NOT NULL GROUP BY email)"""
_CUST = """cust AS (SELECT * FROM typed WHERE email IS NOT NULL AND email <> ''),
cfirst AS (SELECT email, MIN(order_day) AS first_order_date FROM cust GROUP BY email)"""

FIRST_ORDER_DATE_SQL = f"""WITH {TYPED_LINES_SQL}, {_FIRSTS}
SELECT email, first_order_date FROM firsts"""

ATTACH_FIRST_ORDER_SQL = f"""WITH {TYPED_LINES_SQL}, {_FIRSTS}
SELECT t.line_item_id, t.email, t.order_day, f.first_order_date
FROM typed t LEFT JOIN firsts f ON t.email = f.email"""

CUSTOMER_AGE_DAYS_SQL = f"""WITH {TYPED_LINES_SQL}, {_FIRSTS}
SELECT t.line_item_id, t.email, CAST(datediff('day', f.first_order_date, t.order_day) AS INTEGER) AS age
FROM typed t LEFT JOIN firsts f ON t.email = f.email"""

CUTOFF_DATE_SQL = f"""WITH {TYPED_LINES_SQL}, {_FIRSTS}
SELECT email, first_order_date, CAST(first_order_date + INTERVAL 60 DAY AS DATE) AS cutoff
FROM firsts WHERE first_order_date IS NOT NULL"""

FIRST_ORDER_MONTH_SQL = f"""WITH {TYPED_LINES_SQL}, {_FIRSTS}
SELECT email, strftime(first_order_date, '%Y-%m') AS cohort
FROM firsts WHERE first_order_date IS NOT NULL"""

HORIZON_FILTER_SQL = f"""WITH {TYPED_LINES_SQL}, {_CUST}
SELECT * FROM (
  SELECT c.line_item_id, c.email, c.order_id, c.order_day,
         CAST(datediff('day', f.first_order_date, c.order_day) AS INTEGER) AS age
  FROM cust c JOIN cfirst f USING (email)) WHERE age BETWEEN 0 AND 60"""

MATURITY_FILTER_SQL = f"""WITH {TYPED_LINES_SQL}, {_CUST}
SELECT c.line_item_id, c.email, c.order_id, c.order_day, f.first_order_date
FROM cust c JOIN cfirst f USING (email)
WHERE f.first_order_date + INTERVAL 60 DAY <= DATE '{DEFAULT_RUN_DATE}'"""

ORDER_TOTALS_SQL = f"""WITH {TYPED_LINES_SQL}, {_CUST}
SELECT o.email, o.order_id, o.first_day, o.last_day, o.lines, o.revenue,
       CAST(datediff('day', f.first_order_date, o.first_day) AS INTEGER) AS age_days
FROM (SELECT email, order_id, MIN(order_day) AS first_day, MAX(order_day) AS last_day,
             COUNT(*) AS lines,
             CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(38,18))), 0) AS DOUBLE) AS revenue
      FROM cust WHERE order_id IS NOT NULL GROUP BY email, order_id) o
LEFT JOIN cfirst f USING (email)"""
