"""Monthly revenue for the books, in which closed months never change.

Every version of a line item posts its revenue when it arrives, and takes back that
of the version before. A posting is booked in the month of the order while that month
is open, and otherwise in the month it is made. So late and corrected lines appear
as adjustments in an open month. A month closes some days after its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.functions.calendar import month_index, month_label, to_date_value
from horizonlog.functions.parsing import money_sum
from horizonlog.operators.prepare import TYPED_LINES_SQL, latest_versions, with_typed_columns
from horizonlog.streaming.versioned import VersionedTables

CLOSE_DAY = 6

LEDGER_SCHEMA = T.StructType([
    T.StructField("booked_month", T.StringType()), T.StructField("order_month", T.StringType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("part", T.IntegerType())])


def closes_on(month, close_day: int) -> Column:
    """The day on whose start a month, given by its first day, closes."""
    return F.date_add(F.add_months(month, 1), close_day - 1)


def revenue_postings(raw: DataFrame, as_of, close_day: int = CLOSE_DAY) -> DataFrame:
    """``booked``, ``ordered`` (first days of months) and ``amount`` of every posting.

    Counts what arrived before ``as_of``. A version without revenue or order day is
    worth nothing. One that leaves revenue and month as they were posts nothing.
    """
    cutoff = F.lit(f"{to_date_value(as_of)} 00:00:00").cast("timestamp_ntz")
    versions = with_typed_columns(latest_versions(
        raw.where(F.col("ingested_at") < cutoff), ("line_item_id", "ingested_at")))
    worth = F.when(F.col("order_day").isNotNull() & F.col("revenue").isNotNull(), F.struct(
        F.trunc("order_day", "month").alias("ordered"), F.col("revenue").alias("amount")))
    by_item = Window.partitionBy("line_item_id").orderBy("ingested_at")
    taken_back = F.when(F.col("before").isNotNull(), F.struct(
        F.col("before.ordered").alias("ordered"), (-F.col("before.amount")).alias("amount")))
    booked = F.when(F.col("ingested_at") < closes_on("ordered", close_day), F.col("ordered")) \
        .otherwise(F.trunc("ingested_at", "month"))
    return (versions.select("line_item_id", "ingested_at", worth.alias("worth"))
            .withColumn("before", F.lag("worth").over(by_item))
            .where(~F.col("worth").eqNullSafe(F.col("before")))
            .select("ingested_at", F.explode(F.array_compact(F.array("worth", taken_back)))
                    .alias("posting"))
            .select("ingested_at", "posting.*")
            .select(booked.alias("booked"), "ordered", "amount"))


def update_ledger(spark: SparkSession, raw: DataFrame, root: str, as_of=DEFAULT_RUN_DATE,
                  close_day: int = CLOSE_DAY) -> DataFrame:
    """Bring the ledger stored under ``root`` up to ``as_of``; returns it.

    Months that were closed at the last run stay as stored, whatever the lines say now.
    All others are computed anew and become current in one step, so a run that was
    stopped can be repeated. A run date before the last one is refused.
    """
    if not 1 <= close_day <= 28:
        raise ValueError("close_day must be a day that every month has, 1 to 28")
    tables = VersionedTables(spark, root, {"ledger": LEDGER_SCHEMA})
    before, run_day = tables.latest(), to_date_value(as_of).toordinal()
    if run_day < before.batch_id:
        raise ValueError(f"the ledger was already run for {dt.date.fromordinal(before.batch_id)}")
    postings = revenue_postings(raw, as_of, close_day)
    held = [int(part) for part in before.folders.get("ledger", {})]
    if before.batch_id > 0:
        last_run = dt.date.fromordinal(before.batch_id)
        postings = postings.where(closes_on("booked", close_day) > F.lit(last_run))
        # the latest closed month is the last one, or the one before until close_day
        closed = last_run.year * 12 + last_run.month - (1 if last_run.day >= close_day else 2)
        held = [part for part in held if part > closed]
    ledger = postings.groupBy("booked", "ordered").agg(money_sum("amount").alias("revenue")).select(
        month_label("booked").alias("booked_month"), month_label("ordered").alias("order_month"),
        "revenue", month_index("booked").alias("part"))
    tables.publish(before, run_day, replaced={"ledger": (ledger, held)})
    return read_ledger(spark, root)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month it is booked in and month of the orders."""
    tables = VersionedTables(spark, root, {"ledger": LEDGER_SCHEMA})
    return tables.read("ledger", tables.latest()).drop("part")


# Reference SQL (DuckDB) for the default run date and closing day.
MONTHLY_REVENUE_LEDGER_SQL = f"""WITH {TYPED_LINES_SQL},
versions AS (
  SELECT line_item_id, ingested_at,
         CASE WHEN revenue IS NOT NULL THEN date_trunc('month', order_day) END AS m,
         CASE WHEN order_day IS NOT NULL THEN revenue END AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id, ingested_at ORDER BY
          encode(order_id) DESC NULLS LAST, encode(email) DESC NULLS LAST,
          encode(order_date) DESC NULLS LAST, encode(sku) DESC NULLS LAST,
          encode(sku_name) DESC NULLS LAST, encode(quantity) DESC NULLS LAST,
          encode(price) DESC NULLS LAST, encode(partition_date) DESC NULLS LAST) AS k
        FROM typed WHERE ingested_at < TIMESTAMP '{DEFAULT_RUN_DATE}') WHERE k = 1),
steps AS (SELECT *, lag(m) OVER w AS m0, lag(r) OVER w AS r0 FROM versions
          WINDOW w AS (PARTITION BY line_item_id ORDER BY ingested_at)),
postings AS (
  SELECT ingested_at, m, r FROM steps WHERE m IS NOT NULL AND (m, r) IS DISTINCT FROM (m0, r0)
  UNION ALL
  SELECT ingested_at, m0, -r0 FROM steps WHERE m0 IS NOT NULL AND (m, r) IS DISTINCT FROM (m0, r0))
SELECT strftime(CASE WHEN ingested_at < m + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAY - 1} DAY
                     THEN m ELSE date_trunc('month', ingested_at) END, '%Y-%m') AS booked_month,
       strftime(m, '%Y-%m') AS order_month,
       CAST(SUM(CAST(r AS DECIMAL(38,18))) AS DOUBLE) AS revenue
FROM postings GROUP BY 1, 2"""
