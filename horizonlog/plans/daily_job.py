"""The daily snapshot run.

``run_daily_snapshot`` resolves the run date once, creates the target table
if it is missing, computes the customer log and replaces the day-before
partition in one write. The input profile (column types and non-NULL counts,
NULL order dates, date range) and the published row count are collected
with ``observe`` during that same write, so the source is scanned once; the
preview is a three-row ``limit``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from horizonlog.config import HORIZONS
from horizonlog.functions.calendar import to_date_value
from horizonlog.functions.parsing import parse_order_day
from horizonlog.operators.metrics import customer_log
from horizonlog.operators.prepare import validate_line_items
from horizonlog.plans.snapshot_table import (create_snapshot_table, day_label,
                                             publish_partition, read_partition)
from horizonlog.sources.tables import read_source

log = logging.getLogger("horizonlog.daily")


def _profile_metrics(raw: DataFrame) -> list:
    day = parse_order_day("order_date")
    metrics = [F.count(F.lit(1)).alias("rows"),
               F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
               F.min(day).alias("min_date"), F.max(day).alias("max_date")]
    metrics += [F.count(F.col(f"`{c}`")).alias(f"non_null__{c}") for c in raw.columns]
    return metrics


def run_daily_snapshot(spark: SparkSession, source, target_table: str, location: str,
                       as_of=None, legacy_freq: bool = False, horizons=HORIZONS,
                       strict_quarantine: str | None = None) -> dict:
    """Publish customer_log(as_of) as partition as_of - 1 of the target table.

    ``source`` is a catalog name, a Parquet path or a DataFrame of raw line
    items. ``as_of`` defaults to today's UTC date, read once. With
    ``strict_quarantine``, a new folder for rejected rows, the run fails before
    it touches the table if any line item cannot be read. Returns a run summary
    with the input profile and the number of customers published.
    """
    as_of = to_date_value(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    day = day_label(as_of)
    raw = source if isinstance(source, DataFrame) else read_source(spark, source)

    if strict_quarantine:
        validate_line_items(raw, strict_quarantine, strict=True)
    create_snapshot_table(spark, target_table, location, horizons)
    preview = [r.asDict() for r in raw.limit(3).collect()]
    log.info("run %s -> partition %s; preview: %s", as_of, day, preview)

    profile = Observation("input_profile")
    published = Observation("published")
    observed = raw.observe(profile, *_profile_metrics(raw))
    result = (customer_log(observed, as_of, horizons, legacy_freq)
              .observe(published, F.count(F.lit(1)).alias("rows")))
    publish_partition(spark, target_table, result, day, horizons)

    stats = profile.get
    column_profile = [{"column": c, "dtype": t, "non_null": stats.get(f"non_null__{c}"),
                       "rows": stats.get("rows")} for c, t in raw.dtypes]
    summary = {"as_of": as_of, "partition_date": day,
               "rows_in": stats.get("rows"), "null_order_dates": stats.get("null_order_dates"),
               "min_date": stats.get("min_date"), "max_date": stats.get("max_date"),
               "column_profile": column_profile, "preview": preview,
               "rows_published": published.get.get("rows", 0)}
    log.info("column profile: %s", column_profile)
    log.info("NULL order dates: %s; date range %s .. %s", summary["null_order_dates"],
             summary["min_date"], summary["max_date"])
    log.info("%s rows published to %s partition %s", summary["rows_published"],
             target_table, day)
    return summary


def daily_snapshot_job(spark: SparkSession, source, target_table: str, location: str,
                       as_of=None, legacy_freq: bool = False) -> DataFrame:
    """Run the daily job and return the published partition read back."""
    summary = run_daily_snapshot(spark, source, target_table, location, as_of, legacy_freq)
    return read_partition(spark, target_table, summary["partition_date"])


def _daily_sql() -> str:
    from horizonlog.plans.snapshot_table import _log_with_day_sql
    from horizonlog.config import DEFAULT_RUN_DATE
    return _log_with_day_sql(DEFAULT_RUN_DATE)


DAILY_SNAPSHOT_JOB_SQL = _daily_sql()
