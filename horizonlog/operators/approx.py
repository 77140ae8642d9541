"""Approximate and sampled views for dashboards and quick analysis.

Sketch aggregates (HyperLogLog++, Greenwald-Khanna quantiles) merge
partial states across tasks, so each is one pass with a fixed memory per
group whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.functions.calendar import order_week
from horizonlog.operators.metrics import customer_log
from horizonlog.operators.prepare import TYPED_LINES_SQL, with_typed_columns

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Log2 of the distinct-customer sketch's buckets: 2^14 buckets give a
# relative standard error of about 0.8%, far inside the 5% a report allows.
SKETCH_LG_K = 14

# Rank accuracy of the quantile sketch: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000

# Products at or above this share of all units are reported (the report
# promises every product from 1% and none below 0.5%).
TOP_SKU_SHARE = 0.0075


def approx_weekly_customers(raw: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact lines and sketched distinct customers per %Y-%W week.

    One HyperLogLog sketch per order day (a partial aggregate over the
    lines), then the day sketches of each week are merged: daily sketches
    serve any period without rescanning lines, and the week label is
    computed on day rows only.
    """
    lines = with_typed_columns(raw).where(F.col("order_day").isNotNull())
    valid = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.col("email"))
    days = lines.groupBy("order_day").agg(F.count(F.lit(1)).alias("lines"),
                                          F.hll_sketch_agg(valid, lg_config_k).alias("sketch"))
    weeks = days.groupBy(order_week("order_day").alias("week")).agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("sketch").alias("sketch"))
    return weeks.select("week", "lines",
                        F.hll_sketch_estimate("sketch").alias("approx_customers"))


def approx_lifetime_spend_quantiles(raw: DataFrame, as_of=DEFAULT_RUN_DATE,
                                    probabilities=QUANTILE_PROBABILITIES) -> DataFrame:
    """Percentiles of lifetime spend and AOV from one quantile-sketch pass."""
    log = customer_log(raw, as_of)
    ps = [float(p) for p in probabilities]
    wide = log.agg(
        F.percentile_approx("lifetime_spend", ps, QUANTILE_ACCURACY).alias("s"),
        F.percentile_approx("lifetime_aov", ps, QUANTILE_ACCURACY).alias("a"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                        F.col("s").alias("spend_q"), F.col("a").alias("aov_q"))
    return wide.select(F.inline(rows)).select(
        F.col("p").cast("double"), F.col("spend_q").cast("double"), F.col("aov_q").cast("double"))


def approx_top_skus(raw: DataFrame, min_share: float = TOP_SKU_SHARE) -> DataFrame:
    """Products selling at least ``min_share`` of all units, largest first.

    Units per product come from one partial-aggregation pass (one row per
    product and task), which is exact, so the reported units carry no error.
    """
    lines = with_typed_columns(raw).where(F.col("sku").isNotNull())
    units = lines.groupBy("sku").agg(F.sum("quantity_value").alias("units"))
    total = units.agg(F.sum("units").alias("t")).first()["t"] or 0.0
    top = units.where(F.col("units") >= F.lit(min_share * total)) if total > 0 \
        else units.limit(0)
    # Only products above the share cut remain: at most 1 / min_share rows.
    order = Window.orderBy(F.desc("units"), F.asc("sku"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "sku",
                      F.col("units").cast("double").alias("approx_units"))


def sample_key(email, seed: int):
    """A uniform number in [0, 1) fixed by the email text and the seed."""
    h = F.xxhash64(email, F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def customer_sample_log(raw: DataFrame, as_of=DEFAULT_RUN_DATE, fraction: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """A reproducible sample of customers, kept by a hash of email and seed."""
    log = customer_log(raw, as_of)
    return (log.where(sample_key(F.col("email"), seed) < F.lit(float(fraction)))
            .select("email", "lifetime_spend", "lifetime_order_cnt", "spend_365_days",
                    "freq_365_days"))


APPROX_TOP_SKUS_SQL = f"""WITH {TYPED_LINES_SQL},
u AS (SELECT sku, SUM(quantity_value) AS units FROM typed WHERE sku IS NOT NULL GROUP BY sku),
t AS (SELECT SUM(units) AS total FROM u)
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku,
       units AS approx_units
FROM u, t WHERE units >= {TOP_SKU_SHARE} * total"""
