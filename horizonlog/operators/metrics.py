"""Customer measures: lifetime totals and first-N-day horizons.

Plan (one scan of the line items, no window over raw lines):

1. ``order_day_facts`` — lines grouped by (email, order_id, order_day) with a
   map-side partial aggregate; this is the only shuffle of raw rows, and it
   hashes on the order so a customer holding a third of all rows still
   spreads over every task.
2. ``customer_day_facts`` — the order's first dated day comes from a window
   over (email, order_id) on the reduced rows; then rows collapse to
   (email, order_day) with revenue and the number of orders that start that
   day. A customer has at most one row per calendar day, so every later
   group is bounded by the calendar, not by the data.
3. ``customer_totals`` — a window ``min(order_day)`` over email gives the
   first order day on those bounded rows, and one aggregate on the same
   partitioning (no further exchange) adds lifetime and per-horizon sums.
4. ``customer_log`` — masks immature horizons for the run date and shapes the
   27 published columns. Money is summed as exact decimal and published as
   double; AOV divides the double spend by the count.

Rules kept: horizons are cumulative and inclusive (age 0..N); a customer is
mature for N when first_order_date + N <= as_of; as_of never filters rows;
emails compare exactly and only NULL and '' are dropped; repeated lines all
count; an order counts once, from its earliest dated line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.config import DEFAULT_RUN_DATE, HORIZONS
from horizonlog.functions.calendar import date_lit, to_date_value
from horizonlog.functions.parsing import (money_from_parts, money_sum_parts, money_total,
                                          parse_order_day)
from horizonlog.operators.prepare import TYPED_LINES_SQL, customer_lines
from horizonlog.schema import customer_log_columns

# In the legacy published layout these count columns carry the 60-day count.
LEGACY_FREQ_HORIZONS = (120, 150, 180, 365)
LEGACY_FREQ_SOURCE = 60


def order_day_facts(lines: DataFrame) -> DataFrame:
    """(email, order_id, order_day) grain: exact revenue and line count.

    This aggregate sees every raw row, so revenue is summed in the cheap
    exact form (whole millionths as longs, wide decimals only for the rest).
    """
    return (lines.groupBy("email", "order_id", "order_day")
            .agg(*money_sum_parts("revenue", "rev"), F.count(F.lit(1)).alias("lines"))
            .select("email", "order_id", "order_day", money_from_parts("rev").alias("rev"),
                    "rev_huge", "lines"))


def customer_day_facts(order_days: DataFrame, gathered_by: tuple[str, ...] = ()) -> DataFrame:
    """(email, order_day) grain: revenue, lines and orders starting that day.

    An order starts on its earliest dated line; an order with no dated line
    starts on the NULL day (it counts for lifetime only). Lines without an
    order id add revenue but start no order.

    If rows are partitioned by the columns ``gathered_by``, with every order in one
    partition, they aren't shuffled again; days then come per value of these columns.
    """
    order_start = F.min("order_day").over(Window.partitionBy(*gathered_by, "email", "order_id"))
    starts_here = F.col("order_id").isNotNull() & F.col("order_day").eqNullSafe(order_start)
    return (order_days
            .withColumn("starts_here", starts_here)
            .groupBy(*gathered_by, "email", "order_day")
            .agg(F.sum("rev").alias("rev"), F.sum("rev_huge").alias("rev_huge"),
                 F.count_if("starts_here").alias("orders_started"),
                 F.sum("lines").alias("lines")))


def customer_totals(customer_days: DataFrame, horizons=HORIZONS,
                    gathered_by: tuple[str, ...] = ()) -> DataFrame:
    """Per customer: first/latest day, lifetime and unmasked horizon sums.

    ``rev_N`` and ``orders_N`` cover ages 0..N whatever the run date; masking
    for maturity happens in ``customer_log`` so one totals table serves any
    number of run dates. If rows are partitioned by the columns ``gathered_by``,
    with every customer in one partition, they aren't shuffled again.
    """
    first = F.min("order_day").over(Window.partitionBy(*gathered_by, "email"))
    days = customer_days.withColumn("first_day", first)
    aggs = [F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("latest_order_date"),
            F.sum("rev").alias("lifetime_rev"), F.sum("rev_huge").alias("lifetime_huge"),
            F.sum("orders_started").alias("lifetime_orders"),
            F.sum("lines").alias("lines")]
    for n in horizons:
        inside = F.col("order_day") <= F.date_add("first_day", n)
        aggs.append(F.sum(F.when(inside, F.col("rev"))).alias(f"rev_{n}"))
        aggs.append(F.sum(F.when(inside, F.col("rev_huge"))).alias(f"huge_{n}"))
        aggs.append(F.sum(F.when(inside, F.col("orders_started"))).alias(f"orders_{n}"))
    # The window leaves the rows sorted by customer. With a text among its results, the
    # aggregate adds them up in that order, one customer at a time. Otherwise it would keep
    # wide totals of all of a task's customers in memory. Every customer has an email; asking
    # for it keeps the text there in reports that don't show it.
    return (days.groupBy(*gathered_by, F.col("email").alias("customer"))
            .agg(F.max("email").alias("email"), *aggs).drop("customer")
            .where(F.col("email").isNotNull()))


def customer_totals_from_raw(raw: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Steps 1-3 from raw line items."""
    return customer_totals(customer_day_facts(order_day_facts(customer_lines(raw))), horizons)


def _money_out(exact: str, huge: str):
    return F.coalesce(money_total(exact, huge), F.lit(0.0))


def _ratio(num, den):
    return F.when(den != 0, num / den)


def is_mature(first_day, n: int, as_of) -> "F.Column":
    """Customer old enough for horizon N on the run date (equality counts)."""
    return first_day.isNotNull() & (F.date_add(first_day, n) <= date_lit(as_of))


def horizon_measures(totals: DataFrame, n: int, as_of) -> list:
    """spend/freq/aov for one horizon, NULL unless the customer is mature."""
    mature = is_mature(F.col("first_order_date"), n, as_of)
    spend = F.when(mature, _money_out(f"rev_{n}", f"huge_{n}"))
    freq = F.when(mature, F.coalesce(F.col(f"orders_{n}"), F.lit(0))).cast("int")
    aov = F.when(mature, _ratio(_money_out(f"rev_{n}", f"huge_{n}"), F.col(f"orders_{n}")))
    return [spend.alias(f"spend_{n}_days"), freq.alias(f"freq_{n}_days"),
            aov.cast("double").alias(f"aov_{n}_days")]


def lifetime_measures(totals: DataFrame) -> list:
    spend = _money_out("lifetime_rev", "lifetime_huge")
    count = F.coalesce(F.col("lifetime_orders"), F.lit(0)).cast("int")
    return [F.col("email"), F.col("first_order_date"), F.col("latest_order_date"),
            spend.alias("lifetime_spend"), count.alias("lifetime_order_cnt"),
            _ratio(spend, count).cast("double").alias("lifetime_aov")]


def log_from_totals(totals: DataFrame, as_of, horizons=HORIZONS,
                    legacy_freq: bool = False) -> DataFrame:
    """Mask and shape the 27 published columns for one run date."""
    cols = lifetime_measures(totals)
    for n in horizons:
        cols += horizon_measures(totals, n, as_of)
    log = totals.select(*cols)
    if legacy_freq:
        log = legacy_layout(log, horizons)
    return log.select(*customer_log_columns(horizons))


def legacy_layout(log: DataFrame, horizons=HORIZONS) -> DataFrame:
    """The legacy published layout: later count slots carry the 60-day count."""
    for n in LEGACY_FREQ_HORIZONS:
        if n in horizons and LEGACY_FREQ_SOURCE in horizons:
            log = log.withColumn(f"freq_{n}_days", F.col(f"freq_{LEGACY_FREQ_SOURCE}_days"))
    return log


def customer_log(raw: DataFrame, as_of=DEFAULT_RUN_DATE, horizons=HORIZONS,
                 legacy_freq: bool = False) -> DataFrame:
    """Flagship: one row per customer, lifetime measures and every horizon."""
    return log_from_totals(customer_totals_from_raw(raw, horizons), as_of, horizons, legacy_freq)


def customer_log_legacy_layout(raw: DataFrame, as_of=DEFAULT_RUN_DATE,
                               horizons=HORIZONS) -> DataFrame:
    return customer_log(raw, as_of, horizons, legacy_freq=True)


def customer_log_sorted(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Email and lifetime spend in binary (code point) email order."""
    return customer_log(raw, as_of).select("email", "lifetime_spend").orderBy("email")


def lifetime_stats(raw: DataFrame) -> DataFrame:
    totals = customer_totals_from_raw(raw, horizons=())
    return totals.select(*lifetime_measures(totals)[:5])


def lifetime_aov(raw: DataFrame) -> DataFrame:
    totals = customer_totals_from_raw(raw, horizons=())
    return totals.select("email", lifetime_measures(totals)[5])


def horizon_spend_freq(raw: DataFrame, n: int = 60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Mature customers only: spend and distinct orders over ages 0..N."""
    totals = customer_totals_from_raw(raw, horizons=(n,))
    spend, freq, _ = horizon_measures(totals, n, as_of)
    return (totals.where(is_mature(F.col("first_order_date"), n, as_of))
            .select("email", spend.alias("spend_n_days"), freq.alias("freq_n_days")))


def horizon_aov(raw: DataFrame, n: int = 60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    totals = customer_totals_from_raw(raw, horizons=(n,))
    aov = horizon_measures(totals, n, as_of)[2]
    return (totals.where(is_mature(F.col("first_order_date"), n, as_of))
            .select("email", aov.alias("aov_n_days")))


def attach_horizon_metrics(raw: DataFrame, n: int = 30, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Lifetime table widened by one horizon, NULL for immature customers."""
    totals = customer_totals_from_raw(raw, horizons=(n,))
    life = lifetime_measures(totals)
    spend, freq, aov = horizon_measures(totals, n, as_of)
    return totals.select(life[0], life[3], life[4], spend.alias("spend_n"),
                         freq.alias("freq_n"), aov.alias("aov_n"))


def output_row_count(raw: DataFrame) -> DataFrame:
    """Customers a run publishes: distinct emails other than NULL and ''."""
    emails = raw.where(F.col("email").isNotNull() & (F.col("email") != "")).select("email")
    return emails.distinct().agg(F.count(F.lit(1)).alias("rows"))


def known_lines(raw: DataFrame, as_of) -> DataFrame:
    """Lines known before a past run date: dated before it and ingested by then.

    The arrival filter compares the raw ``ingested_at`` column with a literal,
    so it is pushed into the Parquet scan; the day filter follows parsing.
    """
    cutoff = F.lit(f"{to_date_value(as_of)} 00:00:00").cast("timestamp_ntz")
    return (raw.where(F.col("ingested_at") < cutoff)
            .where(parse_order_day("order_date") <= F.date_sub(date_lit(as_of), 1)))


def point_in_time_customer_log(raw: DataFrame, as_of, horizons=HORIZONS) -> DataFrame:
    """The customer log as a run on ``as_of`` would have computed it."""
    return customer_log(known_lines(raw, as_of), as_of, horizons)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Written with COUNT(DISTINCT) and FILTER so that it
# shares nothing with the Spark plan above.

def _customer_log_sql(horizons, as_of, legacy: bool = False) -> str:
    money = "CAST(revenue AS DECIMAL(38,18))"
    horizon_aggs = ",\n".join(
        f"  SUM({money}) FILTER (WHERE age <= {n}) AS s{n}" for n in horizons)
    freq_aggs = ",\n".join(
        f"  COUNT(DISTINCT order_id) FILTER (WHERE start_age <= {n}) AS f{n}" for n in horizons)
    out = []
    for n in horizons:
        mature = f"(a.first_order_date + INTERVAL {n} DAY <= DATE '{as_of}')"
        spend = f"CAST(COALESCE(a.s{n}, 0) AS DOUBLE)"
        src = LEGACY_FREQ_SOURCE if legacy and n in LEGACY_FREQ_HORIZONS else n
        fsrc_mature = f"(a.first_order_date + INTERVAL {src} DAY <= DATE '{as_of}')"
        out.append(f"CASE WHEN {mature} THEN {spend} END AS spend_{n}_days")
        out.append(f"CASE WHEN {fsrc_mature} THEN CAST(COALESCE(f.f{src}, 0) AS INTEGER) END "
                   f"AS freq_{n}_days")
        out.append(f"CASE WHEN {mature} AND COALESCE(f.f{n}, 0) <> 0 "
                   f"THEN {spend} / COALESCE(f.f{n}, 0) END AS aov_{n}_days")
    outs = ",\n  ".join(out)
    return f"""WITH {TYPED_LINES_SQL},
lines AS (SELECT email, order_id, order_day, revenue FROM typed
          WHERE email IS NOT NULL AND email <> ''),
firsts AS (SELECT email, MIN(order_day) AS first_day FROM lines GROUP BY email),
starts AS (SELECT email, order_id, MIN(order_day) AS start_day FROM lines
           WHERE order_id IS NOT NULL GROUP BY email, order_id),
aged AS (SELECT l.*, datediff('day', f.first_day, l.order_day) AS age
         FROM lines l JOIN firsts f USING (email)),
a AS (SELECT email, MIN(order_day) AS first_order_date, MAX(order_day) AS latest_order_date,
  COALESCE(SUM({money}), 0) AS spend, COUNT(DISTINCT order_id) AS cnt,
{horizon_aggs}
  FROM aged GROUP BY email),
f AS (SELECT s.email,
{freq_aggs}
  FROM (SELECT s.*, datediff('day', f.first_day, s.start_day) AS start_age
        FROM starts s JOIN firsts f USING (email)) s GROUP BY s.email)
SELECT a.email, a.first_order_date, a.latest_order_date,
  CAST(a.spend AS DOUBLE) AS lifetime_spend, CAST(a.cnt AS INTEGER) AS lifetime_order_cnt,
  CASE WHEN a.cnt <> 0 THEN CAST(a.spend AS DOUBLE) / a.cnt END AS lifetime_aov,
  {outs}
FROM a LEFT JOIN f USING (email)"""


CUSTOMER_LOG_SQL = _customer_log_sql(HORIZONS, DEFAULT_RUN_DATE)
CUSTOMER_LOG_LEGACY_LAYOUT_SQL = _customer_log_sql(HORIZONS, DEFAULT_RUN_DATE, legacy=True)

_LOG_CTE = f"log AS ({CUSTOMER_LOG_SQL})"

LIFETIME_STATS_SQL = f"""WITH {_LOG_CTE}
SELECT email, first_order_date, latest_order_date, lifetime_spend, lifetime_order_cnt FROM log"""

LIFETIME_AOV_SQL = f"""WITH {_LOG_CTE} SELECT email, lifetime_aov FROM log"""

HORIZON_SPEND_FREQ_SQL = f"""WITH {_LOG_CTE}
SELECT email, spend_60_days AS spend_n_days, freq_60_days AS freq_n_days FROM log
WHERE freq_60_days IS NOT NULL"""

HORIZON_AOV_SQL = f"""WITH {_LOG_CTE}
SELECT email, aov_60_days AS aov_n_days FROM log WHERE freq_60_days IS NOT NULL"""

ATTACH_HORIZON_METRICS_SQL = f"""WITH {_LOG_CTE}
SELECT email, lifetime_spend, lifetime_order_cnt, spend_30_days AS spend_n,
       freq_30_days AS freq_n, aov_30_days AS aov_n FROM log"""

CUSTOMER_LOG_SORTED_SQL = f"""WITH {_LOG_CTE}
SELECT email, lifetime_spend FROM log ORDER BY encode(email)"""

OUTPUT_ROW_COUNT_SQL = """
SELECT COUNT(DISTINCT email) AS "rows" FROM line_items WHERE email <> ''"""


def _point_in_time_sql(as_of: str) -> str:
    base = _customer_log_sql(HORIZONS, as_of)
    known = (f"(SELECT * FROM line_items WHERE ingested_at < TIMESTAMP '{as_of} 00:00:00')")
    body = base.replace("FROM line_items) p", f"FROM {known}) p", 1)
    return body.replace("WHERE email IS NOT NULL AND email <> ''",
                        f"WHERE email IS NOT NULL AND email <> '' AND order_day <= DATE '{as_of}' - INTERVAL 1 DAY", 1)


POINT_IN_TIME_RUN_DATE = "2024-07-01"
POINT_IN_TIME_CUSTOMER_LOG_SQL = _point_in_time_sql(POINT_IN_TIME_RUN_DATE)
