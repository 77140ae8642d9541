"""Customer-value reports built on the customer log and the typed lines.

Reports over customers reuse ``customer_totals`` (one scan, bounded groups);
reports over days, weeks and products aggregate typed lines with partial
aggregation. Ranks use ``ranking.count_strictly_greater`` instead of a
global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.config import DEFAULT_RUN_DATE, HORIZONS
from horizonlog.functions.calendar import date_lit, month_index, month_label, order_week
from horizonlog.functions.parsing import money_from_parts, money_sum, money_sum_parts, money_total
from horizonlog.operators.cohorts import customer_orders
from horizonlog.operators.metrics import (CUSTOMER_LOG_SQL, customer_day_facts,
                                          customer_log,
                                          customer_totals_from_raw, horizon_measures,
                                          order_day_facts)
from horizonlog.operators.prepare import TYPED_LINES_SQL, customer_lines, with_typed_columns
from horizonlog.session import materialize
from horizonlog.operators.ranking import count_strictly_greater, greater_counts_by_value


def exact_avg(c):
    """Mean of a double column computed on exact decimals."""
    return (money_sum(c) / F.count(c))


def _valid_email():
    return F.col("email").isNotNull() & (F.col("email") != "")


# --- customer ranking --------------------------------------------------------

def customer_value_deciles(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Lifetime-spend decile per customer, 1 being the top tenth (ties share)."""
    # Ranking reads its input twice (range cuts, then counts): write the
    # log once to the shared checkpoint folder instead of recomputing it.
    log = materialize(customer_log(raw, as_of).select("email", "lifetime_spend"), "deciles")
    ranked = count_strictly_greater(log, "lifetime_spend", "n_greater", "n")
    decile = F.lit(1) + F.floor(F.lit(10) * F.col("n_greater") / F.col("n"))
    return ranked.select("email", "lifetime_spend", decile.cast("int").alias("decile"))


def top_customers_by_lifetime_spend(raw: DataFrame, k: int = 100,
                                    as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """The k highest lifetime spenders (ties by email, binary order).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so
    no task ever holds more than k rows per input partition.
    """
    top = (customer_log(raw, as_of)
           .select("email", "lifetime_spend", "lifetime_order_cnt", "lifetime_aov",
                   "first_order_date")
           .orderBy(F.desc("lifetime_spend"), F.asc("email")).limit(k))
    # At most k rows remain, so one ordered window is cheap here.
    position = F.row_number().over(Window.orderBy(F.desc("lifetime_spend"), F.asc("email")))
    return top.select(position.cast("int").alias("rank"), "email", "lifetime_spend",
                      "lifetime_order_cnt", "lifetime_aov", "first_order_date")


def rfm_base(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Recency (days since latest order), frequency and monetary per customer."""
    log = customer_log(raw, as_of).where(F.col("latest_order_date").isNotNull())
    return log.select("email",
                      F.datediff(date_lit(as_of), F.col("latest_order_date")).alias("recency_days"),
                      F.col("lifetime_order_cnt").alias("frequency"),
                      F.col("lifetime_spend").alias("monetary"))


def rfm_scores(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Quintile scores 1..5 (5 best) for recency, frequency and monetary value.

    b = 1 + customers that are worse (longer recency, fewer orders, less
    spend); score = 1 + floor(5 * (b - 1) / n).
    """
    # Each measure is ranked over its distinct values only; the three
    # value -> count tables are then joined back to the customers.
    base = materialize(rfm_base(raw, as_of), "rfm")
    r = greater_counts_by_value(base, F.col("recency_days"), "r_worse", "n") \
        .withColumnRenamed("__key", "recency_days")
    f = greater_counts_by_value(base, -F.col("frequency"), "f_worse", "n_f") \
        .select((-F.col("__key")).alias("frequency"), "f_worse")
    m = greater_counts_by_value(base, -F.col("monetary"), "m_worse", "n_m") \
        .select((-F.col("__key")).alias("monetary"), "m_worse")
    joined = base.join(r, "recency_days").join(f, "frequency").join(m, "monetary")

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.col("n"))).cast("int")

    return joined.select("email", F.col("recency_days").cast("int").alias("recency_days"),
                    F.col("frequency").cast("int").alias("frequency"), "monetary",
                    score("r_worse").alias("r_score"), score("f_worse").alias("f_score"),
                    score("m_worse").alias("m_score"))


# --- order timing --------------------------------------------------------------

def order_gap_stats(raw: DataFrame) -> DataFrame:
    """Per customer with two or more dated orders: count, mean and max gap.

    The mean telescopes to (last - first) / (orders - 1). The longest gap
    only needs the customer's distinct order days, at most one row per
    calendar day, so the ordered window never holds an unbounded group.
    """
    orders = customer_orders(raw).where(F.col("first_day").isNotNull())
    per_customer = (orders.groupBy("email")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.min("first_day").alias("d0"), F.max("first_day").alias("d1"))
                    .where(F.col("orders") >= 2))
    days = orders.select("email", "first_day").distinct()
    previous = F.lag("first_day").over(Window.partitionBy("email").orderBy("first_day"))
    gaps = (days.withColumn("gap", F.datediff("first_day", previous))
            .groupBy("email").agg(F.max("gap").alias("max_gap")))
    span = F.datediff("d1", "d0")
    return (per_customer.join(gaps, "email", "left")
            .select("email", "orders",
                    (span / (F.col("orders") - 1)).cast("double").alias("mean_gap_days"),
                    F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
                    span.cast("int").alias("days_first_to_last")))


# --- distributions -------------------------------------------------------------

SPEND_BANDS = [("below_0", None, 0), ("0_25", 0, 25), ("25_50", 25, 50), ("50_100", 50, 100),
               ("100_250", 100, 250), ("250_500", 250, 500), ("500_1000", 500, 1000),
               ("1000_up", 1000, None)]


def spend_band(c):
    expr = None
    for name, lo, hi in SPEND_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def lifetime_spend_histogram(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Customers, spend and orders per fixed lifetime-spend band."""
    log = customer_log(raw, as_of)
    return (log.withColumn("band", spend_band(F.col("lifetime_spend")))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money_sum("lifetime_spend").alias("total_spend"),
                 F.sum("lifetime_order_cnt").cast("bigint").alias("orders")))


# --- products ------------------------------------------------------------------

def acquisition_sku_value(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Per product bought on customers' first order day: their first-year value."""
    lines = customer_lines(raw).where(F.col("sku").isNotNull())
    totals = customer_totals_from_raw(raw, horizons=(365,))
    spend, freq, _ = horizon_measures(totals, 365, as_of)
    value = totals.select("email", "first_order_date", spend.alias("s365"), freq.alias("f365"))
    sku_days = lines.select("email", "sku", "order_day").distinct()
    acquired = (sku_days.join(value, "email")
                .where(F.col("order_day") == F.col("first_order_date"))
                .select("sku", "email", "s365", "f365").distinct())
    return (acquired.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("acquired"),
                 F.count("s365").alias("mature_365"),
                 exact_avg(F.col("s365")).alias("avg_spend_365_days"),
                 F.avg("f365").cast("double").alias("avg_freq_365_days")))


def sku_units_last_120_days(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Units and revenue per product and day over the 120 days before as_of."""
    start = F.date_sub(date_lit(as_of), 120)
    end = F.date_sub(date_lit(as_of), 1)
    lines = (with_typed_columns(raw)
             .where(F.col("sku").isNotNull() & F.col("order_day").between(start, end)))
    daily = (lines.groupBy("order_day", "sku")
             .agg(money_sum("quantity_value").alias("qty_sold"),
                  money_sum("revenue").alias("revenue")))
    name_counts = (lines.where(F.col("sku_name").isNotNull())
                   .groupBy("sku", "sku_name").agg(F.count(F.lit(1)).alias("n")))
    names = name_counts.groupBy("sku").agg(
        F.min_by("sku_name", F.struct(-F.col("n"), F.col("sku_name"))).alias("sku_name"))
    return (daily.join(names, "sku", "left")
            .select("order_day", "sku", "sku_name", "qty_sold", "revenue"))


# --- calendar summaries ----------------------------------------------------------

def _day_orders(raw: DataFrame) -> DataFrame:
    """(order_day, email, order_id) grain with lines and exact revenue.

    One partial aggregate over raw rows; labels, distinct orders and
    distinct customers per period are computed on these reduced rows.
    """
    lines = with_typed_columns(raw).where(F.col("order_day").isNotNull())
    return (lines.groupBy("order_day", "email", "order_id")
            .agg(F.count(F.lit(1)).alias("lines"), *money_sum_parts("revenue", "rev"))
            .select("order_day", "email", "order_id", "lines", "rev_huge",
                    money_from_parts("rev").alias("rev")))


def _period_summary(day_orders: DataFrame, period, name: str) -> DataFrame:
    return (day_orders.groupBy(period.alias(name))
            .agg(F.sum("lines").alias("lines"),
                 money_total(F.sum("rev"), F.sum("rev_huge")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct(F.when(_valid_email(), F.col("email"))).alias("customers")))


def weekly_revenue(raw: DataFrame) -> DataFrame:
    """Lines, revenue, distinct orders and customers per %Y-%W week."""
    weeks = _period_summary(_day_orders(raw), order_week("order_day"), "week")
    return weeks.select("week", "lines", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                        "orders", "customers")


def daily_sales_summary(raw: DataFrame) -> DataFrame:
    """Per order day: lines, revenue, orders, customers, newly acquired ones."""
    day_orders = _day_orders(raw)
    daily = _period_summary(day_orders, F.col("order_day"), "order_day")
    # First order days from the same reduced rows: one scan of the lines.
    new = (day_orders.where(_valid_email())
           .groupBy("email").agg(F.min("order_day").alias("first_order_date"))
           .groupBy(F.col("first_order_date").alias("order_day"))
           .agg(F.count(F.lit(1)).alias("new_customers")))
    return (daily.join(new, "order_day", "left")
            .select("order_day", "lines", "revenue", "orders", "customers",
                    F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers")))


def _customer_days_with_first(raw: DataFrame) -> DataFrame:
    days = customer_day_facts(order_day_facts(customer_lines(raw)))
    first = F.min("order_day").over(Window.partitionBy("email"))
    return days.withColumn("first_day", first).where(F.col("order_day").isNotNull())


def products_bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how far that exceeds chance.

    Equal baskets are counted before their pairs are listed. No basket holds more
    products than the catalogue, however many lines its order has.
    """
    baskets = (raw.where((F.col("order_id") != "") & (F.col("sku") != ""))
               .select("order_id", "sku").distinct()
               .groupBy("order_id").agg(F.array_sort(F.collect_list("sku")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    products = (baskets.select(F.explode("basket").alias("sku"), "n")
                .groupBy("sku").agg(F.sum("n").alias("orders")))
    pairs = (baskets.select("basket", "n", F.posexplode("basket").alias("i", "sku_a"))
             .select("sku_a", "n", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket")))
                     .alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.sum("n").alias("orders_together")))
    n_orders = baskets.agg(F.sum("n")).scalar().cast("double")
    return (pairs
            .join(products.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")),
                  "sku_a")
            .join(products.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")),
                  "sku_b")
            .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * n_orders
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def new_vs_returning_weekly(raw: DataFrame) -> DataFrame:
    """Weekly revenue and customers on their first day versus later days."""
    days = (_customer_days_with_first(raw)
            .withColumn("week", order_week("order_day"))
            .withColumn("age", F.datediff("order_day", "first_day")))
    is_new = F.col("age") == 0

    def revenue(lines):
        return money_total(F.sum(F.when(lines, F.col("rev"))),
                           F.sum(F.when(lines, F.col("rev_huge"))))

    return (days.groupBy("week")
            .agg(revenue(is_new).alias("new_revenue"),
                 revenue(~is_new).alias("returning_revenue"),
                 F.count_distinct(F.when(is_new, F.col("email"))).alias("new_customers"),
                 F.count_distinct(F.when(~is_new, F.col("email"))).alias("returning_customers")))


# --- cohorts -----------------------------------------------------------------------

def monthly_cohort_summary(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Per acquisition month: size, average lifetime value, early and 1-year spend."""
    log = customer_log(raw, as_of).where(F.col("first_order_date").isNotNull())
    return (log.groupBy(month_label("first_order_date").alias("cohort"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 exact_avg(F.col("lifetime_spend")).alias("avg_lifetime_spend"),
                 F.avg("lifetime_order_cnt").cast("double").alias("avg_lifetime_orders"),
                 F.count("spend_30_days").alias("mature_30"),
                 exact_avg(F.col("spend_30_days")).alias("avg_spend_30_days"),
                 F.count("spend_365_days").alias("mature_365"),
                 exact_avg(F.col("spend_365_days")).alias("avg_spend_365_days")))


def usual_prices(raw: DataFrame) -> DataFrame:
    """Each product's most frequent price above 0 in a calendar month; the highest of several."""
    return (with_typed_columns(raw)
            .where(F.col("sku").isNotNull() & F.col("order_day").isNotNull()
                   & (F.col("unit_price") > 0))
            .groupBy("sku", F.trunc("order_day", "month").alias("month"), "unit_price").count()
            .groupBy("sku", "month")
            .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("usual_price")))


def discount_customer_value(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """First-year value per acquisition month, apart for customers won at a discount.

    A customer is ``discounted`` if anything bought on the first order day cost less
    than the product's usual price of that month. Free products count.
    """
    log = materialize(
        customer_log(raw, as_of).where(F.col("first_order_date").isNotNull())
        .select("email", "first_order_date", "spend_365_days", "freq_365_days"), "customers")
    # of a product bought several times a day, only the lowest price matters
    bought = (customer_lines(raw)
              .where((F.col("quantity_value") > 0) & F.col("unit_price").isNotNull())
              .groupBy("email", "order_day", "sku").agg(F.min("unit_price").alias("unit_price")))
    first_bought = bought.join(log.select("email", F.col("first_order_date").alias("order_day")),
                               ["email", "order_day"], "left_semi")
    discounted = (first_bought.withColumn("month", F.trunc("order_day", "month"))
                  .join(usual_prices(raw), ["sku", "month"])
                  .where(F.col("unit_price") < F.col("usual_price"))
                  .select("email", F.lit(True).alias("discounted")).distinct())
    return (log.join(discounted, "email", "left")
            .groupBy(month_label("first_order_date").alias("cohort"),
                     F.coalesce("discounted", F.lit(False)).alias("discounted"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("spend_365_days").alias("mature_365"),
                 exact_avg("spend_365_days").alias("avg_spend_365_days"),
                 F.avg("freq_365_days").alias("avg_freq_365_days")))


def cohort_retention_matrix(raw: DataFrame) -> DataFrame:
    """Active customers, orders and revenue by cohort month and month offset."""
    facts = order_day_facts(customer_lines(raw))
    # First order days from the same (email, order, day) rows: one scan.
    firsts = (facts.groupBy("email").agg(F.min("order_day").alias("first_order_date"))
              .where(F.col("first_order_date").isNotNull()))
    orders = facts.where(F.col("order_day").isNotNull())
    placed = (orders.join(firsts, "email")
              .select("email", "order_id", "rev", "rev_huge",
                      month_label("first_order_date").alias("cohort"),
                      (month_index("order_day") - month_index("first_order_date"))
                      .cast("int").alias("month_offset")))
    cells = (placed.groupBy("cohort", "month_offset")
             .agg(F.count_distinct("email").alias("active_customers"),
                  F.count_distinct("order_id").alias("orders"),
                  money_total(F.sum("rev"), F.sum("rev_huge")).alias("revenue")))
    sizes = (firsts.groupBy(month_label("first_order_date").alias("cohort"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return cells.join(sizes, "cohort").select("cohort", "month_offset", "active_customers",
                                              "orders", "revenue", "cohort_size")


def repeat_purchase_rate(raw: DataFrame, as_of=DEFAULT_RUN_DATE, horizons=HORIZONS) -> DataFrame:
    """Per cohort and horizon: mature customers, repeaters (2+ orders), rate."""
    log = customer_log(raw, as_of, horizons).where(F.col("first_order_date").isNotNull())
    long = log.select(
        month_label("first_order_date").alias("cohort"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("horizon"),
                                    F.col(f"freq_{n}_days").alias("freq")) for n in horizons])))
    out = (long.where(F.col("freq").isNotNull())
           .groupBy("cohort", "horizon")
           .agg(F.count(F.lit(1)).alias("mature"),
                F.count_if(F.col("freq") >= 2).alias("repeaters")))
    return out.withColumn("repeat_rate", (F.col("repeaters") / F.col("mature")).cast("double"))


def horizon_maturity_counts(raw: DataFrame, as_of=DEFAULT_RUN_DATE,
                            horizons=HORIZONS) -> DataFrame:
    """Per horizon: all customers, mature ones, their horizon spend and orders."""
    log = customer_log(raw, as_of, horizons)
    aggs = [F.count(F.lit(1)).alias("customers")]
    for n in horizons:
        aggs += [F.count(f"freq_{n}_days").alias(f"m{n}"),
                 F.coalesce(money_sum(f"spend_{n}_days"), F.lit(0.0)).alias(f"s{n}"),
                 F.sum(f"freq_{n}_days").cast("bigint").alias(f"o{n}")]
    wide = log.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("horizon"), F.col("customers").alias("customers"),
                 F.col(f"m{n}").alias("mature"), F.col(f"s{n}").alias("spend"),
                 F.col(f"o{n}").alias("orders")) for n in horizons])))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LOG = f"log AS ({CUSTOMER_LOG_SQL})"
_AS_OF = f"DATE '{DEFAULT_RUN_DATE}'"

CUSTOMER_VALUE_DECILES_SQL = f"""WITH {_LOG}
SELECT email, lifetime_spend,
       CAST(1 + floor(10 * (rank() OVER (ORDER BY lifetime_spend DESC) - 1)
                      / COUNT(*) OVER ()) AS INTEGER) AS decile
FROM log"""

TOP_CUSTOMERS_BY_LIFETIME_SPEND_SQL = f"""WITH {_LOG}
SELECT CAST(row_number() OVER (ORDER BY lifetime_spend DESC, email) AS INTEGER) AS rank,
       email, lifetime_spend, lifetime_order_cnt, lifetime_aov, first_order_date
FROM log ORDER BY lifetime_spend DESC, email LIMIT 100"""

RFM_SCORES_SQL = f"""WITH {_LOG},
b AS (SELECT email, CAST(datediff('day', latest_order_date, {_AS_OF}) AS INTEGER) AS recency_days,
             lifetime_order_cnt AS frequency, lifetime_spend AS monetary
      FROM log WHERE latest_order_date IS NOT NULL)
SELECT email, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS m_score
FROM b"""

ORDER_GAP_STATS_SQL = f"""WITH {TYPED_LINES_SQL},
o AS (SELECT email, order_id, MIN(order_day) AS first_day FROM typed
      WHERE email IS NOT NULL AND email <> '' AND order_id IS NOT NULL
      GROUP BY email, order_id HAVING MIN(order_day) IS NOT NULL),
g AS (SELECT email, first_day,
             datediff('day', lag(first_day) OVER (PARTITION BY email ORDER BY first_day), first_day) AS gap
      FROM o)
SELECT email, COUNT(*) AS orders,
       CAST(AVG(gap) AS DOUBLE) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days,
       CAST(datediff('day', MIN(first_day), MAX(first_day)) AS INTEGER) AS days_first_to_last
FROM g GROUP BY email HAVING COUNT(*) >= 2"""

LIFETIME_SPEND_HISTOGRAM_SQL = f"""WITH {_LOG}
SELECT band, COUNT(*) AS customers,
       CAST(SUM(CAST(lifetime_spend AS DECIMAL(38,18))) AS DOUBLE) AS total_spend,
       SUM(lifetime_order_cnt)::BIGINT AS orders
FROM (SELECT *, CASE WHEN lifetime_spend < 0 THEN 'below_0' WHEN lifetime_spend < 25 THEN '0_25'
                     WHEN lifetime_spend < 50 THEN '25_50' WHEN lifetime_spend < 100 THEN '50_100'
                     WHEN lifetime_spend < 250 THEN '100_250' WHEN lifetime_spend < 500 THEN '250_500'
                     WHEN lifetime_spend < 1000 THEN '500_1000' ELSE '1000_up' END AS band FROM log)
GROUP BY band"""

ACQUISITION_SKU_VALUE_SQL = f"""WITH {TYPED_LINES_SQL}, {_LOG},
acq AS (SELECT DISTINCT t.sku, t.email FROM typed t JOIN log l
        ON t.email = l.email AND t.order_day = l.first_order_date WHERE t.sku IS NOT NULL)
SELECT a.sku, COUNT(*) AS acquired, COUNT(l.spend_365_days) AS mature_365,
       CAST(SUM(CAST(l.spend_365_days AS DECIMAL(38,18))) AS DOUBLE) / COUNT(l.spend_365_days) AS avg_spend_365_days,
       AVG(l.freq_365_days) AS avg_freq_365_days
FROM acq a JOIN log l USING (email) GROUP BY a.sku"""

SKU_UNITS_LAST_120_DAYS_SQL = f"""WITH {TYPED_LINES_SQL},
w AS (SELECT * FROM typed WHERE sku IS NOT NULL
      AND order_day BETWEEN {_AS_OF} - INTERVAL 120 DAY AND {_AS_OF} - INTERVAL 1 DAY),
nm AS (SELECT sku, sku_name FROM (
        SELECT sku, sku_name, row_number() OVER (PARTITION BY sku ORDER BY COUNT(*) DESC, sku_name) AS rn
        FROM w WHERE sku_name IS NOT NULL GROUP BY sku, sku_name) WHERE rn = 1)
SELECT CAST(w.order_day AS DATE) AS order_day, w.sku, nm.sku_name,
       CAST(SUM(CAST(quantity_value AS DECIMAL(38,18))) AS DOUBLE) AS qty_sold,
       CAST(SUM(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue
FROM w LEFT JOIN nm USING (sku) GROUP BY w.order_day, w.sku, nm.sku_name"""

_WEEK_SQL = ("strftime(order_day, '%Y') || '-' || lpad(CAST(CAST(floor((dayofyear(order_day) + 6 "
             "- ((dayofweek(order_day) + 6) % 7)) / 7) AS INTEGER) AS VARCHAR), 2, '0')")

WEEKLY_REVENUE_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT {_WEEK_SQL} AS week, COUNT(*) AS lines,
       CAST(COALESCE(SUM(CAST(revenue AS DECIMAL(38,18))), 0) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN email <> '' THEN email END) AS customers
FROM typed WHERE order_day IS NOT NULL GROUP BY 1"""

DAILY_SALES_SUMMARY_SQL = f"""WITH {TYPED_LINES_SQL},
f AS (SELECT email, MIN(order_day) AS d FROM typed WHERE email <> '' GROUP BY email)
SELECT t.order_day, COUNT(*) AS lines,
       CAST(SUM(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN t.email <> '' THEN t.email END) AS customers,
       COALESCE(MAX(n.c), 0) AS new_customers
FROM typed t LEFT JOIN (SELECT d, COUNT(*) AS c FROM f GROUP BY d) n ON n.d = t.order_day
WHERE t.order_day IS NOT NULL GROUP BY t.order_day"""

NEW_VS_RETURNING_WEEKLY_SQL = f"""WITH {TYPED_LINES_SQL},
c AS (SELECT * FROM typed WHERE email <> ''),
f AS (SELECT email, MIN(order_day) AS d FROM c GROUP BY email),
a AS (SELECT c.*, {_WEEK_SQL} AS week, datediff('day', f.d, c.order_day) AS age
      FROM c JOIN f USING (email) WHERE c.order_day IS NOT NULL)
SELECT week,
       CAST(SUM(CAST(revenue AS DECIMAL(38,18))) FILTER (WHERE age = 0) AS DOUBLE) AS new_revenue,
       CAST(SUM(CAST(revenue AS DECIMAL(38,18))) FILTER (WHERE age > 0) AS DOUBLE) AS returning_revenue,
       COUNT(DISTINCT email) FILTER (WHERE age = 0) AS new_customers,
       COUNT(DISTINCT email) FILTER (WHERE age > 0) AS returning_customers
FROM a GROUP BY week"""

MONTHLY_COHORT_SUMMARY_SQL = f"""WITH {_LOG}
SELECT strftime(first_order_date, '%Y-%m') AS cohort, COUNT(*) AS customers,
       CAST(SUM(CAST(lifetime_spend AS DECIMAL(38,18))) AS DOUBLE) / COUNT(*) AS avg_lifetime_spend,
       AVG(lifetime_order_cnt) AS avg_lifetime_orders,
       COUNT(spend_30_days) AS mature_30,
       CAST(SUM(CAST(spend_30_days AS DECIMAL(38,18))) AS DOUBLE) / COUNT(spend_30_days) AS avg_spend_30_days,
       COUNT(spend_365_days) AS mature_365,
       CAST(SUM(CAST(spend_365_days AS DECIMAL(38,18))) AS DOUBLE) / COUNT(spend_365_days) AS avg_spend_365_days
FROM log WHERE first_order_date IS NOT NULL GROUP BY 1"""

DISCOUNT_CUSTOMER_VALUE_SQL = f"""WITH {TYPED_LINES_SQL}, {_LOG},
usual AS (
  SELECT sku, m, arg_max(unit_price, (n, unit_price)) AS usual_price
  FROM (SELECT sku, date_trunc('month', order_day) AS m, unit_price, COUNT(*) AS n FROM typed
        WHERE unit_price > 0 AND sku IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
won AS (
  SELECT DISTINCT email FROM log JOIN typed t USING (email)
  JOIN usual u ON u.sku = t.sku AND u.m = date_trunc('month', t.order_day)
  WHERE t.order_day = log.first_order_date AND quantity_value > 0 AND unit_price < usual_price)
SELECT strftime(first_order_date, '%Y-%m') AS cohort, email IN (FROM won) AS discounted,
       COUNT(*) AS customers, COUNT(spend_365_days) AS mature_365,
       AVG(spend_365_days) AS avg_spend_365_days, AVG(freq_365_days) AS avg_freq_365_days
FROM log WHERE first_order_date IS NOT NULL GROUP BY 1, 2"""

COHORT_RETENTION_MATRIX_SQL = f"""WITH {TYPED_LINES_SQL},
c AS (SELECT * FROM typed WHERE email <> ''),
f AS (SELECT email, MIN(order_day) AS d FROM c GROUP BY email HAVING MIN(order_day) IS NOT NULL),
a AS (SELECT c.*, strftime(f.d, '%Y-%m') AS cohort,
             CAST((year(c.order_day) * 12 + month(c.order_day)) - (year(f.d) * 12 + month(f.d)) AS INTEGER) AS month_offset
      FROM c JOIN f USING (email) WHERE c.order_day IS NOT NULL),
s AS (SELECT strftime(d, '%Y-%m') AS cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort, month_offset, COUNT(DISTINCT email) AS active_customers,
       COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue, MAX(s.cohort_size) AS cohort_size
FROM a JOIN s USING (cohort) GROUP BY a.cohort, month_offset"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {_LOG},
u AS (UNPIVOT (SELECT strftime(first_order_date, '%Y-%m') AS cohort,
                      freq_30_days AS "30", freq_60_days AS "60", freq_90_days AS "90",
                      freq_120_days AS "120", freq_150_days AS "150", freq_180_days AS "180",
                      freq_365_days AS "365"
               FROM log WHERE first_order_date IS NOT NULL)
      ON "30", "60", "90", "120", "150", "180", "365" INTO NAME horizon VALUE freq)
SELECT cohort, CAST(horizon AS INTEGER) AS horizon, COUNT(*) AS mature,
       COUNT(*) FILTER (WHERE freq >= 2) AS repeaters,
       (COUNT(*) FILTER (WHERE freq >= 2)) / COUNT(*) AS repeat_rate
FROM u WHERE freq IS NOT NULL GROUP BY cohort, horizon"""


def _maturity_sql(horizons=HORIZONS) -> str:
    parts = []
    for n in horizons:
        parts.append(f"""SELECT {n} AS horizon, COUNT(*) AS customers,
  COUNT(freq_{n}_days) AS mature,
  CAST(COALESCE(SUM(CAST(spend_{n}_days AS DECIMAL(38,18))), 0) AS DOUBLE) AS spend,
  SUM(freq_{n}_days)::BIGINT AS orders FROM log""")
    return f"WITH {_LOG}\n" + "\nUNION ALL\n".join(parts)


HORIZON_MATURITY_COUNTS_SQL = _maturity_sql()

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, sku FROM line_items WHERE order_id <> '' AND sku <> ''),
per AS (SELECT sku, COUNT(*) AS orders FROM held GROUP BY sku),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM held)::DOUBLE
         / (pa.orders::DOUBLE * pb.orders) AS lift
FROM pairs JOIN per pa ON pa.sku = sku_a JOIN per pb ON pb.sku = sku_b"""
