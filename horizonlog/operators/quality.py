"""Data-quality profiles and reports over raw line items and the log.

Each report is one aggregation pass (partial aggregates, no collect); the
results are small tables for a monitoring dashboard or a run log.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.config import DEFAULT_RUN_DATE, HORIZONS, OUTER_WHITESPACE
from horizonlog.functions.parsing import (is_blank, parse_iso_day, parse_number,
                                          parse_order_day, trim_outer, unreadable)
from horizonlog.operators.metrics import (CUSTOMER_LOG_SQL, customer_totals_from_raw,
                                          log_from_totals)
from horizonlog.operators.prepare import TYPED_LINES_SQL


def null_order_date_count(raw: DataFrame) -> DataFrame:
    """Rows whose order_date is NULL before any parsing ('' is not NULL)."""
    return raw.agg(F.count_if(F.col("order_date").isNull()).alias("null_order_dates"))


def order_date_range(raw: DataFrame) -> DataFrame:
    """Smallest and largest readable order day."""
    day = parse_order_day("order_date")
    return raw.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: engine type name, non-NULL count and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], df.columns, "column", "non_null")
    type_of = F.create_map(*[x for name, dtype in df.dtypes for x in (F.lit(name), F.lit(dtype))])
    return long.select("column", type_of[F.col("column")].alias("dtype"),
                       F.col("non_null").cast("bigint").alias("non_null"),
                       F.col("__rows").cast("bigint").alias("rows"))


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """A few rows for a run log, in no defined order."""
    return df.limit(n)


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Line ids on more than one row: copies and distinct versions.

    Only ids that repeat (found with a one-column partial aggregate) have
    their whole rows compared, so the wide shuffle covers the repeats alone.
    """
    copies = (raw.groupBy("line_item_id").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    repeated = raw.join(copies.select("line_item_id"), "line_item_id", "left_semi")
    versions = (repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("line_item_id").agg(F.count(F.lit(1)).alias("distinct_versions")))
    return (copies.join(versions, "line_item_id")
            .select("line_item_id", "copies", "distinct_versions",
                    (F.col("distinct_versions") == 1).alias("exact_repeat")))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per arrival partition: rows, late rows (> 1 day), max lag, oldest day."""
    day = parse_order_day("order_date")
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_day"))
    return (raw.select("partition_date", "ingested_at", day.alias("order_day"))
            .where(F.col("order_day").isNotNull())
            .withColumn("lag_days", lag)
            .groupBy("partition_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") > 1).alias("late_rows"),
                 F.max("lag_days").alias("max_lag_days"),
                 F.min("order_day").alias("oldest_order_day")))


def folded(email: str) -> str:
    """Outer white space removed, NFC normalised, lower-cased."""
    return unicodedata.normalize("NFC", email.strip(OUTER_WHITESPACE)).lower()


@F.pandas_udf(T.StringType())
def fold_email(emails: pd.Series) -> pd.Series:
    """``folded`` for every email; NULL stays NULL."""
    return emails.map(lambda e: None if e is None else folded(e))


def email_variant_report(raw: DataFrame) -> DataFrame:
    """Customer keys that differ only by case, outer space or Unicode form.

    Rows are first reduced to one per distinct email (partial aggregate);
    the Python fold then runs once per distinct key, Arrow-batched.
    """
    per_email = (raw.where(~is_blank("email"))
                 .groupBy("email").agg(F.count(F.lit(1)).alias("n")))
    return (per_email.withColumn("folded_email", fold_email("email"))
            .groupBy("folded_email")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
            .where(F.col("n_variants") >= 2))


# Days of arrivals that a day is judged by, and how many of the fullest and of the
# emptiest of them are left out, so that one bad week doesn't change what is expected.
ARRIVAL_DAYS, LEFT_OUT = 28, 5
# A day is incomplete if it lacks this share of its lines, and more than three times
# what days differ by anyway.
MISSING_SHARE, USUAL_SPREADS = 0.3, 3.0


def incomplete_export_days(raw: DataFrame) -> DataFrame:
    """Every arrival day's lines beside those expected from the 28 days before it.

    ``incomplete`` marks days on which part of the export seems to be missing. The first
    28 days are not judged. Quiet stretches, with a few lines a day, are never marked.
    After weeks without an export, few lines are what is expected.
    """
    counts = (raw.select(parse_iso_day("partition_date").alias("arrival_day"))
              .where(F.col("arrival_day").isNotNull())
              .groupBy("arrival_day").agg(F.count(F.lit(1)).alias("lines")))
    calendar = counts.agg(F.min("arrival_day").alias("a"), F.max("arrival_day").alias("b")) \
        .where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("arrival_day"))
    # One row per calendar day, so one task orders them all.
    before = Window.orderBy("arrival_day").rowsBetween(-ARRIVAL_DAYS, -1)
    days = (calendar.join(counts, "arrival_day", "left")
            .select("arrival_day", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
            .withColumn("earlier", F.sort_array(F.collect_list("lines").over(before)))
            .where(F.col("earlier").isNotNull()))
    kept = ARRIVAL_DAYS - 2 * LEFT_OUT
    middle = F.slice("earlier", LEFT_OUT + 1, kept)
    expected = F.when(F.size("earlier") == ARRIVAL_DAYS,
                      F.aggregate(middle, F.lit(0).cast("bigint"), lambda a, x: a + x) / kept)
    # the middle half of normally scattered values spans 1.35 standard deviations
    spread = (F.get("earlier", F.lit(ARRIVAL_DAYS * 3 // 4))
              - F.get("earlier", F.lit(ARRIVAL_DAYS // 4 - 1))) / 1.35
    missing = F.greatest(MISSING_SHARE * F.col("expected_lines"), USUAL_SPREADS * spread,
                         USUAL_SPREADS * F.sqrt("expected_lines"))
    return days.withColumn("expected_lines", expected).select(
        "arrival_day", "lines", "expected_lines",
        (F.col("lines") < F.col("expected_lines") - missing).alias("incomplete"))


def invalid_value_report(raw: DataFrame) -> DataFrame:
    """NULL, empty and unreadable counts of each raw business column."""
    readers = {"order_date": parse_order_day, "quantity": parse_number, "price": parse_number}
    names = ["email", "order_id", "order_date", "quantity", "price"]
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in names:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(trim_outer(c) == "").alias(f"{c}__empty"))
        bad = unreadable(c, readers[c](c)) if c in readers else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"),
                              F.col(f"{c}__null").alias("null_rows"),
                              F.col(f"{c}__empty").alias("empty_rows"),
                              F.col(f"{c}__bad").alias("bad_rows"),
                              F.col("total_rows").alias("total_rows")) for c in names])
    return wide.select(F.inline(rows))


def customer_log_checks(raw: DataFrame, as_of=DEFAULT_RUN_DATE, horizons=HORIZONS) -> DataFrame:
    """(email, rule) for every law of the customer log that a row breaks."""
    totals = customer_totals_from_raw(raw, tuple(horizons) + (0,))
    log = log_from_totals(totals, as_of, horizons)
    flags = totals.select("email", (F.coalesce(F.col("orders_0"), F.lit(0)) > 0)
                          .alias("first_day_order"))
    return log_law_violations(log.join(flags, "email"), horizons)


def log_law_violations(log: DataFrame, horizons=HORIZONS) -> DataFrame:
    """(email, rule) for each broken law of any customer log, published or computed.

    Rules: 'freq_monotone' (a longer horizon counts fewer orders),
    'freq_le_lifetime' (a horizon counts more than the lifetime),
    'null_chain' (a NULL horizon before a non-NULL longer one),
    'mature_min_one' (a mature horizon counts 0 although the customer has an
    order on its first day; needs a boolean ``first_day_order`` column) and
    'dates' (first order after latest order).
    """
    freq = [F.col(f"freq_{n}_days") for n in horizons]
    pairs = [(i, j) for i in range(len(freq)) for j in range(i + 1, len(freq))]
    monotone = F.lit(False)
    chain = F.lit(False)
    for i, j in pairs:
        monotone = monotone | F.coalesce(freq[j] < freq[i], F.lit(False))
        chain = chain | (freq[i].isNull() & freq[j].isNotNull())
    above = F.lit(False)
    zero = F.lit(False)
    for f in freq:
        above = above | F.coalesce(f > F.col("lifetime_order_cnt"), F.lit(False))
        zero = zero | F.coalesce(f == 0, F.lit(False))
    first_day = (F.coalesce(F.col("first_day_order"), F.lit(False))
                 if "first_day_order" in log.columns else F.lit(False))
    rules = F.array(
        F.when(monotone, F.lit("freq_monotone")),
        F.when(above, F.lit("freq_le_lifetime")),
        F.when(chain, F.lit("null_chain")),
        F.when(zero & first_day, F.lit("mature_min_one")),
        F.when(F.coalesce(F.col("first_order_date") > F.col("latest_order_date"), F.lit(False)),
               F.lit("dates")))
    return log.select("email", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

NULL_ORDER_DATE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE order_date IS NULL) AS null_order_dates FROM line_items"""

ORDER_DATE_RANGE_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT MIN(order_day) AS min_date, MAX(order_day) AS max_date FROM typed"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
 ('line_item_id', 'bigint'), ('order_id', 'string'), ('email', 'string'),
 ('order_date', 'string'), ('sku', 'string'), ('sku_name', 'string'),
 ('quantity', 'string'), ('price', 'string'), ('ingested_at', 'timestamp_ntz'),
 ('partition_date', 'string')) AS t("column", dtype)
JOIN (UNPIVOT (SELECT COUNT(line_item_id) AS line_item_id, COUNT(order_id) AS order_id,
        COUNT(email) AS email, COUNT(order_date) AS order_date, COUNT(sku) AS sku,
        COUNT(sku_name) AS sku_name, COUNT(quantity) AS quantity, COUNT(price) AS price,
        COUNT(ingested_at) AS ingested_at, COUNT(partition_date) AS partition_date
      FROM line_items) ON COLUMNS(*) INTO NAME "column" VALUE non_null) u USING ("column")
CROSS JOIN (SELECT COUNT(*) AS "rows" FROM line_items)"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT line_item_id, COUNT(*) AS copies,
       COUNT(DISTINCT (order_id, email, order_date, sku, sku_name, quantity, price,
                       ingested_at, partition_date)) AS distinct_versions,
       COUNT(DISTINCT (order_id, email, order_date, sku, sku_name, quantity, price,
                       ingested_at, partition_date)) = 1 AS exact_repeat
FROM line_items GROUP BY line_item_id HAVING COUNT(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT partition_date, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE datediff('day', order_day, CAST(ingested_at AS DATE)) > 1) AS late_rows,
       CAST(MAX(datediff('day', order_day, CAST(ingested_at AS DATE))) AS INTEGER) AS max_lag_days,
       MIN(order_day) AS oldest_order_day
FROM typed WHERE order_day IS NOT NULL GROUP BY partition_date"""

EMAIL_VARIANT_REPORT_SQL = f"""
SELECT folded_email, COUNT(DISTINCT email) AS n_variants, COUNT(*) AS n_rows
FROM (SELECT email, lower(nfc_normalize(trim(email, {_WS}))) AS folded_email FROM line_items
      WHERE email IS NOT NULL AND trim(email, {_WS}) <> '')
GROUP BY folded_email HAVING COUNT(DISTINCT email) >= 2"""

INVALID_VALUE_REPORT_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT 'email' AS "column", COUNT(*) FILTER (WHERE email IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE trim(email, {_WS}) = '') AS empty_rows, 0::BIGINT AS bad_rows,
       COUNT(*) AS total_rows FROM typed
UNION ALL
SELECT 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL),
       COUNT(*) FILTER (WHERE trim(order_id, {_WS}) = ''), 0::BIGINT, COUNT(*) FROM typed
UNION ALL
SELECT 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL),
       COUNT(*) FILTER (WHERE trim(order_date, {_WS}) = ''), COUNT(*) FILTER (WHERE date_bad),
       COUNT(*) FROM typed
UNION ALL
SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL),
       COUNT(*) FILTER (WHERE trim(quantity, {_WS}) = ''), COUNT(*) FILTER (WHERE qty_bad),
       COUNT(*) FROM typed
UNION ALL
SELECT 'price', COUNT(*) FILTER (WHERE price IS NULL),
       COUNT(*) FILTER (WHERE trim(price, {_WS}) = ''), COUNT(*) FILTER (WHERE price_bad),
       COUNT(*) FROM typed"""


def _checks_sql(horizons=HORIZONS) -> str:
    f = [f"freq_{n}_days" for n in horizons]
    mono = " OR ".join(f"coalesce({f[j]} < {f[i]}, false)"
                       for i in range(len(f)) for j in range(i + 1, len(f)))
    chain = " OR ".join(f"({f[i]} IS NULL AND {f[j]} IS NOT NULL)"
                        for i in range(len(f)) for j in range(i + 1, len(f)))
    above = " OR ".join(f"coalesce({x} > lifetime_order_cnt, false)" for x in f)
    zero = " OR ".join(f"coalesce({x} = 0, false)" for x in f)
    return f"""
WITH {TYPED_LINES_SQL},
log AS ({CUSTOMER_LOG_SQL}),
flag AS (SELECT DISTINCT l.email FROM typed l
         JOIN log g ON l.email = g.email AND l.order_day = g.first_order_date
         WHERE l.order_id IS NOT NULL)
SELECT email, rule FROM (
  SELECT email, 'freq_monotone' AS rule FROM log WHERE {mono}
  UNION ALL SELECT email, 'freq_le_lifetime' FROM log WHERE {above}
  UNION ALL SELECT email, 'null_chain' FROM log WHERE {chain}
  UNION ALL SELECT email, 'mature_min_one' FROM log WHERE ({zero}) AND email IN (SELECT email FROM flag)
  UNION ALL SELECT email, 'dates' FROM log WHERE first_order_date > latest_order_date)"""


CUSTOMER_LOG_CHECKS_SQL = _checks_sql()
