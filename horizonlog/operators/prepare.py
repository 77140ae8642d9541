"""Typing raw line items: days, numbers, revenue, and the rows that fail.

One projection over the scan; it never shuffles and keeps every row
(re-delivered repeats included), so it pipelines into whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.functions.parsing import parse_number, parse_order_day, unreadable
from horizonlog.functions.calendar import order_week as week_label
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA, TYPED_LINE_ITEM_COLUMNS


def with_typed_columns(raw: DataFrame) -> DataFrame:
    """Raw columns plus order_day, quantity_value, unit_price, revenue and flags.

    Text keys (email, order_id, sku) are kept exactly as delivered.
    """
    out = (raw
           .withColumn("order_day", parse_order_day("order_date"))
           .withColumn("quantity_value", parse_number("quantity"))
           .withColumn("unit_price", parse_number("price")))
    return (out
            .withColumn("revenue", F.col("quantity_value") * F.col("unit_price"))
            .withColumn("date_ok", ~unreadable("order_date", "order_day"))
            .withColumn("quantity_ok", ~unreadable("quantity", "quantity_value"))
            .withColumn("price_ok", ~unreadable("price", "unit_price"))
            .withColumn("valid", F.col("date_ok") & F.col("quantity_ok") & F.col("price_ok")))


def typed_line_items(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: day as written, numeric amounts, revenue."""
    return (with_typed_columns(raw)
            .withColumnRenamed("quantity", "quantity_text")
            .withColumnRenamed("quantity_value", "quantity")
            .select(*TYPED_LINE_ITEM_COLUMNS))


def customer_lines(raw: DataFrame) -> DataFrame:
    """Typed lines of real customers: NULL and '' emails removed.

    The email filter is a plain predicate on a scan column, so it is pushed
    into the Parquet reader and also removes the guest-checkout hot key early.
    """
    return with_typed_columns(raw.where(F.col("email").isNotNull() & (F.col("email") != "")))


def latest_versions(lines: DataFrame, keys=("line_item_id",)) -> DataFrame:
    """One row per line item: its version that arrived last, whole and unchanged.

    Of different versions with the same arrival time, the one with the greatest
    values stays, compared column by column as text, NULL lowest. With
    ``ingested_at`` among the ``keys``, every arrival of an item keeps its version.
    Keys that line items don't have come last.
    """
    columns = RAW_LINE_ITEM_SCHEMA.names
    compared = [c for c in ["ingested_at"] + [c for c in columns if c != "ingested_at"]
                if c not in keys]
    return (lines.groupBy(*keys).agg(F.max(F.struct(*compared)).alias("latest"))
            .select(*keys, "latest.*")
            .select(*columns, *(k for k in keys if k not in columns)))


def drop_blank_customers(raw: DataFrame) -> DataFrame:
    """Rows whose email is neither NULL nor exactly ''; white space is a key."""
    return raw.where(F.col("email").isNotNull() & (F.col("email") != ""))


def line_revenue(raw: DataFrame) -> DataFrame:
    """Gross revenue per line: quantity times unit price, no sign check."""
    return (with_typed_columns(raw)
            .select("line_item_id", F.col("quantity_value").alias("quantity"), "unit_price",
                    F.col("revenue").alias("product_rev")))


def normalize_order_date(raw: DataFrame) -> DataFrame:
    """Raw order date text next to the calendar day read from it."""
    return raw.select("line_item_id", "order_date",
                      parse_order_day("order_date").alias("order_day"))


def order_week(raw: DataFrame) -> DataFrame:
    """Each dated line with its %Y-%W week label (Monday weeks, week 00 first)."""
    day = parse_order_day("order_date")
    return (raw.select("line_item_id", day.alias("order_day"))
            .where(F.col("order_day").isNotNull())
            .select("line_item_id", "order_day", week_label("order_day").alias("week")))


def cast_measures(raw: DataFrame) -> DataFrame:
    """Quantity and price as numbers, with a flag for text that was unreadable."""
    return (with_typed_columns(raw)
            .select("line_item_id", F.col("quantity_value").alias("quantity"), "unit_price",
                    "quantity_ok", "price_ok"))


def line_item_problems(raw: DataFrame) -> DataFrame:
    """Rows whose date or amounts cannot be read, with the first problem found.

    Checked in order: order date, quantity, price. Empty or NULL values are
    not problems. ``raw_value`` is the offending text unchanged.
    """
    typed = with_typed_columns(raw)
    problem = (F.when(~F.col("date_ok"), F.lit("bad_order_date"))
               .when(~F.col("quantity_ok"), F.lit("bad_quantity"))
               .when(~F.col("price_ok"), F.lit("bad_price")))
    raw_value = (F.when(~F.col("date_ok"), F.col("order_date"))
                 .when(~F.col("quantity_ok"), F.col("quantity"))
                 .when(~F.col("price_ok"), F.col("price")))
    return (typed.where(~F.col("valid"))
            .select("line_item_id", problem.alias("problem"), raw_value.alias("raw_value")))


class RejectedLineItems(ValueError):
    """Strict validation found line items that cannot be read."""


def validate_line_items(raw: DataFrame, quarantine_path: str | None = None,
                        strict: bool = True) -> DataFrame:
    """Set unreadable rows aside and, in strict mode, fail when there are any.

    The rejected rows are written to ``quarantine_path`` (one write, no
    collect). In lenient mode the caller continues with those values NULL.
    Returns the rejected rows (read back from the quarantine when written).
    """
    problems = line_item_problems(raw)
    if quarantine_path:
        problems.write.mode("errorifexists").parquet(quarantine_path)
        problems = raw.sparkSession.read.parquet(quarantine_path)
    if strict:
        counts = {r["problem"]: r["count"] for r in
                  problems.groupBy("problem").count().orderBy("problem").collect()}
        if counts:
            raise RejectedLineItems(f"line items with unreadable values: {counts}"
                                    + (f"; see {quarantine_path}" if quarantine_path else ""))
    return problems




# Reference SQL (DuckDB dialect) for the typing rules: a CTE named ``typed``
# over the view ``line_items``. Query SQL elsewhere builds on it.
_WS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_DAY_RE = ("^(\\d{4}-\\d{2}-\\d{2})(?:[ T](?:[01]\\d|2[0-3]):[0-5]\\d(?::[0-5]\\d(?:\\.\\d+)?)?"
           "(?:Z|[+-]\\d{2}:?\\d{2}| UTC)?)?$")
_NUM_RE = "^[+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?$"


def _day_sql(c: str) -> str:
    t = f"trim({c}, {_WS_SQL})"
    return (f"CASE WHEN regexp_matches({t}, '{_DAY_RE}') "
            f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END")


def _num_sql(c: str) -> str:
    t = f"trim({c}, {_WS_SQL})"
    return f"CASE WHEN regexp_matches({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _has_text_sql(c: str) -> str:
    return f"coalesce(trim({c}, {_WS_SQL}) <> '', false)"


TYPED_LINES_SQL = f"""
typed AS (
  SELECT p.*, p.quantity_value * p.unit_price AS revenue,
         NOT ((p.date_bad) OR (p.qty_bad) OR (p.price_bad)) AS valid
  FROM (
    SELECT line_item_id, order_id, email, order_date, sku, sku_name, quantity, price,
           ingested_at, partition_date,
           {_day_sql('order_date')} AS order_day,
           {_num_sql('quantity')} AS quantity_value,
           {_num_sql('price')} AS unit_price,
           {_has_text_sql('order_date')} AND ({_day_sql('order_date')}) IS NULL AS date_bad,
           {_has_text_sql('quantity')} AND ({_num_sql('quantity')}) IS NULL AS qty_bad,
           {_has_text_sql('price')} AND ({_num_sql('price')}) IS NULL AS price_bad
    FROM line_items) p
)"""

TYPED_LINE_ITEMS_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id, email, order_id, order_day, sku, quantity_value AS quantity,
       unit_price, revenue, valid
FROM typed"""

LINE_REVENUE_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id, quantity_value AS quantity, unit_price, revenue AS product_rev FROM typed"""

NORMALIZE_ORDER_DATE_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id, order_date, order_day FROM typed"""

CAST_MEASURES_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id, quantity_value AS quantity, unit_price,
       NOT qty_bad AS quantity_ok, NOT price_bad AS price_ok FROM typed"""

LINE_ITEM_VALIDATION_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id,
       CASE WHEN date_bad THEN 'bad_order_date' WHEN qty_bad THEN 'bad_quantity'
            ELSE 'bad_price' END AS problem,
       CASE WHEN date_bad THEN order_date WHEN qty_bad THEN quantity ELSE price END AS raw_value
FROM typed WHERE NOT valid"""

DROP_BLANK_CUSTOMERS_SQL = """
SELECT line_item_id, email, order_id, order_date FROM line_items
WHERE email IS NOT NULL AND email <> ''"""

ORDER_WEEK_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT line_item_id, order_day,
       strftime(order_day, '%Y') || '-' || lpad(CAST(CAST(floor((dayofyear(order_day) + 6
         - ((dayofweek(order_day) + 6) % 7)) / 7) AS INTEGER) AS VARCHAR), 2, '0') AS week
FROM typed WHERE order_day IS NOT NULL"""
