"""Explicit schemas at both ends of every job; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from horizonlog.config import HORIZONS

# Raw line items as the lake holds them: every business value is text.
# Arrival times are UTC wall-clock values without a zone (TIMESTAMP_NTZ), so
# their calendar day never depends on the session time zone.
RAW_LINE_ITEM_SCHEMA = T.StructType([
    T.StructField("line_item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("partition_date", T.StringType()),
])

TYPED_LINE_ITEM_COLUMNS = ["line_item_id", "email", "order_id", "order_day", "sku",
                           "quantity", "unit_price", "revenue", "valid"]

LOG_FILE_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RUN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("trigger_kind", T.StringType()),
    T.StructField("legacy_freq", T.BooleanType()),
])


def horizon_columns(n: int) -> list[str]:
    return [f"spend_{n}_days", f"freq_{n}_days", f"aov_{n}_days"]


def customer_log_columns(horizons=HORIZONS) -> list[str]:
    """The published column order: lifetime measures, then three per horizon."""
    cols = ["email", "first_order_date", "latest_order_date",
            "lifetime_spend", "lifetime_order_cnt", "lifetime_aov"]
    for n in horizons:
        cols += horizon_columns(n)
    return cols


def customer_log_schema(horizons=HORIZONS, money_type: T.DataType | None = None) -> T.StructType:
    """The customer log's StructType, generated from the horizon list."""
    money = money_type or T.DoubleType()
    fields = [
        T.StructField("email", T.StringType()),
        T.StructField("first_order_date", T.DateType()),
        T.StructField("latest_order_date", T.DateType()),
        T.StructField("lifetime_spend", money),
        T.StructField("lifetime_order_cnt", T.IntegerType()),
        T.StructField("lifetime_aov", money),
    ]
    for n in horizons:
        fields += [T.StructField(f"spend_{n}_days", money),
                   T.StructField(f"freq_{n}_days", T.IntegerType()),
                   T.StructField(f"aov_{n}_days", money)]
    return T.StructType(fields)


def snapshot_table_ddl_columns(horizons=HORIZONS) -> str:
    """Column list for CREATE TABLE, in published order, without the partition."""
    parts = []
    for field in customer_log_schema(horizons).fields:
        parts.append(f"`{field.name}` {field.dataType.simpleString().upper()}")
    return ", ".join(parts)
