"""Streaming jobs: typed ingest, incremental customer log, current line items,
weekly revenue, first-seen customers.

Each job is a query over the line-item stream plus a reader that returns its
current result. The ingest appends through ``BatchTables``. Jobs that update what
they have stored do so through ``VersionedTables``, in the parts that a batch
touches. No watermark is used: a late row is never dropped, it updates its own
week, item or customer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from horizonlog.config import DEFAULT_RUN_DATE, HORIZONS
from horizonlog.functions.calendar import order_week
from horizonlog.functions.parsing import huge_money, money, money_total
from horizonlog.operators.metrics import (customer_day_facts, customer_totals, log_from_totals,
                                          order_day_facts)
from horizonlog.operators.prepare import (customer_lines, latest_versions, line_item_problems,
                                          typed_line_items, with_typed_columns)
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA
from horizonlog.streaming.exactly_once import BatchTables, new_attempt
from horizonlog.streaming.versioned import VersionedTables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MONEY = T.DecimalType(38, 18)

TYPED_SCHEMA = T.StructType([
    T.StructField("line_item_id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("order_id", T.StringType()), T.StructField("order_day", T.DateType()),
    T.StructField("sku", T.StringType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("valid", T.BooleanType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_item_id", T.LongType()), T.StructField("problem", T.StringType()),
    T.StructField("raw_value", T.StringType())])

ORDER_DAY_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("order_day", T.DateType()), T.StructField("rev", MONEY),
    T.StructField("rev_huge", T.DoubleType()),
    T.StructField("lines", T.LongType()), T.StructField("part", T.IntegerType())])

# A customer's order facts and totals are stored in one of this many parts.
CUSTOMER_PARTS = 64

# Orders of one part are merged in up to this many tasks, so that a customer with a
# large share of all orders doesn't hold up one.
ORDER_SPREAD = 16

# Line items are stored by ranges of this many ids. Exports number lines in order, so
# a batch of new lines touches few of them. Beyond MOST_ITEM_PARTS ranges, parts
# hold several each.
ITEMS_PER_RANGE, MOST_ITEM_PARTS = 1 << 20, 4096


def _totals_schema(horizons) -> T.StructType:
    fields = [T.StructField("email", T.StringType()),
              T.StructField("first_order_date", T.DateType()),
              T.StructField("latest_order_date", T.DateType()),
              T.StructField("lifetime_rev", MONEY),
              T.StructField("lifetime_huge", T.DoubleType()),
              T.StructField("lifetime_orders", T.LongType()),
              T.StructField("lines", T.LongType())]
    for n in horizons:
        fields += [T.StructField(f"rev_{n}", MONEY), T.StructField(f"huge_{n}", T.DoubleType()),
                   T.StructField(f"orders_{n}", T.LongType())]
    return T.StructType(fields + [T.StructField("part", T.IntegerType())])


WEEK_TOTALS_SCHEMA = T.StructType([
    T.StructField("lines", T.LongType()), T.StructField("rev", MONEY),
    T.StructField("rev_huge", T.DoubleType()),
    T.StructField("orders", T.LongType()), T.StructField("customers", T.LongType()),
    T.StructField("part", T.StringType())])
WEEK_KEYS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("part", T.StringType())])


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- typed ingest with quarantine -------------------------------------------------

def ingest_tables(spark: SparkSession, root: str) -> BatchTables:
    return BatchTables(spark, root, {"typed": TYPED_SCHEMA, "quarantine": QUARANTINE_SCHEMA})


def start_line_item_ingest(stream: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Land typed rows and, apart, the rows whose values cannot be read."""
    tables = ingest_tables(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        tables.append("typed", typed_line_items(batch), batch_id, attempt)
        tables.append("quarantine", line_item_problems(batch), batch_id, attempt)
        tables.commit(batch_id, attempt)

    return _start(stream, handle, checkpoint, "line_item_ingest", available_now)


def read_ingested(spark: SparkSession, root: str, quarantine: bool = False) -> DataFrame:
    return ingest_tables(spark, root).read("quarantine" if quarantine else "typed")


# --- incremental customer log ----------------------------------------------------------

def customer_part(email="email"):
    return F.pmod(F.xxhash64(F.col(email)), F.lit(CUSTOMER_PARTS)).cast("int")


def customer_log_tables(spark: SparkSession, root: str, horizons=HORIZONS) -> VersionedTables:
    return VersionedTables(spark, root, {"order_days": ORDER_DAY_SCHEMA,
                                         "totals": _totals_schema(horizons)})


def _merged_order_days(facts: DataFrame) -> DataFrame:
    """One row per (email, order, day), partitioned by part and ``spread``.

    Every order is in one partition, so later steps on orders need no shuffle.
    """
    spread = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_SPREAD)).cast("int")
    return (facts.withColumn("spread", spread).repartition("part", "spread")
            .groupBy("part", "spread", "email", "order_id", "order_day")
            .agg(*(F.sum(c).alias(c) for c in ("rev", "rev_huge", "lines"))))


def totals_of_parts(order_days: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Totals of all customers in some parts, each part whole in one task.

    Order facts are shuffled once by order. A customer's days, which the calendar
    bounds, are shuffled once more, to the task that can write their part.
    """
    days = customer_day_facts(_merged_order_days(order_days), ("part", "spread"))
    days = (days.repartitionById(CUSTOMER_PARTS, "part").groupBy("part", "email", "order_day")
            .agg(*(F.sum(c).alias(c) for c in ("rev", "rev_huge", "orders_started", "lines"))))
    return customer_totals(days, horizons, ("part",))


def start_incremental_customer_log(stream: DataFrame, root: str, checkpoint: str,
                                   horizons=HORIZONS,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep one current row of totals per customer as line items arrive.

    Customers are spread over parts by a hash of their email. A micro-batch adds
    its (email, order, day) facts to the parts it touches, computes the totals of
    these parts from all of their facts, and puts them in place of the old ones.
    Facts pile up with the batches until ``compact_customer_log`` merges them.
    """
    tables = customer_log_tables(stream.sparkSession, root, horizons)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = tables.latest()
        if before.batch_id >= batch_id:
            return
        facts = order_day_facts(customer_lines(batch)).withColumn("part", customer_part())
        grown, parts = tables.add(before, "order_days", facts)
        totals = totals_of_parts(tables.read("order_days", grown, parts), horizons)
        tables.publish(grown, batch_id, replaced={"totals": (totals, parts)}, gathered=True)

    return _start(stream, handle, checkpoint, "incremental_customer_log", available_now)


def compact_customer_log(spark: SparkSession, root: str, horizons=HORIZONS) -> int:
    """Merge the order facts that batches have piled up; returns how many parts had any.

    Afterwards every part is one folder with one row per (email, order, day), so
    a batch reads as much as there are orders, however many batches came before.
    Run it between two runs of the stream. Readers see the old state until the new
    one is complete, and values stay the same. A compaction that was stopped has
    changed nothing and can be run again.
    """
    tables = customer_log_tables(spark, root, horizons)
    before = tables.latest()
    piled = [part for part, folders in before.folders.get("order_days", {}).items()
             if len(folders) > 1]
    if piled:
        merged = _merged_order_days(tables.read("order_days", before, piled))
        tables.publish(before, before.batch_id, replaced={"order_days": (merged, piled)},
                       gathered=True)
    return len(piled)


def read_current_customer_log(spark: SparkSession, root: str, as_of=DEFAULT_RUN_DATE,
                              horizons=HORIZONS) -> DataFrame:
    """The maintained log, each customer from one stored row, masked for ``as_of``."""
    tables = customer_log_tables(spark, root, horizons)
    return log_from_totals(tables.read("totals", tables.latest()), as_of, horizons)


# --- current line items ----------------------------------------------------------------

def current_item_tables(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, {"items": T.StructType(
        RAW_LINE_ITEM_SCHEMA.fields + [T.StructField("part", T.IntegerType())])})


def latest_of_parts(lines: DataFrame, parts: list[int]) -> DataFrame:
    """The latest version of every line item, each part whole in one task.

    The task that finds a part's versions can write them too, so lines are shuffled
    once. The range of ids that a part holds bounds what a task gets.
    """
    gathered = lines.repartitionById(max(parts) - min(parts) + 1, "part")
    return latest_versions(gathered, ("part", "line_item_id"))


def start_current_line_items(stream: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep one current row per line item while exports deliver lines again or corrected.

    A version replaces an item's stored row only if it is newer, so the order of
    arrival, the size of batches and repeated deliveries make no difference.
    """
    tables = current_item_tables(stream.sparkSession, root)
    id_range = F.expr(f"line_item_id div {ITEMS_PER_RANGE}")
    part = F.pmod(id_range, F.lit(MOST_ITEM_PARTS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = tables.latest()
        if before.batch_id >= batch_id:
            return
        arrived = batch.withColumn("part", part)
        parts = [r["part"] for r in arrived.select("part").distinct().collect()]
        if not parts:
            return
        current = latest_of_parts(tables.read("items", before, parts).unionByName(arrived), parts)
        tables.publish(before, batch_id, replaced={"items": (current, parts)}, gathered=True)

    return _start(stream, handle, checkpoint, "current_line_items", available_now)


def read_current_line_items(spark: SparkSession, root: str) -> DataFrame:
    tables = current_item_tables(spark, root)
    return tables.read("items", tables.latest()).drop("part")


# --- weekly revenue --------------------------------------------------------------------

def weekly_tables(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, {"totals": WEEK_TOTALS_SCHEMA, "keys": WEEK_KEYS_SCHEMA})


def start_weekly_revenue(stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep one row of totals per week current; a late line updates its own week.

    Orders and customers count once a week, so the keys already counted are stored
    by week. A batch reads and writes only the weeks that it has lines of.
    """
    tables = weekly_tables(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = tables.latest()
        if before.batch_id >= batch_id:
            return
        lines = (with_typed_columns(batch).where(F.col("order_day").isNotNull())
                 .select(order_week("order_day").alias("part"), "order_id", "email", "revenue")
                 .persist())
        # the calendar bounds the number of weeks
        weeks = [r["part"] for r in lines.select("part").distinct().collect()]
        keys = (lines.select("part", F.inline(F.array(
            F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("key")),
            F.struct(F.lit("customer").alias("kind"), F.nullif("email", F.lit("")).alias("key")))))
            .where(F.col("key").isNotNull()).distinct())
        new = keys.join(tables.read("keys", before, weeks), ["part", "kind", "key"],
                        "left_anti").persist()
        changes = (lines.groupBy("part").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(money("revenue")).alias("rev"), F.sum(huge_money("revenue")).alias("rev_huge"))
            .withColumns({"orders": F.lit(0), "customers": F.lit(0)}))
        counts = new.groupBy("part").agg(
            F.count_if(F.col("kind") == "order").alias("orders"),
            F.count_if(F.col("kind") == "customer").alias("customers")) \
            .withColumn("lines", F.lit(0))
        totals = (tables.read("totals", before, weeks).unionByName(changes)
                  .unionByName(counts, allowMissingColumns=True)
                  .groupBy("part").agg(*(F.sum(c).alias(c) for c in
                                         ("lines", "rev", "rev_huge", "orders", "customers"))))
        tables.publish(before, batch_id, added={"keys": new}, replaced={"totals": (totals, weeks)})
        new.unpersist()
        lines.unpersist()

    return _start(stream, handle, checkpoint, "weekly_revenue", available_now)


def read_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    tables = weekly_tables(spark, root)
    return tables.read("totals", tables.latest()).select(
        F.col("part").alias("week"), "lines",
        F.coalesce(money_total("rev", "rev_huge"), F.lit(0.0)).alias("revenue"),
        "orders", "customers")


# --- first-seen customers ------------------------------------------------------------

def _first_of_each(frames):
    """The earliest line of every customer in each Arrow batch."""
    for frame in frames:
        yield frame.sort_values(["first_seen_at", "line_item_id"]).drop_duplicates("email")


def _first_of_all(frames):
    """The earliest line of every customer in a partition."""
    first, waiting, rows = None, [], 0
    for frame in frames:
        waiting.append(frame)
        rows += len(frame)
        # merged whenever as much has come in as is kept, so each row is sorted a few times
        if rows > max(100_000, 0 if first is None else len(first)):
            first, = _first_of_each([pd.concat([first, *waiting])])
            waiting, rows = [], 0
    if waiting:
        first, = _first_of_each([pd.concat([first, *waiting])])
    if first is not None:
        yield first


def start_first_seen_customers(stream: DataFrame, root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Emit each customer once, when their first line item arrives.

    Which customers were seen is kept as keyed stream state, so a batch looks up
    its own customers only. Lines arrive in order of ``ingested_at`` from batch to
    batch; within a batch, the smallest (ingested_at, line_item_id) is the first. A
    customer with very many lines is reduced to a few before they are shuffled.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    schema = "email string, first_seen_at timestamp_ntz, line_item_id bigint"
    first = (stream.where(F.col("email") != "")
             .select("email", F.col("ingested_at").alias("first_seen_at"), "line_item_id")
             .mapInPandas(_first_of_each, schema)
             .repartition("email").mapInPandas(_first_of_all, schema)
             # one row per customer of the batch is left; those seen before are dropped
             .dropDuplicates(["email"]))
    writer = (first.writeStream.format("parquet").option("path", f"{root}/first_seen")
              .option("checkpointLocation", checkpoint).queryName("first_seen_customers"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_first_seen_customers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/first_seen")
