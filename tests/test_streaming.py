"""Streaming jobs: a stop and restart loses nothing and counts nothing twice."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from horizonlog.operators import analytics, metrics, prepare
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA
from horizonlog.session import fresh_work_dir
from horizonlog.streaming import jobs
from horizonlog.streaming.source import read_line_item_stream
from tests.test_golden import AS_OF, GOLDEN, raw_rows


def _arrivals(spark):
    """The golden rows split into three arrival files, the last one late."""
    raw = raw_rows(spark, GOLDEN)
    return [raw.where("line_item_id < 6"), raw.where("line_item_id >= 6 and line_item_id < 12"),
            raw.where("line_item_id >= 12")]


def _run(spark, start):
    work = fresh_work_dir(spark, "test-stream")
    landing, state, checkpoint = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"
    parts = _arrivals(spark)
    parts[0].coalesce(1).write.parquet(landing, mode="append")
    start(read_line_item_stream(spark, landing, 1), state, checkpoint).awaitTermination()
    for part in parts[1:]:
        part.coalesce(1).write.parquet(landing, mode="append")
    start(read_line_item_stream(spark, landing, 1), state, checkpoint).awaitTermination()
    # A third start finds nothing new and must change nothing.
    start(read_line_item_stream(spark, landing, 1), state, checkpoint).awaitTermination()
    return state


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_incremental_log_equals_batch(spark):
    state = _run(spark, jobs.start_incremental_customer_log)
    _same(jobs.read_current_customer_log(spark, state, AS_OF),
          metrics.customer_log(raw_rows(spark, GOLDEN), AS_OF))


def test_log_holds_one_row_per_customer_and_survives_a_stopped_compaction(spark, monkeypatch):
    work = fresh_work_dir(spark, "test-stream")
    landing, state, checkpoint = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"
    tables = jobs.customer_log_tables(spark, state)
    raw = raw_rows(spark, GOLDEN)
    arrived = raw.where("false")
    for part in _arrivals(spark):
        part.coalesce(1).write.parquet(landing, mode="append")
        jobs.start_incremental_customer_log(read_line_item_stream(spark, landing), state,
                                            checkpoint).awaitTermination()
        arrived = arrived.unionByName(part)
        expected = metrics.customer_log(arrived, AS_OF)
        stored = tables.read("totals", tables.latest())
        assert stored.count() == stored.select("email").distinct().count() == expected.count()
        before = tables.latest()
        reader = jobs.read_current_customer_log(spark, state, AS_OF)
        with monkeypatch.context() as stopped:  # rows are written, but no version names them
            stopped.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
            if any(len(x) > 1 for x in before.folders["order_days"].values()):
                with pytest.raises(ZeroDivisionError):
                    jobs.compact_customer_log(spark, state)
        assert tables.latest() == before
        jobs.compact_customer_log(spark, state)
        facts = tables.latest().folders["order_days"]
        assert all(len(folders) == 1 for folders in facts.values())
        assert jobs.compact_customer_log(spark, state) == 0
        # one who began to read before the compaction still sees the same values
        _same(reader, expected)
        _same(jobs.read_current_customer_log(spark, state, AS_OF), expected)


def _versions(spark):
    """Made-up deliveries of three line items: corrected, repeated, late and tied."""
    def row(item, hour, quantity, sku="A", price="1"):
        return (item, "o1", "ann@example.com", "2024-01-01", sku, None, quantity, price,
                dt.datetime(2024, 1, 1, hour), "2024-01-01")
    return [[row(1, 5, "2"), row(2, 5, "1"), row(2, 5, "1"), row(3 << 40, 5, "1", sku=None)],
            [row(1, 7, None), row(2, 5, "10"), row(3 << 40, 5, "9", sku="")],
            [row(1, 6, "3"), row(2, 5, "1", price="é")]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_current_line_items_in_any_order(spark, order):
    work = fresh_work_dir(spark, "test-stream")
    landing, state, checkpoint = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"
    deliveries = _versions(spark)
    for i in [*order, order[0]]:
        spark.createDataFrame(deliveries[i], RAW_LINE_ITEM_SCHEMA).coalesce(1) \
            .write.parquet(landing, mode="append")
        jobs.start_current_line_items(read_line_item_stream(spark, landing, 1), state,
                                      checkpoint).awaitTermination()
    rows = jobs.read_current_line_items(spark, state)
    assert rows.schema.names == RAW_LINE_ITEM_SCHEMA.names
    # the newest, though it has no quantity; the greatest text; '' before NULL
    assert sorted(map(tuple, rows.collect())) == [
        deliveries[1][0], deliveries[1][1], deliveries[1][2]]


def test_versions_of_a_part_are_found_where_it_is_written(spark, capsys):
    lines = spark.createDataFrame(sum(_versions(spark), []), RAW_LINE_ITEM_SCHEMA) \
        .withColumn("part", (F.col("line_item_id") % 3 + 7).cast("int"))
    current = jobs.latest_of_parts(lines, [7, 8, 9])
    current.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    where = current.select("part", F.spark_partition_id()).collect()
    assert sorted(r[0] for r in where) == [7, 8, 9] and len({r[1] for r in where}) == 3


def test_totals_shuffle_order_facts_once_and_days_once(spark, capsys):
    # made-up facts: one customer has nearly all orders
    facts = spark.range(2000).selectExpr(
        "if(id % 100 = 0, concat('c', id), 'shop@example.com') email", "string(id) order_id",
        "date'2024-01-01' order_day", "decimal(1) rev", "double(null) rev_huge", "1L lines") \
        .withColumn("part", jobs.customer_part())
    totals = jobs.totals_of_parts(facts)
    totals.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    orders = {r["email"]: r["lifetime_orders"] for r in totals.collect()}
    assert len(orders) == 21 and orders["shop@example.com"] == 1980 and orders["c100"] == 1
    days = metrics.customer_day_facts(jobs._merged_order_days(facts), ("part", "spread"))
    shared = days.where("email = 'shop@example.com'").select("orders_started").collect()
    assert len(shared) == jobs.ORDER_SPREAD and max(r[0] for r in shared) < 200


def test_a_batch_reads_the_parts_it_touches(spark):
    state = _run(spark, jobs.start_weekly_revenue)
    tables = jobs.weekly_tables(spark, state)
    version = tables.latest()
    week = sorted(version.folders["keys"])[0]
    assert len(version.folders["keys"]) > 1
    files = tables.read("keys", version, [week]).inputFiles()
    assert files and all(f"/part={week}/" in f for f in files)
    assert tables.read("keys", version, ["1900-01"]).count() == 0


def test_a_batch_that_is_run_again_changes_nothing(spark):
    state = _run(spark, jobs.start_weekly_revenue)
    expected = analytics.weekly_revenue(raw_rows(spark, GOLDEN))
    # a new checkpoint lets the stream start again from its first batch
    landing = f"{state}/../landing"
    jobs.start_weekly_revenue(read_line_item_stream(spark, landing, 1), state,
                              f"{state}-again").awaitTermination()
    _same(jobs.read_weekly_revenue(spark, state), expected)


def test_ingest_equals_typed_rows(spark):
    state = _run(spark, jobs.start_line_item_ingest)
    raw = raw_rows(spark, GOLDEN)
    _same(jobs.read_ingested(spark, state), prepare.typed_line_items(raw))
    _same(jobs.read_ingested(spark, state, quarantine=True), prepare.line_item_problems(raw))


def test_weekly_revenue_equals_batch(spark):
    state = _run(spark, jobs.start_weekly_revenue)
    _same(jobs.read_weekly_revenue(spark, state),
          analytics.weekly_revenue(raw_rows(spark, GOLDEN)))


def test_first_seen_once(spark):
    state = _run(spark, jobs.start_first_seen_customers)
    rows = jobs.read_first_seen_customers(spark, state).collect()
    emails = [r.email for r in rows]
    assert len(emails) == len(set(emails)) == 5
    ann = next(r for r in rows if r.email == "ann@example.com")
    assert ann.line_item_id == 0 and ann.first_seen_at == dt.datetime(2025, 1, 1)


def test_replayed_batch_is_not_counted_twice(spark):
    """Re-running a batch's handler (as after a crash) leaves the result unchanged."""
    from horizonlog.streaming.exactly_once import BatchTables, new_attempt
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType())])
    work = fresh_work_dir(spark, "test-replay")
    tables = BatchTables(spark, work, {"t": schema})
    df = spark.createDataFrame([("a",), ("b",)], schema)
    for _ in range(2):                      # the same batch 0, twice
        attempt = new_attempt()
        tables.append("t", df, 0, attempt)
        tables.commit(0, attempt)
    half = new_attempt()                    # batch 1 writes but crashes before committing
    tables.append("t", df, 1, half)
    assert sorted(r.k for r in tables.read("t").collect()) == ["a", "b"]


def test_first_lines_are_found_a_partition_at_a_time():
    frames = [pd.DataFrame({"email": emails, "first_seen_at": pd.to_datetime(days),
                            "line_item_id": ids})
              for emails, days, ids in [(["a", "b"], ["2024-01-02", "2024-01-02"], [5, 6]),
                                        (["b", "a"], ["2024-01-02", "2024-01-03"], [4, 1])]]
    first, = jobs._first_of_all(frames)
    assert dict(zip(first["email"], first["line_item_id"])) == {"a": 5, "b": 4}
    assert not list(jobs._first_of_all([]))
