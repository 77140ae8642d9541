"""The revenue ledger over several runs, incomplete export days, and pseudonymised copies."""

import datetime as dt
import random

import pytest

from horizonlog.operators.quality import fold_email, incomplete_export_days
from horizonlog.plans.ledger import read_ledger, update_ledger
from horizonlog.plans.pseudonyms import share_tables
from horizonlog.schema import LOG_FILE_LINE_SCHEMA, RAW_LINE_ITEM_SCHEMA
from horizonlog.session import fresh_work_dir
from horizonlog.sources.tables import read_line_items, read_log_file_lines, table_path


def _lines(spark, rows):
    """Made-up lines of (id, order date, quantity, price, arrival)."""
    return spark.createDataFrame(
        [(i, "1", "a@x.test", day, "mug", "Mug", quantity, price, dt.datetime.fromisoformat(at),
          at[:10]) for i, day, quantity, price, at in rows], RAW_LINE_ITEM_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_late_and_corrected_lines_are_booked_in_an_open_month(spark):
    lines = _lines(spark, [
        (1, "2024-01-10", "2", "5", "2024-01-10 08:00:00"),
        (1, "2024-01-10", "2", "5", "2024-01-11 08:00:00"),      # delivered again
        (1, "2024-01-10", "1", "5", "2024-02-05 23:59:59"),      # corrected before January closes
        (1, "2024-01-10", "1", "6", "2024-02-06 00:00:00"),      # corrected after that
        (2, "2024-01-31", "1", "7", "2024-03-02 00:00:00"),
        (3, "2024-02-01", "1", "9", "2024-02-01 00:00:00"),
        (3, "2024-02-01", "?", "9", "2024-02-02 00:00:00"),      # worth nothing from here on
        (4, None, "1", "9", "2024-02-02 00:00:00")])
    root = fresh_work_dir(spark, "ledger")
    assert _rows(update_ledger(spark, lines, root, "2024-03-10")) == [
        ("2024-01", "2024-01", 5.0), ("2024-02", "2024-01", 1.0), ("2024-02", "2024-02", 0.0),
        ("2024-03", "2024-01", 7.0)]


def test_closed_months_stay_as_stored(spark):
    root = fresh_work_dir(spark, "ledger")
    january = (1, "2024-01-10", "1", "5", "2024-01-10 00:00:00")
    february = (2, "2024-02-10", "1", "3", "2024-02-10 00:00:00")
    update_ledger(spark, _lines(spark, [january, february]), root, "2024-02-20")
    # both months lose their line and gain another that claims to have arrived in time
    changed = _lines(spark, [(3, "2024-01-11", "1", "50", "2024-01-11 00:00:00"),
                             (4, "2024-02-11", "1", "30", "2024-02-11 00:00:00"),
                             (5, "2024-01-12", "1", "2", "2024-03-01 00:00:00")])
    expected = [("2024-01", "2024-01", 5.0), ("2024-02", "2024-02", 30.0),
                ("2024-03", "2024-01", 2.0)]
    assert _rows(update_ledger(spark, changed, root, "2024-03-05")) == expected
    assert _rows(update_ledger(spark, changed, root, "2024-03-05")) == expected
    # February was still open at the last run and is the last to be computed anew
    assert _rows(update_ledger(spark, _lines(spark, []), root, "2024-03-06")) == expected[:1]
    with pytest.raises(ValueError):
        update_ledger(spark, changed, root, "2024-03-01")
    assert _rows(read_ledger(spark, root)) == expected[:1]


def test_half_exports_are_found_and_whole_ones_are_not(spark):
    draw, first = random.Random(3), dt.date(2024, 1, 1)
    halved = {60, 61, 90}
    days = []
    for i in range(120):
        lines = 0 if i == 100 else int(draw.gauss(250, 20)) // (2 if i in halved else 1)
        days += [(str(first + dt.timedelta(days=i)),)] * lines
    days += [("2024-02-31",), ("soon",), (None,)]
    got = incomplete_export_days(spark.createDataFrame(days, "partition_date string")) \
        .orderBy("arrival_day").collect()
    assert len(got) == 120 and got[100].lines == 0
    assert all(r.expected_lines is None and r.incomplete is None for r in got[:28])
    assert {i for i, r in enumerate(got) if r.incomplete} == halved | {100}
    assert all(abs(r.expected_lines - 250) < 20 for r in got[28:])
    empty = spark.createDataFrame([], "partition_date string")
    assert incomplete_export_days(empty).count() == 0


def test_spellings_share_a_pseudonym_in_both_tables(spark):
    source = fresh_work_dir(spark, "source")
    emails = ["Zoé@x.test", " zoé@X.test ", "a,b@x.test", "", "  ", None]
    items = [(i, "1", e, "2024-01-01", "mug", "Mug", "1", "1", dt.datetime(2024, 1, 1), "2024-01-01")
             for i, e in enumerate(emails)]
    spark.createDataFrame(items, RAW_LINE_ITEM_SCHEMA).write.parquet(
        table_path(source, "line_items"))
    file = "customer_log/partition_date=2024-01-01/a.csv"
    lines = ["email,x", "zoé@x.test,1", '"A,b@x.test","q,r"', "ZOÉ@x.test", ",5", '"",6', ""]
    spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)],
                          LOG_FILE_LINE_SCHEMA).write.parquet(table_path(source, "log_file_lines"))

    target = fresh_work_dir(spark, "shared")
    shared = share_tables(spark, source, target, "made-up secret").orderBy("line_item_id").collect()
    zoe, same, ab, *blank = [r.customer for r in shared]
    assert zoe == same != ab and len(zoe) == 64 and blank == ["", "  ", None]
    written = [r.line for r in read_log_file_lines(spark, target).orderBy("line_no").collect()]
    assert written == ["email,x", f"{zoe},1", f'{ab},"q,r"', zoe, ",5", '"",6', ""]

    other = share_tables(spark, source, fresh_work_dir(spark, "shared"), "another one")
    assert not {zoe, ab} & {r.customer for r in other.collect()}
    with pytest.raises(ValueError):
        share_tables(spark, source, fresh_work_dir(spark, "shared"), "")


def test_shared_rows_are_whole(spark, odd):
    lines = read_line_items(spark, odd)
    shared = share_tables(spark, odd, fresh_work_dir(spark, "shared"), "made-up secret")
    others = [c for c in lines.columns if c != "email"]
    assert shared.columns == ["customer" if c == "email" else c for c in lines.columns]
    assert shared.select(others).exceptAll(lines.select(others)).isEmpty()
    assert shared.count() == lines.count()
    people = lines.where("trim(email) <> ''").select(fold_email("email")).distinct().count()
    assert shared.where("trim(customer) <> ''").select("customer").distinct().count() == people
