"""Loading published files into a typed history, its periods, and erasing customers."""

import datetime as dt

import pytest
from horizonlog.plans import erasure
from horizonlog.plans.history import history_versions, load_snapshot_history
from horizonlog.schema import LOG_FILE_LINE_SCHEMA, RAW_LINE_ITEM_SCHEMA, customer_log_columns
from horizonlog.session import fresh_name, fresh_work_dir
from horizonlog.sources.tables import read_line_items, read_log_file_lines, table_path

COLUMNS = customer_log_columns()
LEGACY_HEADER = ",".join("freq_60_days" if c in ("freq_120_days", "freq_150_days", "freq_180_days",
                                                 "freq_365_days") else c for c in COLUMNS)
HEADER = ",".join(COLUMNS)


def _line(email, **values):
    """A made-up published row; columns that aren't named are empty."""
    row = {"email": email, "lifetime_spend": "10.1", "lifetime_order_cnt": "2", **values}
    return ",".join(row.get(c, "") for c in COLUMNS)


def _file_lines(spark, files):
    return spark.createDataFrame(
        [(f"customer_log/partition_date={day}/{name}.csv", i + 1, line)
         for (day, name), lines in files.items() for i, line in enumerate(lines)],
        LOG_FILE_LINE_SCHEMA)


def _load(spark, lines, table=None, location=None):
    quarantine = fresh_work_dir(spark, "quarantine")
    history = load_snapshot_history(spark, lines, table or fresh_name("history"),
                                    location or fresh_work_dir(spark, "history"), quarantine)
    return history, spark.read.parquet(quarantine)


def test_history_restores_counts_and_keeps_one_row_a_day(spark):
    old, new = ("2023-12-31", "old"), ("2024-06-30", "new")
    restored = {"freq_60_days": "1.0", "spend_120_days": "30", "aov_120_days": "10",
                "freq_120_days": "1.0", "spend_150_days": "30", "aov_150_days": "7",
                "freq_150_days": "1.0", "spend_180_days": "30", "aov_180_days": "0",
                "freq_180_days": "1.0", "freq_365_days": "1.0"}
    files = {
        old: [LEGACY_HEADER, _line("ann", **restored), ""],
        new: [HEADER, _line("ann", freq_120_days="1", spend_120_days="30", aov_120_days="10"),
              _line("bob", lifetime_order_cnt=""), _line("bob", lifetime_spend="3"), "cut,short",
              _line("bob", lifetime_spend="3", freq_30_days="7"), _line("eve", spend_30_days="$5")],
        ("2024-06-30", "new (1)"): [HEADER, _line("bob", lifetime_order_cnt="1")]}
    lines = _file_lines(spark, files)
    table, location = fresh_name("history"), fresh_work_dir(spark, "history")
    history, quarantined = _load(spark, lines, table, location)
    rows = {(str(r.partition_date), r.email): r for r in history.collect()}
    assert set(rows) == {("2023-12-31", "ann"), ("2024-06-30", "ann"), ("2024-06-30", "bob")}
    ann = rows["2023-12-31", "ann"]
    assert (ann.freq_60_days, ann.freq_120_days, ann.legacy) == (1, 3, True)
    assert ann.freq_150_days is ann.freq_180_days is ann.freq_365_days is None
    assert rows["2024-06-30", "ann"].freq_120_days == 1
    # most orders, then the last of two lines that are equal in that
    assert rows["2024-06-30", "bob"].freq_30_days == 7
    assert dict(history.dtypes)["lifetime_spend"] == "float"
    assert sorted((r.line_no, r.reason) for r in quarantined.collect()) == [
        (5, "field_count"), (7, "bad_number")]

    before = sorted(map(tuple, history.collect()), key=str)
    again, _ = _load(spark, lines, table, location)
    assert sorted(map(tuple, again.collect()), key=str) == before
    # loading one day replaces it and leaves the other
    one_day = _file_lines(spark, {new: [HEADER, _line("new")]})
    reloaded, _ = _load(spark, one_day, table, location)
    assert {r.email for r in reloaded.collect()} == {"ann", "new"}


def test_periods_end_with_a_change_or_an_absence(spark):
    days = ["2024-01-01", "2024-01-05", "2024-02-01", "2024-03-01"]
    stays, changes = _line("stays"), [_line("changes", lifetime_aov=x) for x in ("", "", "1", "")]
    files = {(day, "a"): [HEADER, stays, changes[i]] for i, day in enumerate(days)}
    for i in (0, 2, 3):
        files[days[i], "a"].append(_line("returns"))
    history, _ = _load(spark, _file_lines(spark, files))
    found = sorted((r.email, days.index(str(r.valid_from)), days.index(str(r.valid_to)),
                    r.is_current) for r in history_versions(history).collect())
    assert found == [("changes", 0, 1, False), ("changes", 2, 2, False), ("changes", 3, 3, True),
                     ("returns", 0, 0, False), ("returns", 2, 3, True), ("stays", 0, 3, True)]


def test_each_published_day_can_be_rebuilt_from_periods(spark, sf001):
    history, _ = _load(spark, read_log_file_lines(spark, sf001))
    versions = history_versions(history).persist()
    days = [r[0] for r in history.select("partition_date").distinct().collect()]
    assert len(days) == 7
    for day in days:
        then = versions.where(versions.valid_from <= day).where(versions.valid_to >= day)
        published = history.where(history.partition_date == day)
        assert then.count() == published.count()
        assert then.select(*COLUMNS).exceptAll(published.select(*COLUMNS)).isEmpty()
    versions.unpersist()


def _tables_with_spellings(spark):
    """Made-up rows of one customer under many spellings, and of others."""
    folder = fresh_work_dir(spark, "tables")
    at = dt.datetime(2024, 1, 1)
    emails = ["josé@x.test", "José@X.test ", "jose@x.test", None, "", " ", "josé@x.test"]
    items = [(i, "o", e, "2024-01-01", "s", "n", "1", "1", at, "2024-01-01")
             for i, e in enumerate(emails)]
    spark.createDataFrame(items, RAW_LINE_ITEM_SCHEMA).write.parquet(
        table_path(folder, "line_items"))
    _file_lines(spark, {
        ("2024-01-01", "a"): ["josé@x.test,header", '"JOSÉ@x.test",1', "josé@x.test", "", "bob,1"],
        ("2024-01-02", "a"): [HEADER, "bob,1"]}).write.parquet(table_path(folder, "log_file_lines"))
    return folder


def test_customers_are_erased_under_all_spellings(spark):
    tables, target = _tables_with_spellings(spark), fresh_work_dir(spark, "erased")
    report = erasure.erase_customers(spark, tables, target, ["JOSÉ@x.test", " "])
    assert sorted(map(tuple, report.collect())) == [
        ("line_items", "2024-01-01", 3, 4), ("log_file_lines", "2024-01-01", 2, 3)]
    assert sorted(r.line_item_id for r in read_line_items(spark, target).collect()) == [2, 3, 4, 5]
    left = read_log_file_lines(spark, target).collect()
    assert sorted((r.line_no, r.line) for r in left) == [
        (1, HEADER), (1, "josé@x.test,header"), (2, "bob,1"), (4, ""), (5, "bob,1")]
    again = erasure.erase_customers(spark, target, fresh_work_dir(spark, "erased"),
                                    ["josé@x.test"])
    assert again.count() == 0


def test_a_spelling_that_is_left_is_reported(spark, monkeypatch):
    found = erasure.matching_spellings
    calls = []

    def miss_the_first_time(owned, emails):
        calls.append(1)
        return found(owned, emails if len(calls) > 1 else [""])

    monkeypatch.setattr(erasure, "matching_spellings", miss_the_first_time)
    with pytest.raises(erasure.CustomersLeft):
        erasure.erase_customers(spark, _tables_with_spellings(spark),
                                fresh_work_dir(spark, "erased"), ["josé@x.test"])
