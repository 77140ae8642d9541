"""Hand-worked customer logs, dirty values and week labels."""

import datetime as dt

import pytest

from horizonlog.functions.calendar import order_week
from horizonlog.functions.parsing import parse_number, parse_order_day
from horizonlog.operators import analytics, cohorts, metrics, prepare, quality
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA

AS_OF = "2024-12-31"

# Invented customers and orders; the last row is a guest checkout ('').
GOLDEN = [
    ("ann@example.com", "101", "2024-01-01", "2", "10.00"),
    ("ann@example.com", "101", "2024-01-01", "1", "5.00"),
    ("ann@example.com", "102", "2024-01-31", "1", "15.00"),
    ("ann@example.com", "103", "2024-02-01", "1", "20.00"),
    ("ann@example.com", "104", "2024-03-31", "4", "5.00"),
    ("ann@example.com", "105", "2024-04-30", "1", "45.00"),
    ("ann@example.com", "106", "2024-05-30", "1", "25.00"),
    ("ann@example.com", "107", "2024-06-29", "1", "60.00"),
    ("ann@example.com", "108", "2024-12-31", "1", "70.00"),
    ("bob@example.com", "201", "2024-12-01", "1", "12.50"),
    ("bob@example.com", "201", "2024-12-01", "1", "12.50"),
    ("cat@example.com", "301", "2024-12-02", "3", "4.00"),
    ("cat@example.com", "302", "2025-01-05", "1", "8.00"),
    ("dan@example.com", "401", "2024-10-01", "1", "30.00"),
    ("dan@example.com", "401", "2024-11-15", "1", "10.00"),
    ("dan@example.com", "402", "2024-11-15", "-1", "10.00"),
    ("Ann@example.com", "501", "2024-12-30", "1", "9.00"),
    ("", "701", "2024-06-01", "1", "99.00"),
]

H = (30, 60, 90, 120, 150, 180, 365)
N = None
EXPECTED = {
    "Ann@example.com": ("2024-12-30", "2024-12-30", (9, 1, 9), [N] * 7),
    "ann@example.com": ("2024-01-01", "2024-12-31", (280, 8, 35),
                        [(40, 2, 20), (60, 3, 20), (80, 4, 20), (125, 5, 25), (150, 6, 25),
                         (210, 7, 30), (280, 8, 35)]),
    "bob@example.com": ("2024-12-01", "2024-12-01", (25, 1, 25), [(25, 1, 25)] + [N] * 6),
    "cat@example.com": ("2024-12-02", "2025-01-05", (20, 2, 10), [N] * 7),
    "dan@example.com": ("2024-10-01", "2024-11-15", (30, 2, 15),
                        [(30, 1, 30), (30, 2, 15), (30, 2, 15)] + [N] * 4),
}


def raw_rows(spark, rows):
    full = [(i, oid, email, day, "SKU-1", "Item", q, p, dt.datetime(2025, 1, 1), "2025-01-01")
            for i, (email, oid, day, q, p) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_LINE_ITEM_SCHEMA)


def _as_tuple(row, n):
    s, f, a = row[f"spend_{n}_days"], row[f"freq_{n}_days"], row[f"aov_{n}_days"]
    if s is None:
        assert f is None and a is None
        return None
    return (s, f, a)


@pytest.fixture(scope="module")
def golden(spark):
    return raw_rows(spark, GOLDEN)


def test_golden_log(golden):
    rows = {r.email: r for r in metrics.customer_log(golden, AS_OF).collect()}
    assert set(rows) == set(EXPECTED)
    for email, (first, latest, life, horizons) in EXPECTED.items():
        r = rows[email]
        assert str(r.first_order_date) == first and str(r.latest_order_date) == latest
        assert (r.lifetime_spend, r.lifetime_order_cnt, r.lifetime_aov) == life
        assert [_as_tuple(r, n) for n in H] == horizons, email


def test_golden_legacy_layout(golden):
    rows = {r.email: r for r in metrics.customer_log_legacy_layout(golden, AS_OF).collect()}
    for n in (120, 150, 180, 365):
        assert rows["ann@example.com"][f"freq_{n}_days"] == 3
        assert rows["dan@example.com"][f"freq_{n}_days"] == 2
        assert rows["dan@example.com"][f"spend_{n}_days"] is None
        for other in ("bob@example.com", "cat@example.com", "Ann@example.com"):
            assert rows[other][f"freq_{n}_days"] is None
    assert rows["ann@example.com"].freq_90_days == 4


def test_log_has_no_broken_laws(golden):
    assert quality.customer_log_checks(golden, AS_OF).count() == 0


# Made-up dirty values for the parsing rules.
DAYS = [("2024-03-05 23:30:00", dt.date(2024, 3, 5)),
        ("2024-03-05T23:30:00-05:00", dt.date(2024, 3, 5)),
        ("2024-03-05 23:30:00.000 UTC", dt.date(2024, 3, 5)),
        (" 2024-03-05 ", dt.date(2024, 3, 5)),
        ("", None), (None, None), ("2024-02-30", None), ("03/05/2024", None),
        ("20240305", None), ("2024-02-29", dt.date(2024, 2, 29)), ("2024-3-05 ", None),
        ("2024-03-5 ", None), ("2024-03-05T23:30", dt.date(2024, 3, 5)), ("2024-03-05 25:00:00", None),
        ("2024-03-05Z", None), ("2024/03/05", None)]

NUMBERS = [(" 2 ", 2.0), ("1e2", 100.0), ("2.0", 2.0), ("-1", -1.0), ("", None), ("1.2.3", None),
           ("1e", None), ("1d", None), ("0x1p3", None), (".5", 0.5), ("-", None),
           ("$5", None), ("NaN", None), (None, None), ("Infinity", None), ("12.7400", 12.74)]


def test_order_day_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in DAYS], "t string")
    got = [r.d for r in df.select(parse_order_day("t").alias("d")).collect()]
    assert got == [d for _, d in DAYS]


def test_number_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r.v for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [v for _, v in NUMBERS]


def test_dirty_rows_in_the_log(spark):
    rows = [(" ", "1", "2024-01-01", "1", "5"),           # a single space is a customer
            (None, "2", "2024-01-01", "1", "5"),          # NULL email dropped
            ("eve@example.com", None, "2024-01-01", "1", "5"),   # spend, no order
            ("eve@example.com", "1", "2024-01-02", "", "5"),      # NULL amount skipped
            ("eve@example.com", "01", "2024-01-02", "1", "1"),    # '1' and '01' differ
            ("eve@example.com", "9", "", "1", "100")]             # undated: lifetime only
    log = {r.email: r for r in metrics.customer_log(raw_rows(spark, rows), AS_OF).collect()}
    assert set(log) == {" ", "eve@example.com"}
    eve = log["eve@example.com"]
    assert eve.lifetime_spend == 106.0 and eve.lifetime_order_cnt == 3
    assert eve.first_order_date == dt.date(2024, 1, 1)
    assert eve.spend_30_days == 6.0 and eve.freq_30_days == 2


def test_strict_validation_fails_and_quarantines(spark, tmp_path):
    rows = [("a@example.com", "1", "2024-02-30", "1", "5"),
            ("a@example.com", "2", "2024-01-01", "two", "5"),
            ("a@example.com", "3", "2024-01-01", "1", "$5"),
            ("a@example.com", "4", "2024-01-01", "1", "5")]
    raw = raw_rows(spark, rows)
    with pytest.raises(prepare.RejectedLineItems):
        prepare.validate_line_items(raw, str(tmp_path / "q1"), strict=True)
    kept = prepare.validate_line_items(raw, str(tmp_path / "q2"), strict=False)
    assert sorted((r.problem, r.raw_value) for r in kept.collect()) == [
        ("bad_order_date", "2024-02-30"), ("bad_price", "$5"), ("bad_quantity", "two")]


@pytest.mark.parametrize("day,label", [("2023-01-01", "2023-00"), ("2024-12-30", "2024-53"),
                                       ("2025-01-01", "2025-00"), ("2025-01-06", "2025-01"),
                                       ("2024-01-01", "2024-01")])
def test_week_labels(spark, day, label):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(order_week("d").alias("w")).first().w == label
    assert dt.date.fromisoformat(day).strftime("%Y-%W") == label


def test_huge_amounts_count_and_leave_other_customers_alone(spark):
    # made-up mistakes in an export: far more than any shop sells
    huge = [("eve@example.com", "901", "2024-01-01", "1", "1e20"),
            ("eve@example.com", "901", "2024-01-01", "1", "-2.5"),
            ("fay@example.com", "902", "2024-01-01", "1e15", "1e15"),
            ("gil@example.com", "903", "2024-01-01", "1", "1e400")]
    plain = {r.email: r for r in metrics.customer_log(raw_rows(spark, GOLDEN), AS_OF).collect()}
    raw = raw_rows(spark, GOLDEN + huge)
    log = {r.email: r for r in metrics.customer_log(raw, AS_OF).collect()}
    spend = {e: (log.pop(e).lifetime_spend, ) for e in
             ("eve@example.com", "fay@example.com", "gil@example.com")}
    assert spend == {"eve@example.com": (1e20,), "fay@example.com": (1e30,),
                     "gil@example.com": (float("inf"),)}
    assert log == plain
    weeks = {r.week: r.revenue for r in analytics.weekly_revenue(raw).collect()}
    assert weeks["2024-01"] == float("inf") and weeks["2024-48"] == 25
    orders = {r.order_id: r.revenue for r in cohorts.order_totals(raw).collect()}
    assert orders["902"] == 1e30 and orders["108"] == 70
