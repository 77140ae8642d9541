"""Returns matched to purchases, against going through the lines one by one."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from horizonlog.operators import returns
from horizonlog.operators.prepare import customer_lines, latest_versions
from horizonlog.operators.returns import returns_matched_to_purchases
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA
from horizonlog.sources.tables import read_line_items


def _lines(spark, rows):
    """Made-up lines of (id, email, day of January 2024, quantity, price)."""
    arrived = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(i, str(i), email, f"2024-01-{day:02d}", "mug", "Mug", quantity, price, arrived,
          "2024-02-01") for i, email, day, quantity, price in rows], RAW_LINE_ITEM_SCHEMA)


def _one_by_one(raw):
    groups = defaultdict(list)
    for r in customer_lines(latest_versions(raw)).collect():
        if None not in (r.order_day, r.sku, r.quantity_value) and r.quantity_value:
            groups[r.email, r.sku].append(r)
    found = []
    for (email, sku), lines in groups.items():
        stock = []
        for r in sorted(lines, key=lambda r: (r.order_day, r.quantity_value < 0, r.line_item_id)):
            if r.quantity_value > 0:
                stock.append([r.line_item_id, r.quantity_value, r.unit_price])
                continue
            wanted = -r.quantity_value
            while wanted and stock:
                units = min(wanted, stock[0][1])
                refund = None if stock[0][2] is None else units * stock[0][2]
                found.append((r.line_item_id, stock[0][0], email, sku, units, refund))
                wanted -= units
                stock[0][1] -= units
                if not stock[0][1]:
                    stock.pop(0)
            if wanted:
                found.append((r.line_item_id, None, email, sku, wanted, None))
    return found


def _assert_same(raw):
    def in_order(rows):
        return sorted(map(tuple, rows), key=lambda r: (r[0], r[1] is None, r[1] or 0))

    got, expected = in_order(returns_matched_to_purchases(raw).collect()), in_order(_one_by_one(raw))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4:] for r in got] == [tuple(x if x is None else pytest.approx(x) for x in r[4:])
                                    for r in expected]
    return got


def test_oldest_units_go_first_and_missed_units_stay_unmatched(spark):
    got = _assert_same(_lines(spark, [
        (1, "ann", 1, "2", "5"), (2, "ann", 1, "-1", "5"), (3, "ann", 2, "3", None),
        (4, "ann", 3, "-3", "9"), (5, "ann", 4, "-2", "9"), (6, "ann", 5, "4", "7"),
        (7, "ann", 5, "-1", "7"), (8, "bob", 1, "-1", "5"), (9, "bob", 2, "1", "5"),
        (10, "eve", 1, "0", "5"), (11, "eve", 2, "1e20", "1"), (12, "eve", 3, "-3", "1")]))
    assert got == [(2, 1, "ann", "mug", 1.0, 5.0), (4, 1, "ann", "mug", 1.0, 5.0),
                   (4, 3, "ann", "mug", 2.0, None), (5, 3, "ann", "mug", 1.0, None),
                   (5, None, "ann", "mug", 1.0, None), (7, 6, "ann", "mug", 1.0, 7.0),
                   (8, None, "bob", "mug", 1.0, None), (12, 11, "eve", "mug", 3.0, 3.0)]


def test_many_random_lines(spark):
    draw = random.Random(5)
    _assert_same(_lines(spark, [
        (i, draw.choice("abcdefgh"), draw.randint(1, 9),
         str(draw.choice([1, 2, 3, 5, 0.5, -1, -1, -2, -4, -2.5])), draw.choice(["2", "3.5", None]))
        for i in range(800)]))


def test_whole_tables(spark, odd, sf001):
    _assert_same(read_line_items(spark, odd))
    assert len(_assert_same(read_line_items(spark, sf001))) > 100


def test_no_lines(spark):
    assert returns_matched_to_purchases(_lines(spark, [])).count() == 0


def test_products_never_returned_are_not_numbered(spark, monkeypatch):
    numbered, unit_numbers = [], returns.unit_numbers
    monkeypatch.setattr(returns, "unit_numbers",
                        lambda items: numbered.append(items.count()) or unit_numbers(items))
    found = returns.returns_matched_to_purchases(_lines(spark, [
        (1, "a@x.test", 1, "2", "5"), (2, "a@x.test", 2, "-1", "5"), (3, "b@x.test", 1, "1", "5")]))
    assert [(r.return_line_item_id, r.purchase_line_item_id, r.refund)
            for r in found.collect()] == [(2, 1, 5.0)]
    assert numbered == [2]
