"""Product offers: what they may hold, companions, and how past offers turned out."""

import datetime as dt

import pytest

from horizonlog.operators import recommend
from horizonlog.operators.recommend import product_recommendations, recommendation_hits
from horizonlog.schema import RAW_LINE_ITEM_SCHEMA
from horizonlog.sources.tables import read_line_items


def _bought(spark, rows):
    """Made-up lines of (email, product, days before 2024-07-01)."""
    out = []
    for i, (email, sku, ago) in enumerate(rows):
        day = dt.date(2024, 7, 1) - dt.timedelta(days=ago)
        out.append((i, str(i), email, str(day), sku, None, "1", "1",
                    dt.datetime.combine(day, dt.time(1)), str(day)))
    return spark.createDataFrame(out, RAW_LINE_ITEM_SCHEMA)


def _offers(lines):
    found = {}
    for r in sorted(product_recommendations(lines, "2024-07-01").collect(),
                    key=lambda r: (r["email"], r["rank"])):
        found.setdefault(r["email"], []).append(r["sku"])
        assert len(found[r["email"]]) == r["rank"]
    return found


def test_offers_are_the_most_bought_products_a_customer_lacks(spark):
    rows = [(f"c{i}", sku, 10) for sku, n in zip("abcdefg", (9, 8, 7, 6, 5, 4, 3)) for i in range(n)]
    rows += [("late", "a", 300), ("late", "old", 121), ("", "guest", 120), (None, "guest", 1),
             ("c0", "", 3), ("c0", None, 3), ("future", "b", 0), ("a", "a", 5), ("a", "a", 5)]
    got = _offers(_bought(spark, rows))
    assert got["c8"] == ["b", "c", "d", "e", "f"]
    assert got["late"] == ["b", "c", "d", "e", "f"]
    assert got["c4"] == ["f", "g", "guest"]
    assert got["c0"] == ["guest"]
    assert set(got) == {*(f"c{i}" for i in range(9)), "late", "a"}


def test_owners_are_offered_the_companion_first(spark):
    rows = [(f"t{i}", "tent", 200) for i in range(200)]
    rows += [(f"t{i}", "pegs", 150 if i else 9) for i in range(180)]
    rows += [(f"o{i}", "abcdefgh"[i % 8], 20) for i in range(2000)]
    got = _offers(_bought(spark, rows))
    assert all(got[f"t{i}"][0] == "pegs" for i in range(180, 200))
    assert got["o0"] == ["b", "c", "d", "e", "f"]
    assert "pegs" not in got["t5"]


def test_no_sales_give_no_offers(spark):
    assert _offers(_bought(spark, [])) == {}
    assert _offers(_bought(spark, [("a", "x", 300)])) == {}


@pytest.mark.parametrize("as_of", ["2023-07-01", "2024-09-15"])
def test_past_offers_are_bought_as_often_as_what_sold_most(spark, sf001, as_of):
    result = recommendation_hits(read_line_items(spark, sf001), as_of).first()
    assert result.customers >= 100
    assert result.offered_share >= 0.95 * result.most_sold_share > 0


def test_both_kinds_of_offers_share_the_customers_product_sets(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(recommend, "materialize",
                        lambda df, purpose: stored.append(purpose) or df)
    recommendation_hits(_bought(spark, [("a@x.test", "A", 3), ("a@x.test", "B", -3)]), "2024-07-01")
    assert stored.count("product-sets") == stored.count("customer-products") == 1
