"""Products that customers don't have yet and are likely to buy next.

Most purchases follow what sells: a product's chance is the share of customers who
bought it lately. Some products go together, though. If far more owners of a product
also have a second one than other customers do, the second is a companion of the
first, and its chance for the owners left is the share of owners that have both.

Customers with equal sets of products get equal offers, so offers are made once per
set. A set is no larger than the catalogue, however many lines a customer has.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.functions.calendar import date_lit, to_date_value
from horizonlog.operators.metrics import known_lines
from horizonlog.operators.prepare import drop_blank_customers, with_typed_columns
from horizonlog.session import materialize

OFFERS = 5
# Only products sold in this many days before the run date are offered.
RECENT_DAYS = 120
# Days in which offers for a past run date are looked for among purchases.
OUTCOME_DAYS = 90
# Owners of a product have its companion this many times as often as other customers,
# even if chance has added this many standard deviations to their number.
COMPANION_LIFT, DEVIATIONS = 5.0, 3.0


def owned_products(raw: DataFrame, as_of) -> DataFrame:
    """One row per email and product of a line known by ``as_of``; ``recent`` if sold lately.

    Lines without a customer are kept under their email, NULL or ''.
    """
    lines = with_typed_columns(known_lines(raw, as_of)).where(F.col("sku") != "")
    recent = F.col("order_day") >= F.date_sub(date_lit(as_of), RECENT_DAYS)
    return lines.groupBy("email", "sku").agg(F.max(recent).alias("recent"))


def ranked_candidates(owned: DataFrame) -> DataFrame:
    """Products sold lately, ranked by their recent ``buyers``; ties go by product code."""
    # one row per product, so the ranking is small
    return (owned.where("recent").groupBy("sku").agg(F.count_if(F.col("email") != "").alias("buyers"))
            .withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "sku"))))


def companions(sets: DataFrame, n_customers: int) -> DataFrame:
    """Pairs of a product and its companion, with the share of owners that have both.

    ``sets`` has ``skus``, each once, and the number ``n`` of customers that own just those.
    """
    owners = sets.select(F.explode("skus").alias("sku"), "n").groupBy("sku") \
        .agg(F.sum("n").alias("owners"))
    both = (sets.where(F.size("skus") > 1).select(F.explode("skus").alias("owned"), "skus", "n")
            .select("owned", F.explode("skus").alias("sku"), "n").where("owned <> sku")
            .groupBy("owned", "sku").agg(F.sum("n").alias("both")))
    sure = F.col("both") - DEVIATIONS * F.sqrt("both")
    others = F.greatest(n_customers - F.col("owned_by"), F.lit(1))
    return (both.join(owners, "sku")
            .join(owners.select(F.col("sku").alias("owned"), F.col("owners").alias("owned_by")),
                  "owned")
            .where((sure > 0) & (sure / F.col("owned_by")
                                 >= COMPANION_LIFT * (F.col("owners") - F.col("both")) / others))
            .select("owned", "sku", (F.col("both") / F.col("owned_by")).alias("chance")))


class ProductSets(NamedTuple):
    """What offers are made from: see ``product_sets``."""

    candidates: DataFrame
    customers: DataFrame
    sets: DataFrame
    n_customers: int


def product_sets(owned: DataFrame) -> ProductSets:
    """Ranked products, each customer's ``set_id``, and every different set of products.

    ``owned`` comes from ``owned_products``.
    """
    candidates = materialize(ranked_candidates(owned), "candidates")
    customers = materialize(
        drop_blank_customers(owned).join(candidates, "sku", "left").groupBy("email")
        .agg(F.array_sort(F.collect_list("sku")).alias("skus"),
             F.collect_list("place").alias("places"))
        .withColumn("set_id", F.sha2(F.to_json("skus"), 256)), "customer-products")
    sets = materialize(customers.groupBy("set_id").agg(
        F.any_value("skus").alias("skus"), F.any_value("places").alias("places"),
        F.count("*").alias("n")), "product-sets")
    return ProductSets(candidates, customers.select("email", "set_id"), sets, customers.count())


def recommend(products: ProductSets, personal: bool = True) -> DataFrame:
    """``rank`` 1 to 5 of each customer's likeliest products; fewer if none are left.

    Without ``personal``, everyone is offered what most customers bought lately, apart
    from what they own.
    """
    candidates, customers, sets, n_customers = products
    # among the first places there are always enough that a set doesn't hold
    free = F.array_except(F.sequence(F.lit(1), F.size("places") + OFFERS), "places")
    offers = (sets.select("set_id", F.explode(F.slice(free, 1, OFFERS)).alias("place"))
              .join(candidates, "place")
              .select("set_id", "sku", "place",
                      (F.col("buyers") / F.lit(max(n_customers, 1))).alias("chance")))
    if personal:
        matching = companions(sets, n_customers).join(candidates.select("sku", "place"), "sku")
        offers = offers.unionByName(
            sets.select("set_id", "skus", F.explode("skus").alias("owned")).join(matching, "owned")
            .where(~F.array_contains("skus", F.col("sku")))
            .select("set_id", "sku", "place", "chance"))
    likeliest = Window.partitionBy("set_id").orderBy(F.desc("chance"), "place")
    chosen = (offers.groupBy("set_id", "sku", "place").agg(F.max("chance").alias("chance"))
              .withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= OFFERS))
    return customers.join(chosen, "set_id").select("email", "rank", "sku")


def product_recommendations(raw: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Five products for each customer, likeliest next purchase first.

    Only lines known by ``as_of`` count. Products that the customer has, or that nobody
    bought in the 120 days before, aren't offered.
    """
    return recommend(product_sets(materialize(owned_products(raw, as_of), "owned-products")))


def recommendation_hits(raw: DataFrame, as_of) -> DataFrame:
    """How often offers of a past run date were bought, beside offers of what sold most.

    One row: customers who bought a product new to them in the 90 days from ``as_of`` on,
    and the shares of them who found such a product among either five offers.
    """
    first = to_date_value(as_of)
    last = first + dt.timedelta(days=OUTCOME_DAYS - 1)
    owned = materialize(owned_products(raw, as_of), "owned-products")
    bought = (with_typed_columns(drop_blank_customers(raw))
              .where((F.col("sku") != "") & F.col("order_day").between(F.lit(first), F.lit(last)))
              .select("email", "sku").distinct())
    new = materialize(bought.join(owned.select("email").distinct(), "email", "left_semi")
                      .join(owned, ["email", "sku"], "left_anti"), "new-purchases")
    products = product_sets(owned)
    # only who bought something new can have found it among the offers
    products = products._replace(customers=materialize(products.customers.join(
        new.select("email").distinct(), "email", "left_semi"), "new-buyers"))
    rows = new.select("email").distinct()
    for name, personal in (("offered", True), ("most_sold", False)):
        hits = recommend(products, personal).join(new, ["email", "sku"], "left_semi") \
            .select("email", F.lit(1).alias(name)).distinct()
        rows = rows.join(hits, "email", "left")
    return rows.agg(F.lit(first).alias("as_of"), F.count("*").alias("customers"),
                    *((F.count(name) / F.count("*")).alias(f"{name}_share")
                      for name in ("offered", "most_sold")))
