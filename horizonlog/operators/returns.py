"""Match returned units to the purchases they came from.

The units a customer has bought of a product are numbered from 0 in the order of
purchase, so every purchase owns a stretch of numbers. Returns take the lowest
numbers not yet returned, and so own stretches as well. A return and a purchase
belong together where their stretches overlap. Running sums per day come first,
and numbers are compared within one purchase day, so no task needs all lines of a
large customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonlog.operators.prepare import customer_lines, latest_versions
from horizonlog.session import materialize

# Units are counted exactly, to 12 decimals; a line counts for a trillion at most.
UNITS = "decimal(33,12)"
MOST_UNITS = 1e12

PRODUCT = ["email", "sku"]
BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _total(c: Column) -> Column:
    """A sum's units; 0 where nothing was added up."""
    return F.coalesce(c, F.lit(0)).cast(UNITS)


def unit_numbers(items: DataFrame) -> DataFrame:
    """Current lines with the stretch ``first`` to ``end`` of unit numbers they own.

    On one day purchases come before returns. A return for which too few units are
    left owns fewer than its ``units``, or none.
    """
    lines = items.withColumns({
        "sold": F.when(F.col("quantity") > 0, F.col("units")),
        "returned": F.when(F.col("quantity") < 0, F.col("units"))})
    # A customer has at most one row per product and day here.
    by_day = Window.partitionBy(*PRODUCT).orderBy("order_day")
    days = (lines.groupBy(*PRODUCT, "order_day")
            .agg(_total(F.sum("sold")).alias("day_sold"),
                 _total(F.sum("returned")).alias("day_returned"))
            .withColumns({"sold_before": _total(F.sum("day_sold").over(by_day.rowsBetween(*BEFORE))),
                          "returned_before": _total(
                              F.sum("day_returned").over(by_day.rowsBetween(*BEFORE)))})
            .withColumn("left", (F.col("sold_before") + F.col("day_sold")
                                 - F.col("returned_before") - F.col("day_returned")).cast(UNITS))
            # below zero once returns have found no units; those stay unmatched for good
            .withColumn("missed", F.least(
                _total(F.min("left").over(by_day.rowsBetween(*BEFORE))), F.lit(0).cast(UNITS))))

    in_day = (Window.partitionBy(*PRODUCT, "order_day")
              .orderBy(F.col("quantity") < 0, "line_item_id").rowsBetween(*SO_FAR))
    placed = (lines.withColumns({"sold_to": _total(F.sum("sold").over(in_day)),
                                 "returned_to": _total(F.sum("returned").over(in_day))})
              .join(days, PRODUCT + ["order_day"]))

    def taken(returned: Column) -> Column:
        """Units taken once that many were returned, found or not."""
        bought = F.col("sold_before") + F.col("day_sold")
        return returned + F.least(F.col("missed"), bought - returned)

    returned = F.col("returned_before") + F.col("returned_to")
    sold = F.col("sold_before") + F.col("sold_to")
    is_return = F.col("quantity") < 0
    return placed.select(
        "line_item_id", *PRODUCT, "order_day", "quantity", "unit_price", "units",
        F.when(is_return, taken(returned - F.col("units"))).otherwise(sold - F.col("units"))
        .cast(UNITS).alias("first"),
        F.when(is_return, taken(returned)).otherwise(sold).cast(UNITS).alias("end"))


def returns_matched_to_purchases(raw: DataFrame) -> DataFrame:
    """One row per return and purchase that it takes units from, oldest purchase first.

    Uses each line item's latest version. ``refund`` is the units at the price they
    were bought for. Units without a purchase are one more row of their return,
    with neither purchase nor refund.
    """
    items = (customer_lines(latest_versions(raw))
             .where("order_day IS NOT NULL AND sku IS NOT NULL AND quantity_value IS NOT NULL")
             .select("line_item_id", *PRODUCT, "order_day", "unit_price",
                     F.col("quantity_value").alias("quantity"),
                     F.least(F.abs("quantity_value"), F.lit(MOST_UNITS)).cast(UNITS).alias("units"))
             .where("units > 0"))
    items = materialize(items, "current-items")
    # most products are never returned, so their purchases match nothing
    returned = items.where("quantity < 0").select(*PRODUCT).distinct()
    lines = materialize(unit_numbers(items.join(returned, PRODUCT, "left_semi")), "unit-numbers")
    purchases, returns = lines.where("quantity > 0"), lines.where("quantity < 0")

    # as many entries as days on which the customer bought the product
    days = (purchases.groupBy(*PRODUCT, "order_day")
            .agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy(*PRODUCT).agg(F.collect_list(F.struct("order_day", "first", "end")).alias("days")))
    parts = (returns.where("end > first").drop("order_day").join(days, PRODUCT)
             .withColumn("day", F.explode(F.filter("days", lambda d: (
                 d["first"] < F.col("end")) & (d["end"] > F.col("first")))))
             .select(*PRODUCT, F.col("day.order_day").alias("order_day"),
                     F.greatest("first", "day.first").alias("at"), F.lit(None).alias("purchase"),
                     F.struct("line_item_id", "end").alias("return")))
    bought = purchases.select(*PRODUCT, "order_day", F.col("first").alias("at"),
                              F.struct("line_item_id", "end", "unit_price").alias("purchase"),
                              F.lit(None).alias("return"))

    # between two neighbouring starts, units have one purchase and at most one return
    by_number = Window.partitionBy(*PRODUCT, "order_day").orderBy("at")
    so_far = by_number.rowsBetween(*SO_FAR)
    matched = (bought.unionByName(parts)
               .select(*PRODUCT, "at", F.lead("at").over(by_number).alias("next"),
                       F.last("purchase", ignorenulls=True).over(so_far).alias("purchase"),
                       F.last("return", ignorenulls=True).over(so_far).alias("return"))
               .withColumn("units", (F.least("next", "purchase.end", "return.end")
                                     - F.col("at")).cast("double"))
               .where(F.col("return").isNotNull() & (F.col("units") > 0))
               .select(F.col("return.line_item_id").alias("return_line_item_id"),
                       F.col("purchase.line_item_id").alias("purchase_line_item_id"), *PRODUCT,
                       "units", (F.col("units") * F.col("purchase.unit_price")).alias("refund")))

    found = F.col("end") - F.col("first")
    unmatched = F.when(F.abs("quantity") <= MOST_UNITS, (F.col("units") - found).cast("double")) \
        .otherwise(F.abs("quantity") - found.cast("double"))
    return matched.unionByName(
        returns.select(F.col("line_item_id").alias("return_line_item_id"),
                       F.lit(None).cast("bigint").alias("purchase_line_item_id"), *PRODUCT,
                       unmatched.alias("units"), F.lit(None).cast("double").alias("refund"))
        .where("units > 0"))
