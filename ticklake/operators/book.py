"""The order book of each snapshot as one row per side and level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.schema import KEY

# (side, price, quantity, order-count) columns of each side of the book.
SIDES = [
    ("bid", "arrBidPrice", "arrBidOrderQty", "arrBidNumOrders"),
    ("offer", "arrOfferPrice", "arrOfferOrderQty", "arrOfferNumOrders"),
]


def book_levels(records: DataFrame, key: str = KEY) -> DataFrame:
    """key, side, level (from 1), price, qty, orders for each level of each side.

    Levels run over the price array; quantity and order count are taken at the
    same position, null beyond their end.  A null price array gives no rows.
    ``posexplode`` keeps this a narrow, per-row step.
    """
    parts = []
    for side, price, qty, orders in SIDES:
        exploded = records.select(
            key,
            F.col(qty).alias("_qty"),
            F.col(orders).alias("_orders"),
            F.posexplode(price).alias("_pos", "price"),
        )
        parts.append(
            exploded.select(
                key,
                F.lit(side).alias("side"),
                (F.col("_pos") + 1).cast("int").alias("level"),
                "price",
                F.try_element_at("_qty", F.col("_pos") + 1).alias("qty"),
                F.try_element_at("_orders", F.col("_pos") + 1).alias("orders"),
            )
        )
    return parts[0].unionByName(parts[1])
