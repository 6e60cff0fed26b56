"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pos import pos_sales_lines

#: Products of one ticket that are paired in one group of rows.
BLOCK = 64


def pairs_within(items: DataFrame, basket: str, item: str, block: int = BLOCK) -> DataFrame:
    """``(basket, item_a, item_b)`` with ``item_a < item_b`` for all pairs of distinct rows
    of ``items(basket, item)``.

    The items of a large basket are dealt into blocks, and each pair of blocks is joined on
    its own, so no basket is paired in a single task.
    """
    blocks = items.groupBy(basket).agg(F.ceil(F.count("*") / block).alias("_blocks"))
    dealt = items.join(blocks, basket).withColumn("_own", F.pmod(F.xxhash64(item), "_blocks"))
    dealt = dealt.select(basket, item, "_own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other"))
    dealt = dealt.select(basket, item, "_own", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
    other = dealt.select(basket, F.col(item).alias("item_b"), F.col("_own").alias("_b"), "_low", "_high")
    return (dealt.withColumnRenamed(item, "item_a").join(other, [basket, "_low", "_high"])
            .where((F.col("item_a") < F.col("item_b")) & ((F.col("_low") == F.col("_high")) | (F.col("_own") != F.col("_b"))))
            .select(basket, "item_a", "item_b"))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that an invoiced ticket of a market holds together, with how
    often that happens and how much more often than by chance."""
    held = (pos_sales_lines(spark, root).where("state = 'invoiced' and product_id is not null and qty > 0 and market is not null")
            .select("market", "order_id", "product_id").distinct())
    tickets = held.select("market", "order_id").distinct().groupBy("market").agg(F.count("*").alias("n"))
    single = held.groupBy("market", "product_id").agg(F.count("*").alias("tickets"))
    basket = held.select(F.struct("market", "order_id").alias("basket"), "product_id")
    pairs = (pairs_within(basket, "basket", "product_id")
             .groupBy(F.col("basket.market").alias("market"), F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"))
             .agg(F.count("*").alias("tickets_both")))
    for side in "ab":
        pairs = pairs.join(single.select("market", F.col("product_id").alias(f"product_{side}"), F.col("tickets").alias(f"tickets_{side}")),
                           ["market", f"product_{side}"])
    both, a, b = (F.col(f"tickets_{x}").cast("double") for x in ("both", "a", "b"))
    return pairs.join(tickets, "market").select(
        "market", "product_a", "product_b", "tickets_both", "tickets_a", "tickets_b", (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"), (both * F.col("n") / (a * b)).alias("lift"))
