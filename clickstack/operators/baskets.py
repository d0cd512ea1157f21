"""What buyers of the same items have in common: recommendations and rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window, functions as F

BUY_PREFIX = "buy_"
# Items of one user that meet in one join group, at most (on average).
BLOCK_ITEMS = 200
# Pairs of an owned item and another one that a task adds up, on average.
TASK_PAIRS = 1_000_000


def bought_items(long: DataFrame) -> DataFrame:
    """``uid, item``: what each user has bought, once each, from matrix cells ``uid, key, n``."""
    bought = long.where(F.col("uid").isNotNull() & F.col("key").startswith(BUY_PREFIX) & (F.col("n") > 0))
    return bought.select("uid", F.substring("key", len(BUY_PREFIX) + 1, 1 << 30).alias("item")).distinct()


def owned_together(owned: DataFrame) -> DataFrame:
    """``item, other, users``: how many users own both, for every pair that somebody owns.

    The items of a user who owns very many are dealt into blocks, and each two
    blocks meet in a group of their own, so no task gets such a user's square.
    An item also pairs with itself.
    """
    sizes = owned.groupBy("uid").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).cast("int").alias("blocks"))
    dealt = owned.join(sizes, "uid").withColumn("own", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("uid", "item", F.col("own").alias("a"), every.alias("b"))
    right = dealt.select("uid", F.col("item").alias("other"), every.alias("a"), F.col("own").alias("b"))
    return left.join(right, ["uid", "a", "b"]).groupBy("item", "other").agg(F.count(F.lit(1)).alias("users"))


def item_recommendations(owned: DataFrame, together: DataFrame, most: int = 10) -> DataFrame:
    """``uid, rank, item, score``: up to ``most`` items that each user doesn't own yet.

    An item's score is the number of users who own it together with an item of
    the user's, added up over the user's items; ties go by item. A pair of an
    item with itself tells which items the user has already. Users are dealt
    out by the number of pairs they will have, as their own items are few beside those.
    """
    pairs = owned.join(together.groupBy("item").agg(F.count(F.lit(1)).alias("others")), "item").agg(F.sum("others")).first()[0] or 0
    met = owned.repartition(pairs // TASK_PAIRS + 1, "uid").join(together, "item")
    scored = met.groupBy("uid", "other").agg(F.sum("users").alias("score"), F.max(F.col("item") == F.col("other")).alias("has"))
    best = Window.partitionBy("uid").orderBy(F.desc("score"), "other")
    ranked = scored.where("NOT has").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("uid", "rank", F.col("other").alias("item"), "score")


def bought_together_rules(owned: DataFrame, least_buyers: int = 3, least_share: float = 0.005) -> DataFrame:
    """``if_items, then_item, buyers, support, confidence, lift`` for every frequent set of items and item in it.

    A set is frequent if at least ``least_buyers`` users and ``least_share`` of
    all have every item in it. All subsets of a frequent set are frequent too,
    so the counts that a rule needs are among the sets found.
    """
    baskets = owned.groupBy("uid").agg(F.collect_set("item").alias("items"))
    everyone = baskets.count()
    least = max(least_buyers, -(-everyone * round(least_share * 1_000_000) // 1_000_000))
    # Half a buyer less, so that rounding the share back to a number gives ``least``.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(everyone, 1))).fit(baskets).freqItemsets
    sets = found.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), F.col("freq").alias("buyers"))
    rules = sets.where(F.size("items") > 1).select("items", "buyers", F.explode("items").alias("then_item"))
    rules = rules.withColumn("if_items", F.array_remove("items", F.col("then_item")))
    rest = sets.select(F.col("items").alias("if_items"), F.col("buyers").alias("with_rest"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("buyers").alias("with_item"))
    confidence = F.col("buyers") / F.col("with_rest")
    return rules.join(rest, "if_items").join(single, "then_item").select(
        "if_items", "then_item", "buyers", (F.col("buyers") / everyone).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("with_item") / everyone)).alias("lift"),
    )
