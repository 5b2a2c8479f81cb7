"""Market basket analysis: item pairs and frequent itemsets."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.money import ratio
from tillbook.keys import TICKET
from tillbook.operators.relational import count_rows, union_all
from tillbook.operators.scans import sold_scans
from tillbook.operators.tickets import has_key
from tillbook.sources.scratch import materialize, materialize_with_count

# Maximum number of items per chunk when generating pairs.
CHUNK_SIZE = 256


def build_basket_items(scans: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per sale and item with a positive net quantity, materialized for reuse in later passes."""
    purchased_items = (
        scans.filter(has_key([*TICKET, "item"]))
        .groupBy(*TICKET, "item")
        .agg(F.sum("umsignedquantity").alias("quantity"))
        .filter(F.col("quantity") > 0)
    )
    return materialize(
        sold_scans(purchased_items, tickets).select(*TICKET, "item"), "baskets"
    )


def find_item_pairs(
    basket_items: DataFrame, min_baskets: int = 5, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    Expects the output of `build_basket_items`. Counts are exact without generating pairs for oversized baskets.
    Infrequent items are pruned first. A frequent pair must also occur outside the `min_baskets - 1` largest
    baskets, so those only add to the counts of pairs found elsewhere. Other large baskets are split into chunks
    and distributed across the cluster.
    """
    basket_count, flagged_items = _flag_oversized_baskets(
        basket_items, min_baskets - 1, chunk_size
    )
    pairs, _ = _find_frequent_pairs(flagged_items, [], min_baskets, chunk_size)
    return (
        pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
        .withColumns(
            {
                "confidence_a": ratio("baskets", "baskets_a"),
                "confidence_b": ratio("baskets", "baskets_b"),
            }
        )
        .withColumn("lift", F.col("confidence_a") * basket_count / F.col("baskets_b"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 1000),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return itemsets of two or more items that meet both support thresholds, `min_baskets` and `min_share`.

    Runs an Apriori-style search over the output of `build_basket_items`, adding one item per pass: two frequent
    itemsets in a basket that differ only in their last item form a candidate. Each pass therefore counts pairs
    with a common `prefix` and handles oversized baskets as `find_item_pairs` does. Only occurrences of frequent
    itemsets are materialized for the next pass.
    """
    basket_count, flagged_items = _flag_oversized_baskets(
        basket_items, min_baskets - 1, chunk_size
    )
    min_count = max(min_baskets, math.ceil(basket_count * min_share))
    occurrences = flagged_items.withColumn("prefix", F.array().cast("array<string>"))
    levels = []
    next_level_cols = [
        F.array_append("prefix", F.col("item_a")).alias("prefix"),
        F.col("item_b").alias("item"),
    ]
    while True:
        pairs, candidates = _find_frequent_pairs(
            occurrences, ["prefix"], min_count, chunk_size
        )
        level, itemset_count = materialize_with_count(
            pairs.select(*next_level_cols, "baskets", "giants"), "itemsets"
        )
        levels.append(level)
        # A frequent itemset of size k requires k frequent subsets of size k - 1.
        if itemset_count < len(levels) + 2:
            break
        regular_occurrences = candidates.select(*TICKET, *next_level_cols).join(
            level, ["item", "prefix"], "left_semi"
        )
        oversized_occurrences = level.select(
            "prefix", "item", F.explode("giants").alias("giant")
        )
        occurrences = materialize(
            union_all([regular_occurrences, oversized_occurrences]), "occurrences"
        )
    itemset = F.array_append("prefix", F.col("item"))
    support = ratio("baskets", F.lit(basket_count)).alias("support")
    return union_all(levels).select(
        itemset.alias("itemset"),
        F.size(itemset).alias("item_count"),
        "baskets",
        support,
    )


def _flag_oversized_baskets(
    basket_items: DataFrame, max_flagged: int, chunk_size: int
) -> tuple[int, DataFrame]:
    """Return the basket count and `basket_items` with a `giant` column that flags oversized baskets.

    `giant` holds the ticket key for the `max_flagged` largest baskets exceeding `chunk_size`, and is otherwise null.
    """
    sizes = count_rows(basket_items, TICKET, "size")
    largest = (
        sizes.filter(F.col("size") > chunk_size)
        .orderBy(F.desc("size"), *TICKET)
        .limit(max_flagged)
    )
    basket_count, largest = run_concurrently(
        basket_items.sparkSession, sizes.count, lambda: materialize(largest, "largest")
    )
    return basket_count, basket_items.join(
        largest.select(*TICKET, F.struct(*TICKET).alias("giant")), TICKET, "left"
    )


def _find_frequent_pairs(
    flagged_items: DataFrame, group_cols: Sequence[str], min_count: int, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs per `group_cols` group and the candidate pairs from each unflagged basket."""
    frequent_items = materialize(
        flagged_items.groupBy("item", *group_cols)
        .agg(F.count("*").alias("baskets"), F.collect_list("giant").alias("giants"))
        .filter(F.col("baskets") >= min_count),
        "items",
    )
    unflagged_items = flagged_items.filter(F.col("giant").isNull()).join(
        frequent_items, ["item", *group_cols], "left_semi"
    )
    candidates = _pair_up(unflagged_items, [*TICKET, *group_cols], chunk_size)
    pairs = (
        count_rows(candidates, ["item_a", "item_b", *group_cols], "baskets")
        .join(
            frequent_items.toDF("item_a", *group_cols, "baskets_a", "giants_a"),
            ["item_a", *group_cols],
        )
        .join(
            frequent_items.toDF("item_b", *group_cols, "baskets_b", "giants_b"),
            ["item_b", *group_cols],
        )
        .withColumn("giants", F.array_intersect("giants_a", "giants_b"))
        .withColumn("baskets", F.col("baskets") + F.size("giants"))
    )
    return pairs.filter(F.col("baskets") >= min_count), candidates


def _pair_up(
    basket_items: DataFrame, basket_keys: Sequence[str], chunk_size: int
) -> DataFrame:
    """Generate each basket's pairs with `item_a` < `item_b`, limiting fan-out to `chunk_size` squared per row."""
    item_index = (
        F.row_number().over(Window.partitionBy(*basket_keys).orderBy("item")) - 1
    )
    chunks = materialize(
        basket_items.withColumn("chunk", F.floor(item_index / chunk_size))
        .groupBy(*basket_keys, "chunk")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter((F.size("items") > 1) | (F.col("chunk") > 0)),
        "chunks",
    )
    same_chunk_pairs = chunks.select(
        *basket_keys, "items", F.posexplode("items").alias("index", "item_a")
    ).select(
        *basket_keys,
        "item_a",
        F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias("item_b")
    )
    later_chunks = chunks.filter(F.col("chunk") > 0).toDF(
        *basket_keys, "later_chunk", "later_items"
    )
    cross_chunk_pairs = (
        chunks.filter(F.size("items") == chunk_size)
        .join(later_chunks, list(basket_keys))
        .filter(F.col("chunk") < F.col("later_chunk"))
        .repartition(
            basket_items.sparkSession.sparkContext.defaultParallelism,
            *basket_keys,
            "chunk",
            "later_chunk"
        )
        .select(*basket_keys, "later_items", F.explode("items").alias("item_a"))
        .select(*basket_keys, "item_a", F.explode("later_items").alias("item_b"))
    )
    return same_chunk_pairs.unionByName(cross_chunk_pairs)
