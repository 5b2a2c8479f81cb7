"""Item analytics: rankings, ABC classification, stock-outs, promotion uplift and item code matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import to_day, trunc_to_month, trunc_to_week
from tillbook.functions.money import ratio, total
from tillbook.keys import DISCOUNTED_ITEM
from tillbook.operators.graphs import connected_components
from tillbook.operators.narrowing import repartition_encoded
from tillbook.operators.relational import allowing_skew_split
from tillbook.operators.sales import with_second
from tillbook.operators.scans import is_purchase
from tillbook.sources.scratch import materialize

# An item gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked items.
_ABC_THRESHOLDS = {"A": 80, "B": 95}
_DEFAULT_CLASS = "C"


def rank_best_sellers(sales_detail: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` items by gross sales per store and month, with their rank in the previous month."""
    rank_window = Window.partitionBy("localid", "closing_month").orderBy(
        F.desc("gross"), "item"
    )
    monthly_window = Window.partitionBy("item", "localid").orderBy("closing_month")
    sold_last_month = F.lag("closing_month").over(monthly_window) == F.add_months(
        "closing_month", -1
    )
    is_top_n = F.col("place") <= top_n
    totals = sales_detail.groupBy(
        "localid", trunc_to_month("closed").alias("closing_month"), "item"
    ).agg(total("grossamount").alias("gross"), total("umquantity").alias("quantity"))
    return (
        repartition_encoded(totals, ["localid", "closing_month"])
        .withColumn("place", F.row_number().over(rank_window))
        # Items outside the top N need no metrics; they only supply the next month's `previous_place`.
        .withColumn("figures", F.when(is_top_n, F.struct("gross", "quantity")))
        .withColumn(
            "previous_place",
            F.when(sold_last_month, F.lag("place").over(monthly_window)),
        )
        .filter(is_top_n)
        .select(
            "localid", "closing_month", "place", "item", "figures.*", "previous_place"
        )
    )


def assign_abc_classes(sold_scans: DataFrame) -> DataFrame:
    """Classify each store's items as A, B or C by cumulative share of its sales in `sold_scans`."""
    store_window = Window.partitionBy("localid")
    cumulative_window = store_window.orderBy(F.desc("scanned"), "item").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_sales = F.col("cumulative") - F.col("scanned")
    class_exprs = [
        F.when(preceding_sales * 100 < F.col("overall") * threshold, name)
        for name, threshold in _ABC_THRESHOLDS.items()
    ]
    return (
        sold_scans.filter(F.col("item").isNotNull())
        .groupBy("localid", "item")
        .agg(total("signednationalamount").alias("scanned"))
        .filter(F.col("scanned") > 0)
        .withColumns(
            {
                "cumulative": F.sum("scanned").over(cumulative_window),
                "overall": F.sum("scanned").over(store_window),
            }
        )
        .withColumn("cumulative_share", ratio("cumulative", "overall"))
        .withColumn("abc_class", F.coalesce(*class_exprs, F.lit(_DEFAULT_CLASS)))
        .drop("cumulative", "overall")
    )


def find_stock_outs(sold_scans: DataFrame, min_missed_days: int = 3) -> DataFrame:
    """Find consecutive trading days with no sales of an item that sells on at least half the store's trading days."""
    sale_days = materialize(
        sold_scans.filter(is_purchase())
        .select("item", "localid", to_day("opendate").alias("day"))
        .distinct(),
        "sale-days",
    )
    store_window = Window.partitionBy("localid")
    calendar = (
        sale_days.select("localid", "day")
        .distinct()
        .withColumns(
            {
                "day_number": F.rank().over(store_window.orderBy("day")),
                "trading_days": F.count("*").over(store_window),
            }
        )
    )
    store_item_window = Window.partitionBy("item", "localid")
    daily_window = store_item_window.orderBy("day")
    return (
        sale_days.join(calendar, ["day", "localid"])
        .select(
            "localid",
            "item",
            F.lag("day").over(daily_window).alias("last_sold"),
            F.col("day").alias("next_sold"),
            (F.col("day_number") - F.lag("day_number").over(daily_window) - 1)
            .cast("long")
            .alias("missed_days"),
            (F.count("*").over(store_item_window) * 2 >= F.col("trading_days")).alias(
                "is_regular"
            ),
        )
        .filter(F.col("is_regular") & (F.col("missed_days") >= min_missed_days))
        .drop("is_regular")
    )


def compute_promotion_uplift(sold_scans: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compare each item's mean quantity in promoted weeks (at least half its scans discounted) with other weeks."""
    discount_keys = (
        with_second(discounts.filter(F.col("discountamount") > 0))
        .select(*DISCOUNTED_ITEM)
        .distinct()
    )
    is_promoted = F.col("is_promoted")
    quantity = F.col("quantity")
    return (
        with_second(sold_scans.filter(is_purchase()))
        .join(
            allowing_skew_split(discount_keys).withColumn("is_discounted", F.lit(True)),
            DISCOUNTED_ITEM,
            "left",
        )
        .groupBy("item", trunc_to_week("opendate"))
        .agg(
            (F.count("is_discounted") * 2 >= F.count("*")).alias("is_promoted"),
            F.sum("umsignedquantity").cast("double").alias("quantity"),
        )
        .groupBy("item")
        .agg(
            F.count_if(is_promoted).alias("promoted_weeks"),
            F.count_if(~is_promoted).alias("plain_weeks"),
            F.avg(F.when(is_promoted, quantity)).alias("promoted_quantity"),
            F.avg(F.when(~is_promoted, quantity)).alias("plain_quantity"),
        )
        .filter("promoted_weeks > 0 AND plain_weeks > 0")
        .withColumn("uplift", ratio("promoted_quantity", "plain_quantity"))
    )


def group_related_item_codes(scans: DataFrame) -> DataFrame:
    """Group item codes into product families, linking them transitively by normalized description."""
    descriptions = (
        scans.filter(F.col("item").isNotNull()).select("item", "description").distinct()
    )
    labels = materialize(
        descriptions.select("item", F.trim(F.lower("description")).alias("label")),
        "labels",
    )
    non_empty_labels = labels.filter(F.col("label") != "")
    # Link each code to the minimum code for its label to connect the group without generating all pairs.
    min_codes = non_empty_labels.groupBy("label").agg(F.min("item").alias("b"))
    edges = non_empty_labels.withColumnRenamed("item", "a").join(
        allowing_skew_split(min_codes), "label"
    )
    return (
        labels.select("item")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "item"),
            "item",
            "left",
        )
        .selectExpr(
            "item",
            "coalesce(component, item) AS family",
            "coalesce(component_size, 1) AS family_size",
        )
    )
