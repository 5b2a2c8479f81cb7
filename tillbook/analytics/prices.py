"""Price comparisons across stores and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import DAYS_PER_WEEK, trunc_to_week
from tillbook.functions.money import ratio
from tillbook.operators.relational import count_rows
from tillbook.operators.scans import aggregate_weekly_sales


def find_price_deviations(
    item_prices: DataFrame, max_percent: int = 10, min_stores: int = 3
) -> DataFrame:
    """Find stores whose weekly median item price differs from the median across stores by more than `max_percent`."""
    group_cols = ["item", "week_start", "idmeasure"]
    positive_prices = item_prices.filter(F.col("unitamount") > 0).withColumns(
        {"week_start": trunc_to_week("closed"), "store_price": F.col("unitamount")}
    )
    store_window = Window.partitionBy(*group_cols, "localid")
    chain_window = Window.partitionBy(*group_cols)
    store_price = F.col("store_price")
    chain_price = F.col("chain_price")
    median_rank = F.ceil(F.sum("frequency").over(store_window) / 2)
    running_count = F.sum("frequency").over(store_window.orderBy(store_price))
    is_median_store = F.row_number().over(chain_window.orderBy(store_price)) == F.ceil(
        F.col("store_count") / 2
    )
    deviations = (
        count_rows(
            positive_prices, [*group_cols, "localid", "store_price"], "frequency"
        )
        .repartition(*group_cols)
        .withColumn(
            "is_median",
            (running_count >= median_rank)
            & (running_count - F.col("frequency") < median_rank),
        )
        .filter("is_median")
        .withColumn("store_count", F.count("*").over(chain_window))
        .withColumn("middle_price", F.when(is_median_store, store_price))
        .withColumn("chain_price", F.max("middle_price").over(chain_window))
        .filter(F.col("store_count") >= min_stores)
        .filter(F.abs(store_price - chain_price) * 100 > chain_price * max_percent)
        .withColumn("price_ratio", ratio(store_price, chain_price))
    )
    return deviations.select(
        "week_start",
        "item",
        "idmeasure",
        "localid",
        "store_price",
        "chain_price",
        "store_count",
        "price_ratio",
    )


def price_index(sold_scans: DataFrame) -> DataFrame:
    """Compute each store's weekly chained Laspeyres index (base 100), weighted by the previous week's quantities."""
    weekly_window = Window.partitionBy("item", "localid").orderBy("week_start")
    sold_last_week = F.lag("week_start").over(weekly_window) == F.date_sub(
        "week_start", DAYS_PER_WEEK
    )
    cost_at_current_price = ratio("value", "quantity") * F.lag("quantity").over(
        weekly_window
    )
    return (
        aggregate_weekly_sales(sold_scans, per=["localid"])
        .withColumn("cost_now", F.when(sold_last_week, cost_at_current_price))
        .withColumn(
            "cost_then", F.when(sold_last_week, F.lag("value").over(weekly_window))
        )
        .groupBy("localid", "week_start")
        .agg(
            F.count("cost_then").alias("matched_items"),
            F.coalesce(ratio(F.sum("cost_now"), F.sum("cost_then")), F.lit(1.0)).alias(
                "link"
            ),
        )
        .withColumn(
            "price_index",
            F.product("link").over(Window.partitionBy("localid").orderBy("week_start"))
            * 100,
        )
    )
