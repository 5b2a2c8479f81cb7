"""Entry points that run each analytics report on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import codes
from tillbook.analytics import baskets, items, prices, sales, sketches, transfers
from tillbook.operators.scans import sold_scans, compute_sold_ticket_values
from tillbook.plans.settlement import Settlement
from tillbook.sources.tables import SourceTables


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly and overall settled sales by register, store and chain."""
    return sales.roll_up_sales(Settlement.of_folder(spark, source_dir).sales_header())


def store_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily settled sales per store with rolling seven-day, month-to-date and week-over-week metrics."""
    return sales.compute_daily_trend(
        Settlement.of_folder(spark, source_dir).sales_header()
    )


def tender_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each payment mode and card type in each store's monthly payment total."""
    return sales.compute_tender_shares(
        Settlement.of_folder(spark, source_dir).payment_totals()
    )


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ticket counts, sales and active registers by store, weekday and hour, for shift planning."""
    tables = SourceTables.in_folder(spark, source_dir)
    return sales.aggregate_hourly_traffic(
        compute_sold_ticket_values(tables.ticketitems, tables.tickets)
    )


def top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten best-selling items per store and month."""
    return items.rank_best_sellers(
        Settlement.of_folder(spark, source_dir).sales_detail()
    )


def item_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each store's items as A, B or C by cumulative share of its sales."""
    tables = SourceTables.in_folder(spark, source_dir)
    return items.assign_abc_classes(sold_scans(tables.ticketitems, tables.tickets))


def item_sales_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely stock-outs of items that a store sells regularly."""
    tables = SourceTables.in_folder(spark, source_dir)
    return items.find_stock_outs(sold_scans(tables.ticketitems, tables.tickets))


def discount_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's uplift in quantity sold during discounted weeks."""
    tables = SourceTables.in_folder(spark, source_dir)
    return items.compute_promotion_uplift(
        sold_scans(tables.ticketitems, tables.tickets), tables.discounts
    )


def item_code_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group item codes that refer to the same product across code and description changes."""
    return items.group_related_item_codes(
        SourceTables.in_folder(spark, source_dir).ticketitems
    )


def store_price_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stores whose weekly item price differs from the chain median by more than ten percent."""
    return prices.find_price_deviations(
        Settlement.of_folder(spark, source_dir).item_prices()
    )


def weekly_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the chained weekly index of each store's selling prices."""
    tables = SourceTables.in_folder(spark, source_dir)
    return prices.price_index(sold_scans(tables.ticketitems, tables.tickets))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of items bought together, with confidence and lift."""
    tables = SourceTables.in_folder(spark, source_dir)
    return baskets.find_item_pairs(
        baskets.build_basket_items(tables.ticketitems, tables.tickets)
    )


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more items."""
    tables = SourceTables.in_folder(spark, source_dir)
    return baskets.find_frequent_itemsets(
        baskets.build_basket_items(tables.ticketitems, tables.tickets)
    )


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket value, per store and chain-wide."""
    tables = SourceTables.in_folder(spark, source_dir)
    return sketches.estimate_value_quantiles(
        compute_sold_ticket_values(tables.ticketitems, tables.tickets)
    )


def approx_item_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of sales that contain each item, by month and overall."""
    tables = SourceTables.in_folder(spark, source_dir)
    return sketches.estimate_item_reach(sold_scans(tables.ticketitems, tables.tickets))


def approx_frequent_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most scanned items per week across the chain, with approximate counts."""
    return sketches.find_heavy_hitters(
        SourceTables.in_folder(spark, source_dir).ticketitems
    )


def store_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly inventory transfers between each pair of stores."""
    return transfers.aggregate_monthly_transfers(
        Settlement.of_folder(spark, source_dir).guide_lines()
    )


def store_item_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly quantities sold, dispatched and received per store and item."""
    settlement = Settlement.of_folder(spark, source_dir).share("guide_scans")
    return transfers.aggregate_item_movements(
        settlement.sales_detail(), settlement.guide_lines()
    )


def transfer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of stores connected by transfers, directly or through other stores."""
    return transfers.find_connected_stores(
        Settlement.of_folder(spark, source_dir).guide_lines()
    )


def recall_trace(
    spark: SparkSession, source_dir: str, origin: int = codes.SUPPLYING_STORE
) -> DataFrame:
    """Find the stores that each item could have reached from the `origin` store, for product recalls."""
    return transfers.trace_items(
        Settlement.of_folder(spark, source_dir).guide_lines(), origin
    )
