"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import trunc_to_month, trunc_to_week
from tillbook.keys import TICKET
from tillbook.operators.tickets import has_key

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_value_quantiles(
    sold_tickets: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of ticket value, per store and chain-wide (null `localid`).

    Expects the output of `compute_sold_ticket_values`.
    """
    ticket_value = F.col("scanned").cast("double")
    estimates = F.percentile_approx(
        ticket_value, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        sold_tickets.filter(F.col("scanned").isNotNull())
        .rollup("localid")
        .agg(F.count("*").alias("ticket_count"), estimates.alias("estimates"))
        .select("localid", "ticket_count", *quantile_cols)
    )


def estimate_item_reach(sold_scans: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct ticket count per item in `sold_scans`, by month and overall (null `sale_month`).

    HyperLogLog has a standard error of 1.04 / sqrt(2 ** `precision_bits`), 0.8% by default. The overall
    estimate merges the monthly sketches instead of reading the scans again.
    """
    return (
        sold_scans.filter(F.col("item").isNotNull())
        .select(
            "item",
            trunc_to_month("opendate").alias("sale_month"),
            F.xxhash64(*TICKET).alias("ticket"),
        )
        .groupBy("item", "sale_month")
        .agg(
            F.count("*").alias("scan_count"),
            F.hll_sketch_agg("ticket", precision_bits).alias("sketch"),
        )
        .groupingSets([["item", "sale_month"], ["item"]], "item", "sale_month")
        .agg(
            F.sum("scan_count").alias("scan_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ticket_estimate"),
        )
    )


def find_heavy_hitters(
    scans: DataFrame, min_share: float = 0.005, count_error: float = 0.0004
) -> DataFrame:
    """Find items that account for at least `min_share` of a week's scans.

    Estimates are accurate to within `count_error` times the week's scan count, so any false positive has a
    true share of at least `min_share - 2 * count_error`.
    """
    threshold = min_share - count_error
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
    num_counters = math.ceil(3.5 / count_error)
    top_k = math.ceil(1 / (threshold - count_error))
    top_items = F.expr(f"approx_top_k(item, {top_k}, {num_counters})")
    return (
        scans.filter(has_key(["item", "opendate"]))
        .groupBy(trunc_to_week("opendate").alias("week_start"))
        .agg(F.count("*").alias("week_scans"), top_items.alias("top_items"))
        .select("*", F.inline("top_items").alias("item", "scan_estimate"))
        .filter(F.col("scan_estimate") >= F.col("week_scans") * threshold)
        .select("week_start", "item", "week_scans", "scan_estimate")
    )
