"""Inventory transfers between stores, derived from dispatch guide lines weighted by `copies`."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import trunc_to_month
from tillbook.functions.money import TOTAL_TYPE, sum_or_zero, total
from tillbook.operators.graphs import (
    connected_components,
    neighbours,
    to_undirected_edges,
)
from tillbook.operators.guides import is_inter_store_transfer
from tillbook.operators.relational import count_rows, union_all
from tillbook.sources.scratch import materialize, materialize_with_metrics


def aggregate_monthly_transfers(guide_lines: DataFrame) -> DataFrame:
    """Aggregate guide count, item count and amount by month and route, with the net balance between the stores."""
    route_cols = ["from_store", "to_store"]
    store_pair_window = Window.partitionBy(
        "guide_month", F.least(*route_cols), F.greatest(*route_cols)
    )
    return (
        guide_lines.filter(is_inter_store_transfer())
        .withColumnsRenamed({"localid": "from_store", "localiddestino": "to_store"})
        .groupBy(trunc_to_month("date").alias("guide_month"), *route_cols)
        .agg(
            F.count_distinct("documentnumber").alias("guide_count"),
            F.count_distinct("item").alias("item_count"),
            sum_or_zero(F.col("amount") * F.col("copies")).alias("amount"),
        )
        .withColumn(
            "balance", F.col("amount") * 2 - F.sum("amount").over(store_pair_window)
        )
    )


def aggregate_item_movements(
    sales_detail: DataFrame, guide_lines: DataFrame
) -> DataFrame:
    """Aggregate monthly quantities sold, dispatched and received per store and item."""
    quantity = F.col("quantity") * F.col("copies")
    movements = [
        sales_detail.select(
            "localid", "closed", "item", F.col("umquantity").alias("sold")
        ),
        guide_lines.select("localid", "closed", "item", quantity.alias("sent")),
        guide_lines.filter(is_inter_store_transfer()).select(
            F.col("localiddestino").alias("localid"),
            "closed",
            "item",
            quantity.alias("taken_in"),
        ),
    ]
    return (
        union_all(movements)
        .filter(F.col("item").isNotNull())
        .groupBy("localid", trunc_to_month("closed").alias("closing_month"), "item")
        .agg(*(total(name).alias(name) for name in ("sold", "sent", "taken_in")))
        .withColumn("net_change", F.expr("taken_in - sent - sold").cast(TOTAL_TYPE))
    )


def find_connected_stores(guide_lines: DataFrame) -> DataFrame:
    """Find the connected components of the store transfer graph, with each store's direct partner count."""
    routes = guide_lines.filter(is_inter_store_transfer()).selectExpr(
        "localid AS a", "localiddestino AS b"
    )
    edges = materialize(to_undirected_edges(routes), "routes")
    return (
        connected_components(edges)
        .join(count_rows(neighbours(edges), ["node"], "partners"), "node")
        .toDF("localid", "group_id", "group_size", "partners")
    )


def trace_items(guide_lines: DataFrame, origin: int) -> DataFrame:
    """Find the stores that each item could have reached from `origin` through chronologically ordered transfers.

    Iteration n finds the earliest arrivals within n transfers. Only stores first reached, or reached earlier,
    in the previous iteration are expanded, so paths are never enumerated and the search terminates on cycles.
    """
    transfers = materialize(
        guide_lines.filter(
            is_inter_store_transfer()
            & F.col("item").isNotNull()
            & (F.col("quantity") > 0)
        )
        .filter(F.col("localiddestino") != origin)
        .select(
            "item",
            F.col("localid").alias("sender"),
            F.col("localiddestino").alias("localid"),
            F.concat_ws(" ", "date", "hour")
            .cast("timestamp_ntz")
            .alias("earliest_arrival"),
        )
        .distinct(),
        "transfers",
    )
    previously_reached = []
    arrivals = transfers.filter(F.col("sender") == origin)
    for hop_count in count(1):
        candidates = arrivals.withColumn("fewest_transfers", F.lit(hop_count))
        earliest = F.min("earliest_arrival")
        previous_earliest = F.min(
            F.when(F.col("fewest_transfers") < hop_count, F.col("earliest_arrival"))
        )
        reached, metrics = materialize_with_metrics(
            union_all([*previously_reached, candidates])
            .groupBy("item", "localid")
            .agg(
                earliest.alias("earliest_arrival"),
                F.min("fewest_transfers").alias("fewest_transfers"),
                (~earliest.eqNullSafe(previous_earliest)).alias("is_sooner"),
            ),
            "reached",
            improved=F.count_if("is_sooner"),
        )
        if not metrics.improved:
            return reached.drop("is_sooner")
        frontier = reached.filter("is_sooner").selectExpr(
            "item", "localid AS sender", "earliest_arrival AS in_stock"
        )
        previously_reached = [reached]
        arrivals = transfers.join(frontier, ["item", "sender"]).filter(
            "earliest_arrival >= in_stock"
        )
