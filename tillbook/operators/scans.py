"""Compute sales directly from scans, independently of closures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import trunc_to_week
from tillbook.keys import TICKET
from tillbook.operators.relational import allowing_skew_split, disable_broadcast
from tillbook.operators.tickets import has_key, is_fiscal, is_sale, get_ticket_keys


def sold_scans(scans: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the scans of sale receipts and invoices. Duplicate tickets do not duplicate scans."""
    return scans.join(allowing_skew_split(_get_sale_keys(tickets)), TICKET, "left_semi")


def is_purchase() -> Column:
    """Whether a scan has a non-null item and a positive quantity, which excludes voids."""
    return F.col("item").isNotNull() & (F.col("umsignedquantity") > 0)


def aggregate_weekly_sales(sale_scans: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum the `quantity` and `value` of paid purchases, as doubles, by item, the `per` columns and `week_start`."""
    return (
        sale_scans.filter(is_purchase() & (F.col("signednationalamount") > 0))
        .groupBy("item", *per, trunc_to_week("opendate").alias("week_start"))
        .agg(
            F.sum("umsignedquantity").cast("double").alias("quantity"),
            F.sum("signednationalamount").cast("double").alias("value"),
        )
    )


def compute_ticket_values(scans: DataFrame) -> DataFrame:
    """Compute each ticket's `scan_rows` count and pre-discount `scanned` total, which is null if all amounts are."""
    return (
        scans.filter(has_key())
        .groupBy(*TICKET)
        .agg(
            F.count("*").alias("scan_rows"),
            F.sum("signednationalamount").alias("scanned"),
        )
    )


def compute_sold_ticket_values(scans: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return `compute_ticket_values` for the `sold_scans`. Aggregating before the join shuffles one row per ticket."""
    return compute_ticket_values(scans).join(_get_sale_keys(tickets), TICKET)


def _get_sale_keys(tickets: DataFrame) -> DataFrame:
    return disable_broadcast(get_ticket_keys(tickets.filter(is_sale() & is_fiscal())))
