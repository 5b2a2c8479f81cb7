"""Transformations for dispatch guides, which record goods shipped from a store and their destinations."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import to_day, format_time
from tillbook.functions.money import (
    AMOUNT_TYPE,
    round3,
    split_net_first,
    sum_or_zero,
    whole_amount,
)
from tillbook.keys import CLOSURE, STORELESS_TICKET, TICKET
from tillbook.operators.facts import conform_to_fact_schema
from tillbook.operators.narrowing import repartition_encoded
from tillbook.operators.ordered import with_row_number
from tillbook.operators.relational import broadcast_if_small, count_rows
from tillbook.operators.tickets import has_key, is_guide, within_bounds
from tillbook.parameters import Bounds

# Output column names of `item_aggregates`.
ITEM_SUMS = ("quantity", "whole_amount", "whole_net")


def join_delivery_records(
    documents: DataFrame,
    sheets: DataFrame,
    records: DataFrame,
    bounds: Bounds = Bounds.EXCLUSIVE,
) -> DataFrame:
    """Join each guide or guide line within its closure's bounds to all its printed sheets and delivery records.

    Duplicate tickets, sheets and records do not fan out the join: `copies` holds each row's multiplicity.
    Unless both sheets and records have a `localid`, the join key omits the store, so guides can match across
    stores when the rest of the key is equal.
    """
    join_keys = (
        TICKET
        if "localid" in set(sheets.columns) & set(records.columns)
        else STORELESS_TICKET
    )
    return (
        documents.filter(is_guide() & within_bounds(bounds))
        .join(count_rows(sheets, [*join_keys, "thenumber"], "sheet_copies"), join_keys)
        .join(
            count_rows(
                records, [*join_keys, "patent", "deliveryaddress"], "record_copies"
            ),
            join_keys,
        )
        .withColumns(
            {
                "documentnumber": F.col("thenumber"),
                "date": to_day("opendate"),
                "hour": format_time("opendate"),
                "copies": F.expr("copies * sheet_copies * record_copies"),
            }
        )
        .drop("thenumber", "sheet_copies", "record_copies")
    )


def guide_scans(guides: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the scans of the guides from `join_delivery_records`, with amounts truncated to whole numbers."""
    return scans.join(guides, TICKET).select(
        *CLOSURE,
        "documentnumber",
        "item",
        F.col("umsignedquantity").alias("quantity"),
        whole_amount("amount").alias("amount"),
        "date",
        "hour",
        "patent",
        "deliveryaddress",
        "copies",
    )


def item_aggregates(vat_rate: Decimal = codes.VAT_RATE) -> list[Column]:
    """Return the scan aggregates that `guide_detail` needs. VAT is computed on each scan's truncated amount."""
    amount = whole_amount("amount").cast(AMOUNT_TYPE)
    measures = F.col("umsignedquantity"), amount, split_net_first(amount, vat_rate).net
    return [
        F.sum(value).alias(name)
        for name, value in zip(ITEM_SUMS, measures, strict=True)
    ]


def guide_items(
    guides: DataFrame, scans: DataFrame, vat_rate: Decimal = codes.VAT_RATE
) -> DataFrame:
    """Compute `item_aggregates` for each item on the guides from `join_delivery_records`."""
    return (
        scans.groupBy(*TICKET, "item")
        .agg(*item_aggregates(vat_rate))
        .join(guides, TICKET)
    )


def resolve_destinations(
    lines: DataFrame,
    addresses: DataFrame,
    transfer_patents: Sequence[int] = codes.TRANSFER_PATENTS,
) -> DataFrame:
    """Replace `deliveryaddress` with the destination store id, `localiddestino`.

    A transfer resolves to the store whose uppercased address exactly matches the delivery address, or to store 0
    if none matches. Any other guide resolves to its own store. The job fails if a transfer's address matches
    multiple stores.
    """
    stores = addresses.groupBy(F.upper("address").alias("address")).agg(
        F.min("id").alias("addressee"), F.count("*").alias("addressees")
    )
    is_transfer = F.col("patent").isin(*transfer_patents)
    error_message = F.concat(
        F.lit("several stores share the delivery address "), "deliveryaddress"
    )
    destination = F.when(
        is_transfer, F.coalesce("addressee", F.lit(codes.UNKNOWN_STORE))
    )
    return (
        lines.join(
            broadcast_if_small(stores),
            is_transfer & (F.col("deliveryaddress") == F.col("address")),
            "left",
        )
        .filter(
            F.when(F.col("addressees") > 1, F.raise_error(error_message)).otherwise(
                True
            )
        )
        .withColumn("localiddestino", destination.otherwise(F.col("localid")))
        .drop("deliveryaddress", *stores.columns)
    )


def is_inter_store_transfer() -> Column:
    """Return a predicate for guides whose destination is a known store other than the origin."""
    return (F.col("localiddestino") != codes.UNKNOWN_STORE) & (
        F.col("localiddestino") != F.col("localid")
    )


def guide_header(lines: DataFrame) -> DataFrame:
    """Return one row per closure, guide number, time, type and destination, even if all its items net to 0."""
    guides = lines.select(
        *CLOSURE, "documentnumber", "date", "hour", "patent", "localiddestino"
    ).distinct()
    return conform_to_fact_schema(guides, "guide_header")


def guide_detail(items: DataFrame) -> DataFrame:
    """Aggregate quantity, amount and VAT per closure, guide and item, numbering rows across each closure's guides."""
    copies = F.col("copies")
    # A guide's items are numbered in one task. Co-locating them up front makes the repeated closure key compress well.
    item_totals = (
        repartition_encoded(
            items.filter(has_key(["z", "documentnumber", "item"])),
            [*CLOSURE, "documentnumber"],
        )
        .groupBy(*CLOSURE, "documentnumber", "item")
        .agg(
            round3(sum_or_zero(F.col("quantity") * copies)).alias("quantity"),
            sum_or_zero(F.col("whole_amount") * copies).alias("amount"),
            sum_or_zero(F.col("whole_net") * copies).alias("netamount"),
        )
        .filter(F.col("quantity") != 0)
        .withColumn("taxamount", F.col("amount") - F.col("netamount"))
    )
    numbered = with_row_number(
        item_totals,
        CLOSURE,
        order=["documentnumber", "item"],
        block=F.col("documentnumber"),
        name="position",
    )
    return conform_to_fact_schema(numbered, "guide_detail")
