"""Audits for dispatch guides that settlement drops, duplicates or cannot match to a destination store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.keys import STORELESS_TICKET, TICKET, TICKET_COLUMNS
from tillbook.operators.fuzzy import join_within_distance
from tillbook.operators.relational import broadcast_if_small, count_rows
from tillbook.operators.tickets import has_key, is_guide


def find_join_issues(
    tickets: DataFrame, scans: DataFrame, sheets: DataFrame, records: DataFrame
) -> DataFrame:
    """Find guides with no matching line, sheet or record, or whose joins fan out.

    Sheets and records have no store ID in their join key, so a guide can match more than one.
    """
    match_count_cols = ["line_rows", "sheet_rows", "record_rows"]
    issue_type = (
        F.when(F.least(*match_count_cols) == 0, "lost")
        .when(F.col("store_count") > 1, "cross_store")
        .when(F.greatest("ticket_rows", "sheet_rows", "record_rows") > 1, "multiplied")
    )
    return (
        count_rows(tickets.filter(is_guide() & has_key()), TICKET, "ticket_rows")
        .join(count_rows(scans, TICKET, "line_rows"), TICKET, "left")
        .withColumn(
            "store_count", F.count("*").over(Window.partitionBy(*STORELESS_TICKET))
        )
        .join(
            count_rows(sheets, STORELESS_TICKET, "sheet_rows"), STORELESS_TICKET, "left"
        )
        .join(
            count_rows(records, STORELESS_TICKET, "record_rows"),
            STORELESS_TICKET,
            "left",
        )
        .fillna(0, match_count_cols)
        .select(
            *TICKET_COLUMNS,
            "ticket_rows",
            *match_count_cols,
            "store_count",
            issue_type.alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def suggest_stores(
    records: DataFrame,
    addresses: DataFrame,
    max_distance: int = 3,
    transfer_patents: Sequence[int] = codes.TRANSFER_PATENTS,
) -> DataFrame:
    """Return unmatched transfer addresses with the closest store by edit distance, if within `max_distance`."""
    store_addresses = addresses.select(F.upper("address").alias("deliveryaddress"))
    transfers = records.filter(
        F.col("patent").isin(*transfer_patents) & F.col("deliveryaddress").isNotNull()
    )
    unmatched = count_rows(transfers, ["deliveryaddress"], "guide_rows").join(
        broadcast_if_small(store_addresses), "deliveryaddress", "left_anti"
    )
    candidates = join_within_distance(
        unmatched.select(
            "deliveryaddress", F.trim(F.upper("deliveryaddress")).alias("written")
        ),
        addresses.select(
            F.col("id").alias("suggested_id"), F.trim(F.upper("address")).alias("meant")
        ),
        "written",
        "meant",
        max_distance,
    )
    best_matches = candidates.groupBy("deliveryaddress").agg(
        F.min(F.struct("distance", "suggested_id")).alias("nearest")
    )
    return unmatched.join(best_matches, "deliveryaddress", "left").select(
        "deliveryaddress", "guide_rows", "nearest.suggested_id", "nearest.distance"
    )
