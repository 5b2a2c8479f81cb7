"""Ticket audits: closure matching, deposits, missing or reused numbers, late arrivals and misapplied discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    SECONDS_PER_HOUR,
    to_day,
    from_epoch_seconds,
    seconds_between,
)
from tillbook.functions.money import cast_amounts, or_zero
from tillbook.keys import (
    CLOSURE,
    DISCOUNTED_ITEM,
    REGISTER,
    REGISTER_DAY,
    TICKET,
    TICKET_COLUMNS,
)
from tillbook.operators import sales
from tillbook.operators.closures import is_selected_register
from tillbook.operators.ordered import (
    percentile,
    compute_cumulative_frequencies,
    with_running_aggregate,
)
from tillbook.operators.relational import allowing_skew_split, count_rows
from tillbook.operators.tickets import (
    assign_closures,
    has_key,
    is_deposit,
    is_fiscal,
    is_guide,
    is_sale,
    build_sale_documents,
    get_ticket_keys,
    within_bounds,
)
from tillbook.parameters import Bounds
from tillbook.sources.tables import SourceTables

# Each closure's ticket numbers are sorted in blocks of size 2 ** _NUMBER_BLOCK_BITS.
_NUMBER_BLOCK_BITS = 16


def find_unmatched_tickets(tickets: DataFrame, days: DataFrame) -> DataFrame:
    """Return tickets that match no closure in `days` (from `explode_closure_days`), with the `reason`."""
    bound_cols = ["ticketnumberopened", "ticketnumberclosed"]
    closure_ranges = days.select(
        *(F.col(name).alias(f"closure_{name}") for name in REGISTER_DAY), *bound_cols
    )
    same_register_day = [
        F.col(name) == F.col(f"closure_{name}") for name in REGISTER_DAY
    ]
    covered_days = (
        days.select(*REGISTER_DAY).distinct().withColumn("is_covered", F.lit(True))
    )
    reason = (
        F.when(~has_key(), "incomplete_key")
        .when(~is_selected_register(), "store_out_of_scope")
        .when(F.col("is_covered").isNull(), "no_closure_that_day")
        .otherwise("outside_ticket_range")
    )
    return (
        tickets.withColumn("day", to_day("opendate"))
        .join(closure_ranges, [*same_register_day, within_bounds()], "left_anti")
        .transform(allowing_skew_split)
        .join(allowing_skew_split(covered_days), REGISTER_DAY, "left")
        .select(*TICKET_COLUMNS, "documenttype", "invoicetype", reason.alias("reason"))
    )


def find_multi_closure_tickets(tickets: DataFrame, days: DataFrame) -> DataFrame:
    """Return tickets settled by more than one closure in `days` (from `explode_closure_days`).

    The `cause` is `boundary` if half-open bounds would remove the duplication, or `overlap` if the ranges overlap.
    """
    is_overlap = F.count_if(within_bounds(Bounds.HALF_OPEN)) > 1
    return (
        assign_closures(get_ticket_keys(tickets), days)
        .groupBy(*TICKET_COLUMNS)
        .agg(
            F.count("*").alias("closure_count"),
            F.min("closed").alias("first_closed"),
            F.max("closed").alias("last_closed"),
            F.when(is_overlap, "overlap").otherwise("boundary").alias("cause"),
        )
        .filter(F.col("closure_count") > 1)
    )


def find_deposit_issues(tickets: DataFrame) -> DataFrame:
    """Return deposits that will not reconcile with the bank statement, one row per ticket, slip number and amount.

    `ticket_rows` counts all rows of the ticket, each of which is settled. They are `conflicting` if they differ in
    slip number or amount. A deposit with an `incomplete_key` is never settled.
    """
    deposits = count_rows(
        tickets.filter(is_deposit()),
        [*TICKET, "numerodeposito", "montodeposito"],
        "rows",
    )
    slip_key = ["numerodeposito", "localid"]
    slip_reuse = deposits.groupBy(*slip_key).agg(
        (F.min(F.struct(*TICKET)) != F.max(F.struct(*TICKET))).alias("is_reused")
    )
    ticket_counts = deposits.groupBy(*TICKET).agg(
        F.sum("rows").alias("ticket_rows"), F.count("*").alias("versions")
    )
    problem = (
        F.when(~has_key(), "incomplete_key")
        .when(F.col("versions") > 1, "conflicting")
        .when(F.col("numerodeposito").isNull(), "no_folio")
        .when(or_zero("montodeposito") <= 0, "no_amount")
        .when(F.col("is_reused"), "reused_folio")
        .when(F.col("rows") > 1, "repeated")
    )
    return (
        deposits.join(allowing_skew_split(slip_reuse), slip_key, "left")
        .join(allowing_skew_split(ticket_counts), TICKET, "left")
        .select(
            *TICKET_COLUMNS,
            "numerodeposito",
            "montodeposito",
            F.coalesce("ticket_rows", "rows"),
            problem,
        )
        .toDF(*TICKET_COLUMNS, "folio", "amount", "ticket_rows", "problem")
        .filter(F.col("problem").isNotNull())
    )


def find_number_gaps(assigned_tickets: DataFrame) -> DataFrame:
    """Return gaps between ticket numbers within each closure, a sign of lost or suppressed tickets."""
    number = F.col("ticketnumber")
    previous = F.col("preceding")
    lagged_df = with_running_aggregate(
        assigned_tickets.select(*CLOSURE, number).distinct(),
        CLOSURE,
        order=[number],
        block=F.shiftright(number, _NUMBER_BLOCK_BITS),
        value=number,
        aggregate=F.max,
    )
    return lagged_df.filter(previous + 1 < number).select(
        *CLOSURE,
        (previous + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - previous - 1).alias("missing"),
    )


def find_reused_document_numbers(tickets: DataFrame) -> DataFrame:
    """Return receipt, invoice and guide numbers that a store issued for more than one sale."""
    document_key = ["localid", "invoicetype", "document"]
    return (
        tickets.filter(
            ((is_sale() & is_fiscal()) | is_guide()) & has_key([*TICKET, "document"])
        )
        .select(*document_key, "pos", "ticketnumber", "opendate")
        .distinct()
        .groupBy(*document_key)
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_distinct("pos").alias("register_count"),
            F.min("opendate").alias("first_used"),
            F.max("opendate").alias("last_used"),
        )
        .filter(F.col("ticket_count") > 1)
    )


def compute_arrival_delays(tickets: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion latency in seconds per store, using each ticket's first arrival."""
    delays = (
        tickets.filter(has_key())
        .groupBy(*TICKET)
        .agg(F.min("received").alias("received"))
        .select(
            "localid",
            F.floor(seconds_between("opendate", "received"))
            .cast("long")
            .alias("delay"),
        )
    )
    return (
        compute_cumulative_frequencies(delays, ["localid"], "delay")
        .groupBy("localid")
        .agg(
            F.sum("frequency").alias("ticket_count"),
            F.sum(
                F.when(F.col("delay") > SECONDS_PER_HOUR, F.col("frequency")).otherwise(
                    0
                )
            ).alias("over_one_hour"),
            percentile("delay", 50).alias("median_seconds"),
            percentile("delay", 99).alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def find_misapplied_discounts(tables: SourceTables) -> DataFrame:
    """Return discounts that settlement drops (no matching sale line) or duplicates (multiple matching lines)."""
    discounts = sales.aggregate_discounts(tables.discounts)
    discounted_items = allowing_skew_split(discounts.select(*DISCOUNTED_ITEM))
    scans = sales.with_second(tables.ticketitems).join(
        discounted_items, DISCOUNTED_ITEM, "left_semi"
    )
    netted_scans = sales.with_second(
        sales.net_scans(sales.filter_known_measures(scans, tables.measure_units))
    )
    lines = sales.join_documents(
        netted_scans, build_sale_documents(tables.tickets.filter(is_fiscal()))
    )
    match_count = or_zero("matched_lines")
    return cast_amounts(
        discounts.join(
            count_rows(lines, DISCOUNTED_ITEM, "matched_lines"), DISCOUNTED_ITEM, "left"
        )
        .filter(match_count != 1)
        .select(
            *REGISTER,
            "ticketnumber",
            from_epoch_seconds(F.col("second")).alias("ticket_second"),
            "item",
            "discount_rows",
            F.col("discountamount").alias("recorded"),
            match_count.alias("matched_lines"),
            (F.col("discountamount") * match_count).alias("applied"),
            F.when(match_count == 0, "lost").otherwise("multiplied").alias("status"),
        )
    )
