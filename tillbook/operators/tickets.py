"""Filter tickets and assign them to their closures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import to_day
from tillbook.keys import CLOSURE, REGISTER, REGISTER_DAY, TICKET
from tillbook.operators.narrowing import repartition_encoded
from tillbook.operators.relational import (
    allowing_skew_split,
    move_columns_first,
    disable_broadcast,
    bloom_prefilter,
)
from tillbook.parameters import Bounds

# Sessions of up to this many days are exploded into one row per calendar day.
MAX_LISTED_DAYS = 31


def is_sale() -> Column:
    return F.col("documenttype") == codes.SALE


def is_cancellation() -> Column:
    return F.col("documenttype") == codes.CANCELLATION


def is_deposit() -> Column:
    return F.col("documenttype") == codes.DEPOSIT


def is_fiscal() -> Column:
    """Whether a ticket is a receipt or an invoice, rather than a guide or an internal document."""
    return F.col("invoicetype").isin(codes.RECEIPT, codes.INVOICE)


def is_guide() -> Column:
    return is_sale() & (F.col("invoicetype") == codes.GUIDE)


def has_key(key: Sequence[str] = TICKET) -> Column:
    """Whether all key columns are non-null. Rows with a null key match nothing and need not be shuffled."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def within_bounds(bounds: Bounds = Bounds.INCLUSIVE) -> Column:
    """Whether a row's ticket number is within the range of the closure it is joined to."""
    lower_op = ">=" if bounds == Bounds.INCLUSIVE else ">"
    upper_op = "<" if bounds == Bounds.EXCLUSIVE else "<="
    return F.expr(
        f"ticketnumber {lower_op} ticketnumberopened AND ticketnumber {upper_op} ticketnumberclosed"
    )


def get_ticket_keys(tickets: DataFrame) -> DataFrame:
    """Return the distinct ticket keys that contain no nulls."""
    return tickets.filter(has_key()).select(*TICKET).distinct()


def filter_documents_with_scans(documents: DataFrame, scans: DataFrame) -> DataFrame:
    """Keep the documents that have at least one scan. Only the distinct ticket keys of `scans` are shuffled."""
    return documents.join(
        disable_broadcast(get_ticket_keys(scans)), TICKET, "left_semi"
    )


def build_sale_documents(tickets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate sales and cancellations, recording the row count as `copies` and summing their cash rounding.

    A duplicated ticket multiplies its lines and payments. Carrying a count instead of the rows gives the
    same sums and avoids join fan-out, even for a ticket that was sent a million times.
    """
    return (
        tickets.filter((is_sale() | is_cancellation()) & has_key())
        .groupBy(
            *dict.fromkeys([*TICKET, *per]), "document", "documenttype", "invoicetype"
        )
        .agg(F.count("*").alias("copies"), F.sum("rounded").alias("rounded"))
    )


def multiply_by_copies(column: str) -> Column:
    """Multiply `column` by `copies`, skipping the decimal arithmetic in the common case where `copies` is 1."""
    return F.expr(f"if(copies = 1, {column}, {column} * copies)")


def explode_closure_days(
    closures: DataFrame, tickets: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Explode each closure into one row per session `day` on which it could match one of `tickets`.

    Normal sessions use every calendar day. A register with an incorrect clock can report a session spanning decades, so
    long sessions use only the days on which their register issued tickets. That calendar is built only for the affected
    registers, which are found in `closures`, or in `sessions` if provided as a cheaper source to re-read.

    A closure without days keeps one row with a null `day`, and `is_first_day` marks exactly one row per closure.
    """
    first_day = to_day("opened")
    last_day = to_day("closed")
    long_sessions = (closures if sessions is None else sessions).filter(
        F.datediff(last_day, first_day) >= MAX_LISTED_DAYS
    )
    calendars = (
        bloom_prefilter(tickets, long_sessions, REGISTER)
        .groupBy(*REGISTER)
        .agg(F.collect_set(to_day("opendate")).alias("trading_days"))
    )
    days = F.when(
        F.datediff(last_day, first_day).between(0, MAX_LISTED_DAYS - 1),
        F.sequence(first_day, last_day),
    ).otherwise(F.filter("trading_days", lambda day: day.between(first_day, last_day)))
    return (
        closures.join(allowing_skew_split(calendars), REGISTER, "left")
        .select(*closures.columns, F.posexplode_outer(days).alias("place", "day"))
        .selectExpr(*closures.columns, "day", "coalesce(place, 0) = 0 AS is_first_day")
    )


def on_register_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Apply `bloom_prefilter` to `rows` by register and day, using `days` from `explode_closure_days`."""
    return bloom_prefilter(
        rows.withColumn("day", to_day("opendate")), days, REGISTER_DAY
    ).select(*rows.columns)


def assign_closures(
    tickets: DataFrame, days: DataFrame, bounds: Bounds = Bounds.INCLUSIVE
) -> DataFrame:
    """Join each ticket to every matching closure, using `days` from `explode_closure_days`.

    A ticket matches a closure of its register if its number is in the closure's range and its calendar day is within
    the session. Including the day in the join key compares a ticket with that day's one or two closures instead of
    the register's full history, and spreads a busy register across partitions.
    """
    return _join_closure_days(
        tickets.withColumn("day", to_day("opendate")), days, bounds
    )


def assign_documents(
    tickets: DataFrame,
    days: DataFrame,
    bounds: Bounds,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build sale documents and assign them to closures.

    With `num_partitions` from `estimate_register_partitions`, both steps share one shuffle.
    """
    if num_partitions is None:
        return assign_closures(build_sale_documents(tickets), days, bounds)
    return _join_closure_days(
        build_sale_documents(
            _repartition_by_register_day(tickets, num_partitions), per=["day"]
        ),
        days,
        bounds,
    )


def assign_documents_where(
    tickets: DataFrame,
    days: DataFrame,
    bounds: Bounds,
    condition: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like `assign_documents`, but only for rows that satisfy `condition`, which may use ticket and closure columns."""
    if num_partitions is None:
        return build_sale_documents(
            assign_closures(tickets, days, bounds).filter(condition), per=CLOSURE
        )
    assigned = (
        _repartition_by_register_day(tickets, num_partitions)
        .join(days, REGISTER_DAY)
        .filter(within_bounds(bounds) & condition)
    )
    return build_sale_documents(assigned, per=[*CLOSURE, "day"]).drop("day")


def _repartition_by_register_day(tickets: DataFrame, num_partitions: int) -> DataFrame:
    dated_tickets = move_columns_first(
        tickets.withColumn("day", to_day("opendate")),
        ["rounded", "opendate", "day", "ticketnumber"],
    )
    return repartition_encoded(dated_tickets, REGISTER_DAY, num_partitions)


def _join_closure_days(
    dated_tickets: DataFrame, days: DataFrame, bounds: Bounds
) -> DataFrame:
    return (
        dated_tickets.join(days, REGISTER_DAY)
        .filter(within_bounds(bounds))
        .drop("day", "is_first_day")
    )


def filter_closures_with_tickets(
    closures: DataFrame, tickets: DataFrame, bounds: Bounds = Bounds.INCLUSIVE
) -> DataFrame:
    """Keep the closures matching any of a small, materialized set of tickets. Few unmatched closures are shuffled."""
    dated_tickets = tickets.withColumn("day", to_day("opendate"))
    boundary_days = F.array_distinct(F.array(to_day("opened"), to_day("closed")))
    is_short = F.datediff(to_day("closed"), to_day("opened")) <= 1
    short_closures = bloom_prefilter(
        closures.filter(is_short).withColumn("day", F.explode(boundary_days)),
        dated_tickets,
        REGISTER_DAY,
    ).drop("day")
    candidates = short_closures.unionByName(
        bloom_prefilter(closures.filter(~is_short), tickets, REGISTER)
    )
    return (
        assign_closures(tickets, explode_closure_days(candidates, tickets), bounds)
        .select(*closures.columns)
        .distinct()
    )


def count_matching_closures(
    documents: DataFrame, days: DataFrame, bounds: Bounds = Bounds.INCLUSIVE
) -> DataFrame:
    """Add `holders`, the number of closures matching each sale document, using `days` from `explode_closure_days`."""
    ranges = days.select(*REGISTER_DAY, "ticketnumberopened", "ticketnumberclosed")
    return (
        documents.withColumn("day", to_day("opendate"))
        .join(ranges, REGISTER_DAY, "left")
        .groupBy(*documents.columns)
        .agg(F.count_if(within_bounds(bounds)).alias("holders"))
    )
