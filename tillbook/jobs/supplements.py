"""Supplementary settlement of sales that match no closure due to counter resets, bad timestamps or missing closures."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import before_day, trunc_to_week
from tillbook.functions.money import split_net_first, total
from tillbook.keys import CLOSURE, REGISTER, TICKET
from tillbook.operators.closures import is_selected_register, select_closures
from tillbook.operators.ordered import asof_join_forward
from tillbook.operators.relational import allowing_skew_split, bloom_prefilter
from tillbook.operators.sales import compute_ticket_gross
from tillbook.operators.tickets import (
    count_matching_closures,
    is_sale,
    build_sale_documents,
)
from tillbook.parameters import Module, RunParameters
from tillbook.plans.settlement import Settlement, lines_of, read_totals
from tillbook.sources.schemas import (
    CLOSURE_KEY,
    LONG,
    TIMESTAMP,
    MONEY_TOTAL,
    TICKET_KEY,
    schema,
)
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import ReadRange, SourceTables
from tillbook.sources.versioned import VersionedTable

_PENDING_SCHEMA = schema(TICKET_KEY, gross=MONEY_TOTAL)
_BOOKED_SCHEMA = schema(
    CLOSURE_KEY, ticketnumber=LONG, opendate=TIMESTAMP, gross=MONEY_TOTAL
)
_SUPPLEMENT_SCHEMA = schema(
    CLOSURE_KEY,
    ticket_count=LONG,
    first_ticket=TIMESTAMP,
    gross=MONEY_TOTAL,
    net=MONEY_TOTAL,
    tax=MONEY_TOTAL,
)


class Supplements:
    """Tables of tickets `booked` to a closure, tickets still `waiting` for one, and supplement `totals` per closure."""

    def __init__(self, spark: SparkSession, folder: str):
        self.booked = VersionedTable(
            spark, f"{folder}/booked", _BOOKED_SCHEMA, trunc_to_week("opendate")
        )
        self.waiting = VersionedTable(spark, f"{folder}/waiting", _PENDING_SCHEMA)
        self.totals = VersionedTable(spark, f"{folder}/totals", _SUPPLEMENT_SCHEMA)

    def book(
        self,
        tables: SourceTables,
        first_day: date = date.min,
        vat_rate: Decimal = codes.VAT_RATE,
    ) -> None:
        """Book each unmatched sale on or after `first_day` to its register's next closure.

        Earlier tickets are not read. Booked tickets are never reassigned, and pending tickets in the date range are
        retried. The other two tables are derived from the bookings, so the next run completes an interrupted one.
        """
        parameters = RunParameters(
            modules=[Module.SALES], first_day=first_day, last_day=date.max
        )
        with scratch_scope():
            closures = materialize(
                select_closures(read_totals(tables, parameters), parameters), "closures"
            )
            settlement = Settlement(
                tables.restricted([ReadRange(first_day, date.max)]),
                closures,
                parameters,
            ).share()
            booked = self.booked.read().filter(~before_day("opendate", first_day))
            unbooked_sales = materialize(
                find_unmatched_sales(settlement).join(booked, TICKET, "left_anti"),
                "sales",
            )
            assignments = materialize(
                with_next_closure(unbooked_sales, closures), "placed"
            )
            self.booked.commit(assignments.filter(F.col("closed").isNotNull()))
            pending = assignments.filter(F.col("closed").isNull()).select(
                *_PENDING_SCHEMA.names
            )
            earlier_pending = self.waiting.read().filter(
                before_day("opendate", first_day)
            )
            self.waiting.commit(
                pending.unionByName(earlier_pending), replacing=self.waiting.periods()
            )
        self.totals.commit(
            compute_supplement_totals(self.booked.read(), vat_rate),
            replacing=self.totals.periods(),
        )


def find_unmatched_sales(settlement: Settlement) -> DataFrame:
    """Return the gross per ticket for the trading stores' sales that match none of the settlement's closures."""
    documents = build_sale_documents(
        settlement.tables.tickets.filter(is_sale() & is_selected_register())
    )
    match_counts = count_matching_closures(
        documents, settlement.days, settlement.parameters.ticket_bounds
    )
    unmatched = materialize(match_counts.filter("holders = 0"), "documents")
    tables = settlement.tables.mapped(
        lambda df: bloom_prefilter(df, unmatched, ["ticketnumber", *REGISTER]),
        having=TICKET,
    )
    return compute_ticket_gross(lines_of(unmatched, tables))


def with_next_closure(tickets: DataFrame, closures: DataFrame) -> DataFrame:
    """Add the columns of the register's first closure at or after each ticket's time, or nulls if there is none."""
    tie_breakers = F.struct(
        "opened", "ticketnumberopened", "ticketnumberclosed", "z", "id"
    )
    deduped_closures = closures.groupBy(*REGISTER, "closed").agg(
        F.min(tie_breakers).alias("first")
    )
    closing_times = closures.select(*REGISTER, F.col("closed").alias("opendate"))
    return (
        asof_join_forward(tickets, closing_times, REGISTER, "opendate", "closed")
        .join(allowing_skew_split(deduped_closures), [*REGISTER, "closed"], "left")
        .select(*tickets.columns, "closed", "first.*")
    )


def compute_supplement_totals(
    booked: DataFrame, vat_rate: Decimal = codes.VAT_RATE
) -> DataFrame:
    """Aggregate booked tickets per closure, computing VAT once on the total, as in a sales header."""
    net, tax = split_net_first(F.col("gross"), vat_rate)
    return (
        booked.groupBy(*CLOSURE)
        .agg(
            F.count("*").alias("ticket_count"),
            F.min("opendate").alias("first_ticket"),
            total("gross").alias("gross"),
        )
        .withColumns({"net": net, "tax": tax})
    )
