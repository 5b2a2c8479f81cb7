"""Streaming jobs that process payments as they arrive, without waiting for closures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import to_day, hour_start, trunc_to_week
from tillbook.functions.money import total
from tillbook.keys import TICKET
from tillbook.operators.relational import disable_broadcast, bloom_prefilter, union_all
from tillbook.operators.tenders import with_card_type, join_payment_modes
from tillbook.operators.tickets import has_key, is_sale
from tillbook.sources.schemas import (
    BOOLEAN,
    LONG,
    TIMESTAMP,
    MONEY,
    MONEY_TOTAL,
    STRING,
    TICKET_KEY,
    conform_to_schema,
    schema,
)
from tillbook.sources.tables import SourceTables
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamingJob

_HOURLY_KEY = ["localid", "hour_start", "paymentid"]
_TAKINGS_SCHEMA = schema(
    localid=LONG,
    hour_start=TIMESTAMP,
    paymentid=LONG,
    name=STRING,
    payment_rows=LONG,
    taken=MONEY_TOTAL,
    paid_out=MONEY_TOTAL,
)

_TICKET_FIELDS = schema(document=STRING, invoicetype=STRING)
_PAYMENT_FIELDS = schema(paymentid=LONG, name=STRING, cardtype=STRING, amount=MONEY)
_SALE_PAYMENT_SCHEMA = schema(TICKET_KEY, _TICKET_FIELDS, _PAYMENT_FIELDS)
_JOIN_STATE_SCHEMA = schema(_SALE_PAYMENT_SCHEMA, is_ticket=BOOLEAN)


class HourlyTakings(StreamingJob):
    """Aggregates takings and payouts by store, hour and payment mode. Late rows count toward their event-time hour.

    Each batch's totals are added to the stored totals for the affected days, so the job needs no other state.
    """

    FEEDS = ("payments",)

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self.hours = VersionedTable(
            self.spark, f"{folder}/hours", _TAKINGS_SCHEMA, to_day("hour_start")
        )

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        payments_df = join_payment_modes(
            streams["payments"].filter(has_key(["localid", "opendate"])),
            self.tables.paymentmodes,
        )
        amount = F.col("amount")
        amounts_df = payments_df.withColumns(
            {
                "taken": F.when(amount > 0, amount),
                "paid_out": F.when(amount < 0, amount),
            }
        )
        return conform_to_schema(
            amounts_df.withColumns(
                {"hour_start": hour_start("opendate"), "payment_rows": F.lit(1)}
            ),
            _TAKINGS_SCHEMA,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, affected_days = self.hours.stage(_aggregate_takings(batch_df))
        updated_df = _aggregate_takings(
            self.hours.read(affected_days).unionByName(incoming_df)
        )
        self.hours.commit(
            self.hours.gathered(updated_df), replacing=affected_days, position=batch_id
        )

    def read(self) -> DataFrame:
        return self.hours.read()


class SalePayments(StreamingJob):
    """Joins sales to their payments, appending each pair as soon as both sides have arrived."""

    FEEDS = ("tickets", "payments")

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self.pairs = VersionedTable(
            self.spark,
            f"{folder}/pairs",
            _SALE_PAYMENT_SCHEMA,
            trunc_to_week("opendate"),
        )
        self.sides = VersionedTable(
            self.spark, f"{folder}/sides", _JOIN_STATE_SCHEMA, trunc_to_week("opendate")
        )

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        tickets_df = streams["tickets"].filter(is_sale())
        payments_df = with_card_type(
            join_payment_modes(streams["payments"], self.tables.paymentmodes)
        )
        combined_df = union_all(
            [
                tickets_df.withColumn("is_ticket", F.lit(True)),
                payments_df.withColumn("is_ticket", F.lit(False)),
            ]
        )
        return conform_to_schema(combined_df.filter(has_key()), _JOIN_STATE_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, affected_weeks = self.sides.stage(batch_df)
        state_df = bloom_prefilter(self.sides.read(affected_weeks), incoming_df, TICKET)
        joined_df = _join_tickets_and_payments(
            incoming_df, state_df.unionByName(incoming_df)
        ).unionByName(_join_tickets_and_payments(state_df, incoming_df))
        # Commit the output first: once the join state is committed, `state_df` would include this batch on a retry.
        self.pairs.commit(joined_df, position=batch_id)
        self.sides.commit(incoming_df, position=batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()


def _aggregate_takings(takings_df: DataFrame) -> DataFrame:
    amount_totals = (total(name).alias(name) for name in ("taken", "paid_out"))
    return takings_df.groupBy(*_HOURLY_KEY, "name").agg(
        F.sum("payment_rows").alias("payment_rows"), *amount_totals
    )


def _join_tickets_and_payments(
    ticket_side_df: DataFrame, payment_side_df: DataFrame
) -> DataFrame:
    tickets_df = ticket_side_df.filter("is_ticket").select(
        *TICKET, *_TICKET_FIELDS.names
    )
    payments_df = payment_side_df.filter("NOT is_ticket").select(
        *TICKET, *_PAYMENT_FIELDS.names
    )
    return payments_df.join(disable_broadcast(tickets_df), TICKET)
