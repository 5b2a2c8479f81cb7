"""Streaming jobs that track register activity and status from tickets and closures."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import to_day, hour_start
from tillbook.keys import REGISTER, REGISTER_DAY, TICKET
from tillbook.operators.ordered import preceding_rows_window
from tillbook.operators.relational import allowing_skew_split, union_all
from tillbook.operators.tickets import has_key, is_cancellation
from tillbook.sources.schemas import LONG, TIMESTAMP, REGISTER_KEY, TICKET_KEY, schema
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SourceTables
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamingJob

# Maximum gap between tickets in an activity period. Rows in the same clock hour always share a period.
MAX_INACTIVITY_GAP = timedelta(hours=1)

_PERIOD_SCHEMA = schema(
    REGISTER_KEY,
    first_ticket=TIMESTAMP,
    last_ticket=TIMESTAMP,
    ticket_rows=LONG,
    cancel_rows=LONG,
)
_STATUS_SCHEMA = schema(
    REGISTER_KEY,
    last_closed=TIMESTAMP,
    last_ticket=TIMESTAMP,
    open_tickets=LONG,
    open_since=TIMESTAMP,
)


class RegisterActivity(StreamingJob):
    """Sessionizes each register's tickets into activity periods. A late ticket can extend a period or merge two.

    Periods are stored split at midnight and merged on read, so a batch rewrites only the affected days, even
    for a continuously active register.
    """

    FEEDS = ("tickets",)

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self.periods = VersionedTable(
            self.spark, f"{folder}/periods", _PERIOD_SCHEMA, to_day("first_ticket")
        )

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return (
            streams["tickets"]
            .filter(has_key([*REGISTER, "opendate"]))
            .select(*REGISTER, "opendate", "documenttype")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy(
            *REGISTER, hour_start("opendate").alias("hour")
        ).agg(
            F.min("opendate").alias("first_ticket"),
            F.max("opendate").alias("last_ticket"),
            F.count("*").alias("ticket_rows"),
            F.count_if(is_cancellation()).alias("cancel_rows"),
        )
        incoming_df, affected_days = self.periods.stage(hourly_df.drop("hour"))
        combined_df = (
            self.periods.read(affected_days)
            .unionByName(incoming_df)
            .withColumn("day", to_day("first_ticket"))
        )
        merged_df = merge_spans(combined_df, REGISTER_DAY)
        self.periods.commit(
            self.periods.gathered(merged_df), replacing=affected_days, position=batch_id
        )

    def read(self) -> DataFrame:
        return merge_spans(self.periods.read(), REGISTER)


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's time spans that overlap or are at most `MAX_INACTIVITY_GAP` apart.

    Spans are whole periods or clock hours, so their count is bounded by elapsed time regardless of ticket volume.
    """
    order_by = ["first_ticket", "last_ticket"]
    previous_max_end = F.max("last_ticket").over(preceding_rows_window(keys, order_by))
    return (
        spans_df.withColumn(
            "follows_silence",
            F.col("first_ticket") > previous_max_end + MAX_INACTIVITY_GAP,
        )
        .withColumn(
            "silences",
            F.count_if("follows_silence").over(
                Window.partitionBy(*keys).orderBy(*order_by)
            ),
        )
        .groupBy(*keys, "silences")
        .agg(
            F.min("first_ticket").alias("first_ticket"),
            F.max("last_ticket").alias("last_ticket"),
            F.sum("ticket_rows").alias("ticket_rows"),
            F.sum("cancel_rows").alias("cancel_rows"),
        )
        .drop("silences")
    )


class RegisterStatus(StreamingJob):
    """Tracks each register's latest closure and the tickets issued since.

    The latest closure time never decreases, so a ticket is evicted from state once a closure covers it.
    """

    FEEDS = ("tickets", "pos_totals")

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self.status = VersionedTable(self.spark, f"{folder}/status", _STATUS_SCHEMA)
        self.open_tickets = VersionedTable(
            self.spark, f"{folder}/open_tickets", TICKET_KEY
        )

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        is_closure = (F.col("subclass") == codes.CLOSURE_SUBCLASS) & has_key(
            [*REGISTER, "closed"]
        )
        closures_df = (
            streams["pos_totals"]
            .filter(is_closure)
            .select(*REGISTER, F.col("closed").alias("last_closed"))
        )
        return union_all(
            [streams["tickets"].filter(has_key()).select(*TICKET), closures_df]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df, "batch")
        events_df = union_all(
            [
                self.status.read(),
                incoming_df.withColumnRenamed("opendate", "last_ticket"),
            ]
        )
        latest_closures_df = events_df.groupBy(*REGISTER).agg(
            F.max("last_closed").alias("last_closed")
        )
        open_tickets_df = (
            self.open_tickets.read()
            .unionByName(incoming_df.filter(has_key()).select(*TICKET))
            .join(allowing_skew_split(latest_closures_df), REGISTER)
            .filter("last_closed IS NULL OR opendate > last_closed")
            .transform(allowing_skew_split)
            .distinct()
        )
        self.open_tickets.commit(
            open_tickets_df, replacing=self.open_tickets.periods(), position=batch_id
        )
        status_df = (
            union_all([events_df, self.open_tickets.read()])
            .groupBy(*REGISTER)
            .agg(
                F.max("last_closed").alias("last_closed"),
                F.max("last_ticket").alias("last_ticket"),
                F.count("opendate").alias("open_tickets"),
                F.min("opendate").alias("open_since"),
            )
        )
        self.status.commit(
            status_df, replacing=self.status.periods(), position=batch_id
        )

    def read(self) -> DataFrame:
        return self.status.read()
