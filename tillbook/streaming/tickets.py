"""Streaming jobs that deduplicate tickets and upsert their latest uploaded versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.clock import trunc_to_week
from tillbook.jobs.uploads import open_upload_quarantine
from tillbook.keys import TICKET
from tillbook.operators.relational import (
    join_nulls_equal,
    disable_broadcast,
    bloom_prefilter,
)
from tillbook.operators.tickets import has_key
from tillbook.operators.uploads import (
    accepted_uploads,
    latest_versions,
    rejected_uploads,
)
from tillbook.sources.schemas import LONG, SOURCE_TABLES, TICKET_CONTENT, schema
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SourceTables
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamingJob

_DEDUP_COLUMNS = list(dict.fromkeys([*TICKET, *TICKET_CONTENT.names]))


class TicketDeduplication(StreamingJob):
    """Appends ticket rows, deduplicated against the full history on every column except arrival time."""

    FEEDS = ("tickets",)

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        self.tickets = VersionedTable(
            self.spark, f"{folder}/tickets", TICKET_CONTENT, trunc_to_week("opendate")
        )

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["tickets"].filter(has_key()).select(*_DEDUP_COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, affected_weeks = self.tickets.stage(batch_df.distinct())
        existing_df = bloom_prefilter(
            self.tickets.read(affected_weeks), incoming_df, TICKET
        )
        new_df = join_nulls_equal(
            incoming_df, disable_broadcast(existing_df), _DEDUP_COLUMNS, "left_anti"
        )
        self.tickets.commit(new_df, position=batch_id)

    def read(self) -> DataFrame:
        return self.tickets.read()


class UploadUpsert(StreamingJob):
    """Upserts the latest valid version of each uploaded ticket and quarantines invalid uploads as raw text."""

    FEEDS = ("ticket_uploads",)

    def __init__(self, tables: SourceTables, folder: str):
        super().__init__(tables, folder)
        latest_schema = schema(SOURCE_TABLES["tickets"], uploadid=LONG, versions=LONG)
        self.latest = VersionedTable(
            self.spark, f"{folder}/latest", latest_schema, trunc_to_week("opendate")
        )
        self.quarantine = open_upload_quarantine(self.spark, folder)

    def select(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["ticket_uploads"]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads_df = materialize(batch_df, "batch")
        run_concurrently(
            self.spark,
            lambda: self._upsert(accepted_uploads(uploads_df), batch_id),
            lambda: self.quarantine.commit(
                rejected_uploads(uploads_df), position=batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.latest.read()

    def _upsert(self, valid_df: DataFrame, batch_id: int) -> None:
        incoming_df, affected_weeks = self.latest.stage(
            valid_df.withColumn("versions", F.lit(1))
        )
        merged_df = latest_versions(
            self.latest.read(affected_weeks).unionByName(incoming_df),
            [F.sum("versions").alias("versions")],
        )
        self.latest.commit(merged_df, replacing=affected_weeks, position=batch_id)
