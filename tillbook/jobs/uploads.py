"""Ingest the tickets that stores upload as text, and maintain one current row per ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.clock import trunc_to_month, trunc_to_week
from tillbook.keys import TICKET
from tillbook.operators.relational import union_all
from tillbook.operators.tickets import has_key
from tillbook.operators.uploads import (
    ACCEPTED,
    REJECTED,
    accepted_uploads,
    latest_versions,
    rejected_uploads,
    type_uploads,
)
from tillbook.sources.schemas import BOOLEAN, LONG, SOURCE_TABLES, schema
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.versioned import VersionedTable

_CURRENT_TICKETS_SCHEMA = schema(
    SOURCE_TABLES["tickets"], uploadid=LONG, in_source=BOOLEAN
)


class UploadIngestion:
    """Routes valid uploads to a typed `accepted` table and the rest, as raw text, to a `quarantine` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.accepted = VersionedTable(
            spark, f"{folder}/accepted", ACCEPTED, trunc_to_week("received")
        )
        self.quarantine = open_upload_quarantine(spark, folder)

    def receive(self, uploads: DataFrame) -> None:
        """Insert new uploads, skipping those already stored."""
        run_concurrently(
            self.spark,
            lambda: _insert_new_uploads(self.accepted, accepted_uploads(uploads)),
            lambda: _insert_new_uploads(self.quarantine, rejected_uploads(uploads)),
        )

    def read(self) -> DataFrame:
        """Return all stored uploads, typed where possible. `bad_column` is null for accepted uploads."""
        return union_all([self.accepted.read(), type_uploads(self.quarantine.read())])


class CurrentTickets:
    """The latest version of every ticket, whether it came from the source or from an upload."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = VersionedTable(
            spark,
            f"{folder}/current",
            _CURRENT_TICKETS_SCHEMA,
            trunc_to_week("opendate"),
        )
        self.keyless = VersionedTable(
            spark,
            f"{folder}/keyless",
            SOURCE_TABLES["tickets"],
            trunc_to_month("received"),
        )
        self.quarantine = open_upload_quarantine(spark, folder)

    def read(self) -> DataFrame:
        """Return the current tickets with their upsert `outcome`: `inserted`, `updated` or `kept`."""
        outcome = F.when(~F.col("in_source"), "inserted").when(
            F.col("uploadid").isNotNull(), "updated"
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome.otherwise("kept"))
            .drop("in_source")
        )

    def rebuild(self, tickets: DataFrame) -> None:
        """Fully refresh the table from the source tickets. Tickets with a null key column go to `keyless`."""
        versions = tickets.filter(has_key()).withColumn(
            "uploadid", F.lit(None).cast("long")
        )
        current = latest_versions(versions).withColumn("in_source", F.lit(True))
        run_concurrently(
            self.spark,
            lambda: self.table.commit(current, replacing=self.table.periods()),
            lambda: self.keyless.commit(
                tickets.filter(~has_key()), replacing=self.keyless.periods()
            ),
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert raw uploads, in any order and batching. Only weekly partitions that change are rewritten."""
        run_concurrently(
            self.spark,
            lambda: self._merge_accepted(accepted_uploads(uploads)),
            lambda: _insert_new_uploads(self.quarantine, rejected_uploads(uploads)),
        )

    def _merge_accepted(self, accepted: DataFrame) -> None:
        with scratch_scope():
            incoming, weeks = self.table.stage(
                accepted.withColumn("in_source", F.lit(False))
            )
            matched = self.table.read(weeks).join(incoming, TICKET, "left_semi")
            latest = latest_versions(
                union_all(
                    [matched.withColumn("stored_upload", F.col("uploadid")), incoming]
                ),
                [
                    F.bool_or("in_source").alias("in_source"),
                    F.max("stored_upload").alias("stored_upload"),
                ],
            )
            changes, weeks = self.table.stage(
                latest.filter("uploadid IS DISTINCT FROM stored_upload")
            )
            if weeks:
                unchanged = self.table.read(weeks).join(changes, TICKET, "left_anti")
                self.table.commit(union_all([unchanged, changes]), replacing=weeks)


def open_upload_quarantine(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of rejected uploads under a job's folder."""
    return VersionedTable(
        spark, f"{folder}/quarantine", REJECTED, trunc_to_month("received")
    )


def _insert_new_uploads(table: VersionedTable, uploads: DataFrame) -> None:
    with scratch_scope():
        incoming, partitions = table.stage(uploads)
        table.commit(incoming.join(table.read(partitions), "uploadid", "left_anti"))
