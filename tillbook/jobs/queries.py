"""Run each job end to end on a folder of source tables, writing to scratch space.

Each function returns the job's output, or control totals computed from it, so it can be used for a dry run on real
data without touching a real warehouse.
"""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.concurrency import map_concurrently
from tillbook.functions.clock import earliest_day, latest_day
from tillbook.jobs.controls import (
    build_closure_inventory,
    compute_control_totals,
    compute_document_totals,
    count_sent_rows,
    diff_tables,
)
from tillbook.jobs.daily_sales import DailyItemSales
from tillbook.jobs.price_history import PriceHistory, compute_daily_prices
from tillbook.jobs.restatement import RestatableHeaders
from tillbook.jobs.supplements import Supplements
from tillbook.jobs.uploads import CurrentTickets, UploadIngestion
from tillbook.operators.relational import union_all
from tillbook.operators.scans import sold_scans
from tillbook.parameters import Module, RunParameters
from tillbook.sources.schemas import (
    FACT_TABLES,
    POS_TABLES,
    WAREHOUSE_TABLES,
    conform_to_schema,
    create_empty_df,
)
from tillbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
    sparing_disk,
)
from tillbook.sources.stores import FileStore, Store
from tillbook.sources.tables import SourceTables

# One month of sales and guides for one register, then a full year of deposits, rounding and payments.
EXAMPLE_RUNS = (
    RunParameters(
        modules=[Module.GUIDES, Module.SALES],
        stores=[101],
        register=1,
        first_day="20240201",
        last_day="20240229",
    ),
    RunParameters(
        modules=[Module.DEPOSITS, Module.ROUNDING, Module.PAYMENTS],
        first_day="20240101",
        last_day="20241231",
    ),
)

# A backfill of most of the history, then a one-day increment, then the remaining data.
EXAMPLE_CUTOFFS = (date(2024, 2, 23), date(2024, 2, 24), None)


def unsettled_sales_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Book unmatched sales to their register's next closure and return the supplement totals per closure."""
    supplements = Supplements(spark, create_scratch_folder(spark, "supplements"))
    supplements.book(SourceTables.in_folder(spark, source_dir))
    return supplements.totals.read()


def late_ticket_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the headers as originally settled, restate them, and return the closures with late-arriving tickets."""
    tables = SourceTables.in_folder(spark, source_dir)
    headers = RestatableHeaders(spark, create_scratch_folder(spark, "headers"))
    headers.settle(tables)
    return headers.restate(tables)


def typed_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split uploads into accepted and quarantined rows, and return them all, typed, with any rejection reason."""
    ingestion = UploadIngestion(spark, create_scratch_folder(spark, "uploads"))
    ingestion.receive(SourceTables.in_folder(spark, source_dir).ticket_uploads)
    return ingestion.read()


def ticket_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the table of current tickets and upsert the uploads into it."""
    tables = SourceTables.in_folder(spark, source_dir)
    current_tickets = CurrentTickets(spark, create_scratch_folder(spark, "tickets"))
    current_tickets.rebuild(tables.tickets)
    current_tickets.merge(tables.ticket_uploads)
    return current_tickets.read()


def daily_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populate the table of daily sales by store and item."""
    daily_sales = DailyItemSales(spark, create_scratch_folder(spark, "daily-sales"))
    daily_sales.refresh(
        SourceTables.in_folder(spark, source_dir), RunParameters.all_days()
    )
    return daily_sales.read()


def item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the price history from the first half of the date range, then merge the second half into it."""
    tables = SourceTables.in_folder(spark, source_dir)
    history = PriceHistory(spark, create_scratch_folder(spark, "price-history"))
    prices, date_range = materialize_with_metrics(
        compute_daily_prices(sold_scans(tables.ticketitems, tables.tickets)),
        "prices",
        first=earliest_day("day"),
        last=latest_day("day"),
    )
    history.merge(
        prices, through=date_range.first + (date_range.last - date_range.first) // 2
    )
    history.merge(prices, through=date_range.last)
    return history.read()


def _create_empty_store(spark: SparkSession) -> Store:
    store = FileStore(spark, create_scratch_folder(spark, "tables"))
    map_concurrently(
        spark,
        lambda name: store.create(name, create_empty_df(spark, WAREHOUSE_TABLES[name])),
        WAREHOUSE_TABLES,
    )
    return store
