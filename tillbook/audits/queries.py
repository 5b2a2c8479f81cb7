"""Queries that run each audit on a directory of source tables."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook import codes
from tillbook.audits import closures, guides, tickets, vat
from tillbook.audits.integrity import quarantine_failures
from tillbook.operators.cancellations import (
    match_cancellations,
    get_sales_and_cancellations,
)
from tillbook.operators.closures import build_closure_ranges
from tillbook.plans.profiles import FactTables, Profile
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import materialize, create_scratch_folder
from tillbook.sources.stores import FileStore
from tillbook.sources.tables import SourceTables


def monthly_vat_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each store's monthly VAT on receipts and invoices."""
    return vat.build_vat_book(Settlement.of_folder(spark, source_dir).sales_header())


def vat_rate_comparison(
    spark: SparkSession,
    source_dir: str,
    vat_rates: Iterable[Decimal] = (codes.VAT_RATE, Decimal("0.20")),
) -> DataFrame:
    """Compare each store's tax at the standard VAT rate and an alternative rate."""
    return vat.compute_tax_at_rates(Settlement.of_folder(spark, source_dir), vat_rates)


def discount_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find discounts that settlement drops or duplicates."""
    return tickets.find_misapplied_discounts(SourceTables.in_folder(spark, source_dir))


def cancellation_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each cancellation to the sale it most likely reverses."""
    tables = SourceTables.in_folder(spark, source_dir)
    return match_cancellations(
        get_sales_and_cancellations(tables.tickets, tables.ticketitems)
    )


def unsettled_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tickets that match no closure and so are never loaded into the warehouse."""
    settlement = Settlement.of_folder(spark, source_dir).share()
    return tickets.find_unmatched_tickets(settlement.tables.tickets, settlement.days)


def double_settled_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tickets that match multiple closures and so are loaded into the warehouse more than once."""
    settlement = Settlement.of_folder(spark, source_dir)
    return tickets.find_multi_closure_tickets(
        settlement.tables.tickets, settlement.days
    )


def deposit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find deposits with a missing key, slip number or amount, a reused slip number, or duplicate rows."""
    return tickets.find_deposit_issues(
        SourceTables.in_folder(spark, source_dir).tickets
    )


def ticket_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each closure's ticket number sequence."""
    return tickets.find_number_gaps(
        Settlement.of_folder(spark, source_dir).share().held_tickets
    )


def reused_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find document numbers that a store issued for more than one sale."""
    return tickets.find_reused_document_numbers(
        SourceTables.in_folder(spark, source_dir).tickets
    )


def ticket_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ticket ingestion latency per store, to help schedule the load safely."""
    return tickets.compute_arrival_delays(
        SourceTables.in_folder(spark, source_dir).tickets
    )


def closure_sequence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check closures for skipped Z numbers, counter resets, invalid timestamps, overlaps and duplicate IDs."""
    totals = SourceTables.in_folder(spark, source_dir).pos_totals
    return closures.find_sequence_errors(
        materialize(build_closure_ranges(totals), "closures")
    )


def days_without_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find date ranges in which a register issued tickets but has no closure."""
    settlement = Settlement.of_folder(spark, source_dir)
    return closures.find_unclosed_periods(settlement.tables.tickets, settlement.days)


def ledger_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ledger entries that are duplicated, have no date, or no longer match exactly one closure."""
    tables = SourceTables.in_folder(spark, source_dir)
    return closures.find_ledger_issues(
        tables.closure_ledger, build_closure_ranges(tables.pos_totals)
    )


def closure_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find closures whose sales are outliers for their register."""
    return closures.find_sales_outliers(
        Settlement.of_folder(spark, source_dir).sales_header()
    )


def guide_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dispatch guides that settlement joins drop or duplicate."""
    tables = SourceTables.in_folder(spark, source_dir)
    return guides.find_join_issues(
        tables.tickets, tables.ticketitems, tables.sheets, tables.dispatchguide
    )


def guide_address_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the most likely store for each unmatched transfer address."""
    tables = SourceTables.in_folder(spark, source_dir)
    return guides.suggest_stores(tables.dispatchguide, tables.addresses)


def source_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that violate each integrity rule and quarantine them in scratch space."""
    quarantine = FileStore(spark, create_scratch_folder(spark, "quarantine"))
    return quarantine_failures(SourceTables.in_folder(spark, source_dir), quarantine)
