"""Queries for each settlement step and output over a full source directory, at the standard VAT rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.identifiers import line_code, ticket_code
from tillbook.functions.money import cast_amounts, or_zero
from tillbook.keys import CLOSURE, TICKET_COLUMNS
from tillbook.operators import closures
from tillbook.operators.relational import count_rows, join_nulls_equal, explode_copies
from tillbook.operators.sales import with_measure
from tillbook.operators.tenders import drop_net_zero_rounding
from tillbook.operators.tickets import build_sale_documents, within_bounds
from tillbook.parameters import Bounds, Module, RunParameters
from tillbook.plans.profiles import FactTables, Profile
from tillbook.plans.settlement import Settlement, lines_of
from tillbook.sources.tables import SourceTables


def closure_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every register closure with its id and ticket number range."""
    return closures.build_closure_ranges(
        SourceTables.in_folder(spark, source_dir).pos_totals
    )


def pending_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ledger rows that the next load would insert."""
    tables = SourceTables.in_folder(spark, source_dir)
    loaded_ids = closures.get_loaded_ids(tables.closure_ledger)
    return closures.to_ledger_rows(
        closures.filter_pending_closures(
            closures.build_closure_ranges(tables.pos_totals), loaded_ids
        )
    )


def loaded_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the closures that the next load would skip because their id is already in the ledger."""
    tables = SourceTables.in_folder(spark, source_dir)
    loaded_ids = closures.get_loaded_ids(tables.closure_ledger)
    return closures.filter_loaded_closures(
        closures.build_closure_ranges(tables.pos_totals), loaded_ids
    )


def load_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the closures that a daily load would find, skip and process, per store and day."""
    tables = SourceTables.in_folder(spark, source_dir)
    return closures.compute_daily_run_counts(
        closures.build_closure_ranges(tables.pos_totals), tables.closure_ledger
    )


def ticket_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each ticket to every closure that contains it; `strictly_inside` is the boundary rule for guides."""
    return Settlement.of_folder(spark, source_dir).held_tickets.select(
        *CLOSURE,
        "ticketnumber",
        "opendate",
        "documenttype",
        "invoicetype",
        within_bounds(Bounds.EXCLUSIVE).alias("strictly_inside"),
    )


def netted_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sale lines of all receipts and invoices, including those not assigned to a closure."""
    tables = SourceTables.in_folder(spark, source_dir)
    lines = lines_of(
        build_sale_documents(tables.tickets).withColumn("code", ticket_code()), tables
    )
    return cast_amounts(with_measure(lines, tables.measure_units)).select(
        *TICKET_COLUMNS,
        "document",
        "documenttype",
        "invoicetype",
        "item",
        "description",
        "unitamount",
        "idmeasure",
        "descripcion",
        "decimals",
        "umquantity",
        "amount",
        "discountamount",
        line_code("code").alias("thecode"),
    )


def sales_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross sales, net sales and VAT per closure, split by receipt and invoice."""
    return Settlement.of_folder(spark, source_dir).sales_header()


def sales_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantity, sales, discount and VAT per closure and item."""
    return Settlement.of_folder(spark, source_dir).sales_detail()


def item_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average prices and discount per closure and item."""
    return Settlement.of_folder(spark, source_dir).item_prices()


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment totals per closure, payment mode, card type and invoice type."""
    return Settlement.of_folder(spark, source_dir).payment_totals()


def rounding_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cash rounding per closure and invoice type, represented as a payment mode."""
    return Settlement.of_folder(spark, source_dir).rounding_totals()


def report_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report's tender table: payments and nonzero cash rounding totals."""
    settlement = Settlement.of_folder(spark, source_dir).share("documents")
    return settlement.payment_totals().unionByName(
        drop_net_zero_rounding(settlement.rounding_totals())
    )


def load_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the load's tender table: payments and all cash rounding for closures with sales and payments."""
    parameters = RunParameters.all_days(
        modules=[Module.SALES, Module.PAYMENTS, Module.ROUNDING]
    )
    settlement = Settlement.of(SourceTables.in_folder(spark, source_dir), parameters)
    return FactTables(settlement, Profile.LOAD, only=["tenders"])["tenders"]


def closure_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cash deposits for each closure."""
    return Settlement.of_folder(spark, source_dir).deposits()


def guide_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every dispatch guide item scan with its printed guide number and destination store."""
    return explode_copies(Settlement.of_folder(spark, source_dir).guide_lines())


def guide_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dispatch guides for each closure, with number, time and destination store."""
    return Settlement.of_folder(spark, source_dir).guide_header()


def guide_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantity, amount and VAT per dispatch guide and item."""
    return Settlement.of_folder(spark, source_dir).share("guide_items").guide_detail()


def module_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each closure's first failed gate and excluded guide count for a load of all modules."""
    settlement = Settlement.of_folder(spark, source_dir).share("documents")
    guide_counts = count_rows(settlement.guide_header(), CLOSURE, "lost_guides")
    excluded_count = F.when(F.col("stopped_at").isNotNull(), F.col("lost_guides"))
    return join_nulls_equal(
        settlement.verdicts, guide_counts, CLOSURE, "left"
    ).withColumn("lost_guides", or_zero(excluded_count))
