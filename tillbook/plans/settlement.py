"""Build the settlement of a set of closures as a single DAG of query plans.

    closures ─ days ─┬─ documents ─┬─ sale_lines ─── sales_header, sales_detail, item_prices
                     │             ├─ paid ───────── payment_totals
                     │             ├──────────────── rounding_totals
                     │             └─ held_guides ─┬─ guide_header
                     │                             ├─ guide_scans ─ guide_lines
                     │                             └─ guide_items ─ guide_detail
                     └─ held_tickets ─ deposit_tickets ─ deposits

All closures are settled together, so the number of table scans is independent of the closure count. Once `all_lines`
is materialized, `sale_lines` and `guide_items` both reuse that single pass over the largest table. Before a large table
is shuffled, its rows are counted per register to check whether each register fits in one task (`operators.registers`).
"""

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial
from threading import Lock
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions.clock import to_day, earliest_day, latest_day
from tillbook.keys import CLOSURE, STORELESS_TICKET, TICKET
from tillbook.operators import gates, guides, sales, tenders
from tillbook.operators.closures import (
    filter_closing_records,
    is_selected_register,
    select_closures,
)
from tillbook.operators.registers import estimate_register_partitions
from tillbook.operators.relational import bloom_prefilter
from tillbook.operators.tickets import (
    assign_closures,
    explode_closure_days,
    assign_documents,
    is_deposit,
    is_fiscal,
    is_guide,
    is_sale,
    on_register_days,
    filter_documents_with_scans,
)
from tillbook.parameters import Module, RunParameters
from tillbook.sources.scratch import materialize, sparing_disk
from tillbook.sources.tables import ReadRange, SourceTables

Step = Literal[
    "days",
    "documents",
    "deposit_tickets",
    "all_lines",
    "sale_lines",
    "line_values",
    "selling_closures",
    "paid",
    "guide_scans",
    "guide_items",
    "verdicts",
]
# Steps whose materialized rows are aggregated by closure and item.
_ITEM_STEPS: set[Step] = {"all_lines", "sale_lines", "line_values"}

# The sales-only and guide-only columns of `all_lines`.
_SALES_COLUMNS = (
    "description",
    "unitamount",
    "measure",
    "umquantity",
    "amount",
    "discountamount",
    "is_sole",
)
_GUIDE_COLUMNS = ("opendate", "ticketnumber", *guides.ITEM_SUMS)

# A session opened more than this many days before its closing day widens the read range for its own register only.
_TYPICAL_SESSION_DAYS = 1

# The source tables that each module reads, in addition to `pos_totals`.
_MODULE_SOURCES = {
    Module.SALES: ("tickets", "ticketitems", "measure_units", "discounts"),
    Module.PAYMENTS: ("tickets", "payments", "paymentmodes"),
    Module.ROUNDING: ("tickets",),
    Module.DEPOSITS: ("tickets",),
    Module.GUIDES: ("tickets", "ticketitems", "sheets", "dispatchguide", "addresses"),
}


class Settlement:
    """Lazy plans for every step and output of settling `closures`, with no gates applied.

    A single output runs as one plan, which computes the closures while reading the large tables. Before requesting
    multiple outputs, call `share` to materialize their common steps.
    """

    def __init__(
        self,
        tables: SourceTables,
        closures: DataFrame,
        parameters: RunParameters,
        sessions: DataFrame | None = None,
    ):
        self.tables = tables.extracted(get_source_table_names(parameters.modules))
        self.parameters = parameters
        self.closures = closures
        self.days = explode_closure_days(closures, self.tables.tickets, sessions)
        self._shared: set[Step] = set()
        self._sharing = {step: Lock() for step in get_args(Step)}

    @classmethod
    def of(cls, tables: SourceTables, parameters: RunParameters | None = None) -> Self:
        """Create a settlement for the closures selected by `parameters`, or for all closures by default."""
        parameters = parameters or RunParameters.all_days()
        totals = read_totals(tables, parameters)
        closures = select_closures(totals, parameters)
        if parameters.covers_everything:
            return cls(tables, closures, parameters, filter_closing_records(totals))
        return cls.incremental(tables, materialize(closures, "closures"), parameters)

    @classmethod
    def of_folder(cls, spark: SparkSession, source_dir: str) -> Self:
        """Create a settlement for all closures in a source directory."""
        return cls.of(SourceTables.in_folder(spark, source_dir))

    @classmethod
    def incremental(
        cls, tables: SourceTables, closures: DataFrame, parameters: RunParameters
    ) -> Self:
        """Create a settlement whose cost scales with the given closures rather than the full history.

        Table scans are limited to the closures' sessions, which can start before the run's first day. The
        closures are read twice, so pass a table or a materialized result.
        """
        settlement = cls(
            tables.restricted(_get_read_ranges(closures, parameters)),
            closures,
            parameters,
        ).share()
        settlement.tables = settlement.tables.mapped(
            partial(on_register_days, days=settlement.days), having=TICKET
        )
        return settlement

    def share(self, *steps: Step) -> Self:
        """Materialize the closures and their days, then the given steps concurrently, for reuse by later outputs."""

        def materialize_step(step: Step) -> None:
            with self._sharing[step]:
                if step not in self._shared:
                    df = getattr(self, step)
                    if (
                        step in _ITEM_STEPS
                        and "is_sole" not in df.columns
                        and self._line_tasks
                    ):
                        df = sales.flag_sole_lines(df)
                    setattr(self, step, materialize(df, step))
                    self._shared.add(step)

        with sparing_disk(self.tables.spark):
            materialize_step("days")
            self.closures = self.days.filter("is_first_day").select(
                *self.closures.columns
            )
            map_concurrently(self.tables.spark, materialize_step, steps)
        return self

    @cached_property
    def held_tickets(self) -> DataFrame:
        return assign_closures(
            self.tables.tickets, self.days, self.parameters.ticket_bounds
        )

    @cached_property
    def documents(self) -> DataFrame:
        tickets = self.tables.tickets
        return assign_documents(
            tickets,
            self.days,
            self.parameters.ticket_bounds,
            estimate_register_partitions(tickets),
        )

    @cached_property
    def deposit_tickets(self) -> DataFrame:
        return self.held_tickets.filter(is_deposit())

    @cached_property
    def all_lines(self) -> DataFrame:
        """Receipt, invoice and guide lines, with the aggregates needed by both the sales and guide outputs."""
        tables = self.tables
        aggregates = guides.item_aggregates(self.parameters.vat_rate)
        documents = self.documents.filter(is_fiscal() | is_guide()).drop("document")
        lines = sales.build_document_lines(
            tables.ticketitems,
            tables.discounts,
            documents,
            self._line_tasks,
            aggregates,
        )
        # Null out the guide columns on non-guide lines, since nulls take no space when materialized.
        lines = lines.withColumns(
            {name: F.when(is_guide(), F.col(name)) for name in _GUIDE_COLUMNS}
        )
        return sales.filter_known_measures(
            lines, tables.measure_units, exempt=is_guide()
        ).drop("second")

    @cached_property
    def sale_lines(self) -> DataFrame:
        if "all_lines" in self._shared:
            return self.all_lines.filter(is_fiscal()).drop(*_GUIDE_COLUMNS)
        # Document columns are packed for the shuffle, so Spark cannot prune the unused document number.
        return _build_lines(
            self.documents.drop("document"), self.tables, self._line_tasks
        )

    @cached_property
    def line_values(self) -> DataFrame:
        """The `sale_lines` columns used by the header and detail. Omitting ticket and price greatly reduces storage."""
        dimensions = ["documenttype", "invoicetype", "item", "description"]
        return self.sale_lines.select(
            *CLOSURE, *dimensions, "umquantity", "amount", "discountamount"
        )

    @cached_property
    def selling_closures(self) -> DataFrame:
        return self.sale_lines.filter(is_sale()).select(*CLOSURE).distinct()

    @cached_property
    def paid(self) -> DataFrame:
        payments = self.tables.payments
        return tenders.aggregate_closure_payments(
            self.documents,
            payments,
            estimate_register_partitions(payments, self.tables.tickets),
        )

    @cached_property
    def held_guides(self) -> DataFrame:
        return self._with_records(self.documents)

    @cached_property
    def guide_scans(self) -> DataFrame:
        return guides.guide_scans(self.held_guides, self._likely_guide_scans())

    @cached_property
    def guide_items(self) -> DataFrame:
        if "all_lines" in self._shared:
            return self._with_records(self.all_lines.drop(*_SALES_COLUMNS))
        return guides.guide_items(
            self.held_guides, self._likely_guide_scans(), self.parameters.vat_rate
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """Gate results per closure for the selected modules."""
        builders = {
            Module.SALES: self._sold,
            Module.PAYMENTS: self.payment_totals,
            Module.DEPOSITS: self.deposits,
        }
        gate_inputs = {
            module: build()
            for module, build in builders.items()
            if module in self.parameters.modules
        }
        return gates.evaluate_gates(self.closures, gate_inputs)

    def sales_header(self) -> DataFrame:
        return sales.sales_header(
            self.closures, self.sale_lines, self.parameters.vat_rate
        )

    def sales_detail(self) -> DataFrame:
        lines = self.line_values if "line_values" in self._shared else self.sale_lines
        return sales.sales_detail(lines, self.parameters.vat_rate)

    def item_prices(self) -> DataFrame:
        return sales.item_prices(
            self.sale_lines, self.tables.measure_units, self.parameters.vat_rate
        )

    def payment_totals(self) -> DataFrame:
        return tenders.payment_totals(
            self.paid,
            self.tables.paymentmodes,
            self.parameters.vat_rate,
            self.parameters.excluded_modes,
        )

    def rounding_totals(self) -> DataFrame:
        return tenders.rounding_totals(self.documents)

    def deposits(self) -> DataFrame:
        return tenders.deposits(self.deposit_tickets)

    def guide_lines(self) -> DataFrame:
        """Return guide item scans with their destination; each row represents `copies` scans."""
        return self.with_destinations(self.guide_scans)

    def guide_header(self) -> DataFrame:
        return guides.guide_header(
            self.with_destinations(
                filter_documents_with_scans(
                    self.held_guides, self._likely_guide_scans()
                )
            )
        )

    def guide_detail(self) -> DataFrame:
        return guides.guide_detail(self.with_destinations(self.guide_items))

    def with_destinations(self, guide_df: DataFrame) -> DataFrame:
        return guides.resolve_destinations(
            guide_df, self.tables.addresses, self.parameters.transfer_patents
        )

    @cached_property
    def _line_tasks(self) -> int | None:
        return _estimate_line_partitions(self.tables)

    def _with_records(self, df: DataFrame) -> DataFrame:
        return guides.join_delivery_records(
            df,
            self.tables.sheets,
            self.tables.dispatchguide,
            self.parameters.guide_bounds,
        )

    def _likely_guide_scans(self) -> DataFrame:
        return bloom_prefilter(
            self.tables.ticketitems, self.tables.dispatchguide, STORELESS_TICKET
        )

    def _sold(self) -> DataFrame:
        """Return rows identifying closures with a sale line, from a materialized step or else from the documents."""
        if "selling_closures" in self._shared:
            return self.selling_closures
        if self._shared & {"sale_lines", "all_lines"}:
            return self.sale_lines.filter(is_sale())
        return sales.filter_sales_with_lines(
            self.documents, self.tables.ticketitems, self.tables.measure_units
        )


def read_totals(tables: SourceTables, parameters: RunParameters) -> DataFrame:
    """Read `pos_totals` for `select_closures`, minimizing the data fetched from a live database.

    For a bounded date range, the closure search fetches and materializes the rows it needs. For an unbounded
    range, the rows for the selected registers are extracted once.
    """
    filtered_tables = tables.filtered(
        "pos_totals", is_selected_register(parameters.stores, parameters.register)
    )
    if parameters.closing_days == (date.min, date.max):
        filtered_tables = filtered_tables.extracted(["pos_totals"])
    return filtered_tables.pos_totals


def get_source_table_names(modules: Iterable[Module]) -> list[str]:
    """Return the names of the source tables that the given modules read, excluding `pos_totals`."""
    return list(
        dict.fromkeys(name for module in modules for name in _MODULE_SOURCES[module])
    )


def lines_of(documents: DataFrame, tables: SourceTables) -> DataFrame:
    """Build sale lines for the receipts and invoices in a `build_sale_documents` result."""
    return _build_lines(documents, tables, _estimate_line_partitions(tables))


def _build_lines(
    documents: DataFrame, tables: SourceTables, num_partitions: int | None
) -> DataFrame:
    scans = sales.filter_known_measures(tables.ticketitems, tables.measure_units)
    return sales.build_document_lines(
        scans, tables.discounts, documents.filter(is_fiscal()), num_partitions
    )


def _estimate_line_partitions(tables: SourceTables) -> int | None:
    return estimate_register_partitions(
        tables.ticketitems, tables.discounts, tables.tickets
    )


def _get_read_ranges(closures: DataFrame, parameters: RunParameters) -> list[ReadRange]:
    """Return one read range for typical sessions, plus one per store whose long sessions extend beyond it."""
    is_long = F.datediff(to_day("closed"), to_day("opened")) > _TYPICAL_SESSION_DAYS
    ranges_df = closures.groupBy(F.when(is_long, F.col("localid")).alias("store")).agg(
        earliest_day("opened"),
        latest_day("closed"),
        F.sort_array(F.collect_set(F.when(is_long, F.col("pos")))),
    )
    ranges = {
        store: ReadRange(first, last, [store], registers)
        for store, first, last, registers in ranges_df.collect()
    }
    if None not in ranges:
        return list(ranges.values())
    registers = None if parameters.register is None else [parameters.register]
    base_range = ranges.pop(None)._replace(
        stores=parameters.stores, registers=registers
    )
    extra_ranges = [
        r
        for r in ranges.values()
        if r.first_day < base_range.first_day or r.last_day > base_range.last_day
    ]
    return [base_range, *extra_ranges]
