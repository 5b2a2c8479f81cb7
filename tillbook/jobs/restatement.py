"""Restate the sales headers of settled closures that have late-arriving tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import trunc_to_week
from tillbook.keys import CLOSURE, REGISTER
from tillbook.operators.closures import (
    filter_closing_records,
    get_loaded_ids,
    filter_pending_closures,
    select_closures,
)
from tillbook.operators.registers import estimate_register_partitions
from tillbook.operators.relational import join_nulls_equal
from tillbook.operators.sales import sales_header
from tillbook.operators.tickets import (
    assign_closures,
    explode_closure_days,
    assign_documents_where,
)
from tillbook.parameters import Module, RunParameters
from tillbook.plans.settlement import Settlement, lines_of
from tillbook.sources.schemas import FACT_TABLES, TIMESTAMP, schema
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import SourceTables
from tillbook.sources.versioned import VersionedTable


class RestatableHeaders:
    """Stored sales headers, each with its `cutoff`: the arrival time up to which it includes tickets."""

    def __init__(
        self, spark: SparkSession, folder: str, parameters: RunParameters | None = None
    ):
        self.parameters = parameters or RunParameters.all_days(modules=[Module.SALES])
        header_schema = schema(FACT_TABLES["sales_header"], cutoff=TIMESTAMP)
        self.table = VersionedTable(
            spark, folder, header_schema, trunc_to_week("closed")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("cutoff")

    def settle(self, tables: SourceTables) -> None:
        """Insert headers for closure ids not yet stored, each as of the first arrival of its totals record."""
        join_keys = [*REGISTER, "closed"]
        cutoffs = (
            filter_closing_records(tables.pos_totals)
            .groupBy(*join_keys)
            .agg(F.min("received").alias("cutoff"))
        )
        pending_closures = filter_pending_closures(
            select_closures(tables.pos_totals, self.parameters),
            get_loaded_ids(self.table.read()),
        )
        with scratch_scope():
            closures = materialize(
                pending_closures.join(cutoffs, join_keys), "closures"
            )
            headers = _headers_at_cutoff(
                Settlement.incremental(tables, closures, self.parameters)
            )
            self.table.commit(join_nulls_equal(headers, closures, CLOSURE))

    def restate(self, tables: SourceTables) -> DataFrame:
        """Replace the headers of closures with tickets received after their cutoff, and return the changes.

        Only those closures are recomputed. Their cutoff advances, so a second call finds nothing to restate.
        """
        stored_headers = self.table.read()
        closure_days = explode_closure_days(
            stored_headers.select(*CLOSURE, "cutoff"), tables.tickets
        )
        stale_closures, weeks = self.table.stage(
            assign_closures(tables.tickets, closure_days, self.parameters.ticket_bounds)
            .filter(F.col("received") > F.col("cutoff"))
            .groupBy(*CLOSURE)
            .agg(F.count("*").alias("late_rows"), F.max("received").alias("cutoff"))
        )
        new_headers = Settlement.incremental(
            tables, stale_closures.select(*CLOSURE), self.parameters
        ).sales_header()
        restated = materialize(
            join_nulls_equal(new_headers, stale_closures, CLOSURE), "restated"
        )
        old_headers = self.table.read(weeks)
        if weeks:
            unchanged = join_nulls_equal(
                old_headers, stale_closures.select(*CLOSURE), CLOSURE, "left_anti"
            )
            self.table.commit(
                unchanged.unionByName(restated.drop("late_rows")), replacing=weeks
            )
        changes = join_nulls_equal(
            old_headers.selectExpr(
                *CLOSURE,
                "cutoff",
                "grossamounttotal AS gross_before",
                "taxamounttotal AS tax_before"
            ),
            restated.selectExpr(
                *CLOSURE,
                "late_rows",
                "grossamounttotal AS gross_after",
                "taxamounttotal AS tax_after"
            ),
            CLOSURE,
        )
        return changes.select(
            *CLOSURE,
            "cutoff",
            "late_rows",
            "gross_before",
            "gross_after",
            "tax_before",
            "tax_after"
        )


def _headers_at_cutoff(settlement: Settlement) -> DataFrame:
    """Compute the sales headers, excluding tickets received after their closure's `cutoff`."""
    tickets = settlement.tables.tickets
    bounds = settlement.parameters.ticket_bounds
    is_on_time = F.col("received") <= F.col("cutoff")
    documents = assign_documents_where(
        tickets,
        settlement.days,
        bounds,
        is_on_time,
        estimate_register_partitions(tickets),
    )
    lines = lines_of(documents.drop("document"), settlement.tables)
    return sales_header(settlement.closures, lines, settlement.parameters.vat_rate)
