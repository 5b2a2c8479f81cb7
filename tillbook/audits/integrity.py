"""Find, quarantine and count the source rows that settlement joins would silently drop or duplicate."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.keys import STORELESS_TICKET, TICKET, TICKET_SECOND
from tillbook.operators.relational import (
    allowing_skew_split,
    broadcast_if_small,
    count_rows,
    join_sparse,
    create_literal_df,
    union_all,
)
from tillbook.operators.sales import with_second
from tillbook.operators.tickets import has_key, is_sale
from tillbook.sources.schemas import SOURCE_TABLES, STRING, conform_to_schema, schema
from tillbook.sources.scratch import materialize, scratch_scope, sparing_disk
from tillbook.sources.stores import Store
from tillbook.sources.tables import SourceTables

_RULE_SCHEMA = schema(table_name=STRING, rule=STRING)


class _TableChecks(NamedTuple):
    """A table's rows enriched with join match information, and the failure condition for each rule."""

    rows: DataFrame
    rules: Mapping[str, Column]


def quarantine_failures(tables: SourceTables, quarantine: Store) -> DataFrame:
    """Write each failing row, once per violated `rule`, to a table of the same name in `quarantine`.

    Returns one row per rule with its table's row count and the number of rows quarantined.
    """
    with scratch_scope(), sparing_disk(tables.spark):
        table_checks = _build_checks(tables)
        failures = {
            name: _get_failed_rows(name, checks)
            for name, checks in table_checks.items()
        }
        map_concurrently(
            tables.spark, lambda name: quarantine.create(name, failures[name]), failures
        )
    rules = [
        (name, rule) for name, checks in table_checks.items() for rule in checks.rules
    ]
    checked_df = union_all(
        tables[name].select(F.lit(name).alias("table_name")) for name in table_checks
    )
    failed_df = union_all(quarantine.read(name, _RULE_SCHEMA) for name in table_checks)
    return (
        create_literal_df(tables.spark, _RULE_SCHEMA.names, rules)
        .join(count_rows(checked_df, ["table_name"], "row_count"), "table_name", "left")
        .join(
            count_rows(failed_df, _RULE_SCHEMA.names, "failed_rows"),
            _RULE_SCHEMA.names,
            "left",
        )
        .fillna(0)
    )


def _build_checks(tables: SourceTables) -> dict[str, _TableChecks]:
    invalid_keys = materialize(_find_invalid_ticket_keys(tables), "irregular")
    scans, payments, tickets = (
        join_sparse(df, invalid_keys, TICKET, "left")
        for df in (tables.ticketitems, tables.payments, tables.tickets)
    )
    is_unmatched = F.col("is_matched").isNull()

    def has_no_match(count_col: str) -> Column:
        return ~has_key() | (F.col(count_col) == 0)

    def build_orphan_check(df: DataFrame, join_keys: Sequence[str]) -> _TableChecks:
        ticket_keys = allowing_skew_split(
            with_second(tables.tickets).select(*join_keys).distinct()
        )
        return _TableChecks(
            _left_join_with_match_flag(df, ticket_keys), {"no_ticket": is_unmatched}
        )

    return {
        "ticketitems": _TableChecks(
            _left_join_with_match_flag(
                scans,
                broadcast_if_small(tables.measure_units.selectExpr("id AS measure")),
            ),
            {"no_ticket": has_no_match("ticket_rows"), "unknown_measure": is_unmatched},
        ),
        "payments": _TableChecks(
            _left_join_with_match_flag(
                payments,
                broadcast_if_small(tables.paymentmodes.selectExpr("id AS paymentmode")),
            ),
            {"no_ticket": has_no_match("ticket_rows"), "unknown_mode": is_unmatched},
        ),
        "tickets": _TableChecks(
            tickets,
            {
                "null_key": ~has_key(),
                "repeated_key": F.col("ticket_rows") > 1,
                "no_lines": is_sale() & has_no_match("scan_rows"),
                "no_payment": is_sale() & has_no_match("payment_rows"),
            },
        ),
        "discounts": build_orphan_check(with_second(tables.discounts), TICKET_SECOND),
        "sheets": build_orphan_check(tables.sheets, STORELESS_TICKET),
        "dispatchguide": build_orphan_check(tables.dispatchguide, STORELESS_TICKET),
    }


def _find_invalid_ticket_keys(tables: SourceTables) -> DataFrame:
    """Return the ticket keys that do not have exactly one ticket row, or have no scans or no payments.

    Only keys are shuffled, so the wide rows of the large tables only need to be joined to this small result.
    """
    source_dfs = {
        "ticket_rows": tables.tickets,
        "scan_rows": tables.ticketitems,
        "payment_rows": tables.payments,
    }
    return (
        union_all(
            df.filter(has_key()).select(*TICKET, F.lit(True).alias(name))
            for name, df in source_dfs.items()
        )
        .groupBy(*TICKET)
        .agg(*(F.count(name).alias(name) for name in source_dfs))
        .filter("ticket_rows != 1 OR scan_rows = 0 OR payment_rows = 0")
    )


def _left_join_with_match_flag(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return df.join(
        lookup_df.withColumn("is_matched", F.lit(True)), lookup_df.columns, "left"
    )


def _get_failed_rows(table_name: str, checks: _TableChecks) -> DataFrame:
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in checks.rules.items())
    )
    checked_df = checks.rows.withColumn("table_name", F.lit(table_name)).withColumn(
        "rule", F.explode(violations)
    )
    return conform_to_schema(
        checked_df.filter(F.col("rule").isNotNull()),
        schema(_RULE_SCHEMA, SOURCE_TABLES[table_name]),
    )
