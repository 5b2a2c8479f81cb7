"""Run the batch jobs and built-in queries from the command line, directly or with `spark-submit`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from tillbook import codes
from tillbook.jobs.compaction import FILE_BYTES, Compactor
from tillbook.jobs.load import Target, backfill, load
from tillbook.jobs.outbox import Outbox
from tillbook.jobs.refresh import Refresher
from tillbook.jobs.reload import reload_corrected
from tillbook.jobs.repair import repair_withheld
from tillbook.jobs.report import export_report
from tillbook.jobs.snapshot import take_snapshot
from tillbook.jobs.supplements import Supplements
from tillbook.jobs.verification import verify
from tillbook.operators.uploads import corrections
from tillbook.parameters import Module, RunParameters, parse_day
from tillbook.plans.settlement import get_source_table_names
from tillbook.queries import PACKAGES, discover_queries
from tillbook.session import build_session
from tillbook.sources.exports import FORMAT_OPTIONS
from tillbook.sources.plain_warehouse import PlainWarehouse
from tillbook.sources.stores import CatalogStore, FileStore, JdbcStore, Store
from tillbook.sources.tables import SourceTables
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger("tillbook")

_STORE_HELP = "a folder of Parquet tables, catalog:<database> or a JDBC URL"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    run_options = {
        field.name: getattr(arguments, field.name)
        for field in fields(RunParameters)
        if field.name in arguments
    }
    try:
        arguments.parameters = RunParameters(**run_options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    arguments.command(arguments)


def open_store(spark: SparkSession, role: str, location: str) -> Store:
    """Open the store at `location`: a JDBC URL, `catalog:<database>` or a directory.

    Options are read from `spark.tillbook.<role>.*`, which keeps secrets off the command line. Catalogs accept
    `buckets`; databases accept `table.<name>`, `range.<column>`, `staging_prefix` and JDBC options such as
    `user` and `password`.
    """
    prefix = f"spark.tillbook.{role}."
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if location.startswith("catalog:"):
        buckets = int(settings["buckets"]) if "buckets" in settings else None
        return CatalogStore(spark, location.removeprefix("catalog:"), buckets=buckets)
    if not location.startswith("jdbc:"):
        return FileStore(spark, location)

    def pop_settings(group: str) -> dict[str, str]:
        return {
            key.removeprefix(group): settings.pop(key)
            for key in list(settings)
            if key.startswith(group)
        }

    table_names = pop_settings("table.")
    ranges = {
        column: tuple(map(int, bounds.split(",")))
        for column, bounds in pop_settings("range.").items()
    }
    staging_prefix = settings.pop("staging_prefix", JdbcStore.staging_prefix)
    return JdbcStore(
        spark,
        location,
        settings,
        table_names,
        ranges=ranges,
        staging_prefix=staging_prefix,
    )


def _load(arguments: Namespace) -> None:
    """Append closures that are not yet in the ledger to the warehouse."""
    load(
        _open_source_tables(arguments),
        _open_load_target(arguments),
        arguments.parameters,
        arguments.gates,
    )


def _backfill(arguments: Namespace) -> None:
    """Backfill a date range, one month per run."""
    backfill(
        _open_source_tables(arguments),
        _open_load_target(arguments),
        arguments.parameters,
        arguments.gates,
    )


def _reload(arguments: Namespace) -> None:
    """Reload closures affected by corrections in the source's ticket_uploads table."""
    tables = _open_source_tables(arguments)
    corrections_df = corrections(tables.tickets, tables.ticket_uploads)
    run_id = reload_corrected(
        tables,
        corrections_df,
        _open_load_target(arguments),
        arguments.parameters,
        arguments.gates,
    )
    log.info("reload: %s", run_id or "nothing changed")


def _refresh(arguments: Namespace) -> None:
    """Insert, update and delete closures affected by newly received totals and tickets."""
    refresher = Refresher(
        _open_load_target(arguments),
        arguments.positions,
        arguments.parameters,
        arguments.gates,
    )
    result = refresher.run(_open_source_tables(arguments), arguments.cutoff)
    log.info("closures: %d examined, %d changed", result.examined, result.changed)


def _verify(arguments: Namespace) -> None:
    """Compare the warehouse with the source. Exit with status 1 if closures differ and were not repaired."""
    options = {
        "mend": arguments.mend,
        "gated": arguments.gates,
        "compare_marks": arguments.compare_marks,
    }
    result = verify(
        _open_source_tables(arguments),
        _open_load_target(arguments),
        arguments.evidence,
        arguments.parameters,
        **options,
    )
    if not result.damaged_closures:
        log.info("every closure equals the source")
        return
    log.warning(
        "closures that differ: %d; see %s",
        result.damaged_closures,
        result.evidence.root,
    )
    if result.run_id is None:
        raise SystemExit(1)
    log.info("mended by run %s", result.run_id)


def _compact(arguments: Namespace) -> None:
    """Compact a warehouse's small files and remove rows from incomplete runs and superseded closures."""
    run_ids = Compactor(_open_warehouse(arguments), arguments.file_mb * 2**20).run(
        *arguments.parameters.closing_days
    )
    log.info(
        "months compacted: %s",
        ", ".join(f"{month:%Y-%m}" for month in run_ids) or "none",
    )


def _supplement(arguments: Namespace) -> None:
    """Post sales that match no closure to their register's next closure."""
    tables = SourceTables.in_store(
        _open_store_from_args(arguments, "source"), **_get_layout_options(arguments)
    )
    Supplements(tables.spark, arguments.target).book(tables, arguments.since)


def _hand_over(arguments: Namespace) -> None:
    """Export each loaded closure as one JSON document, skipping those already exported."""
    store = _open_store_from_args(arguments, "source")
    date_range = arguments.parameters.closing_days
    outbox = Outbox(store.spark, arguments.target)
    if arguments.journal:
        log.info(
            "closures sent and marked: %d",
            outbox.send(PlainWarehouse(store, arguments.journal), date_range),
        )
    else:
        log.info(
            "closures handed over: %d", outbox.hand_over(Warehouse(store), date_range)
        )


def _repair(arguments: Namespace) -> None:
    """Insert the rows that the load's gates filtered out."""
    run_id = repair_withheld(
        _open_source_tables(arguments), _open_warehouse(arguments), arguments.parameters
    )
    log.info("repair: %s", run_id or "nothing was missing")


def _report(arguments: Namespace) -> None:
    """Export closures to files, regardless of ledger state."""
    row_counts = export_report(
        _open_source_tables(arguments),
        arguments.target,
        arguments.parameters,
        arguments.format,
    )
    log.info("exported rows: %s", row_counts)


def _inherit(arguments: Namespace) -> None:
    """Import the source's closure_ledger so that its closures are treated as already loaded."""
    tables = SourceTables.in_store(_open_store_from_args(arguments, "source"))
    _open_warehouse(arguments).inherit_ledger(tables.closure_ledger)


def _snapshot(arguments: Namespace) -> None:
    """Copy the source tables unchanged."""
    take_snapshot(
        _open_store_from_args(arguments, "source"),
        _open_store_from_args(arguments, "target"),
        **_get_layout_options(arguments),
    )


def _query(arguments: Namespace) -> None:
    """Run a built-in query and write its result to a new table of the same name."""
    result = discover_queries(*PACKAGES)[arguments.name](
        build_session(), arguments.source
    )
    _open_store_from_args(arguments, "target").create(arguments.name, result)


def _queries(_: Namespace) -> None:
    """List the built-in queries."""
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in discover_queries(package).items():
            print(f"  {name:30}{query.__doc__}")


def _open_store_from_args(arguments: Namespace, role: str) -> Store:
    return open_store(build_session(), role, getattr(arguments, role))


def _open_source_tables(arguments: Namespace) -> SourceTables:
    required_tables = [
        "pos_totals",
        *get_source_table_names(arguments.parameters.modules),
    ]
    return SourceTables.in_store(
        _open_store_from_args(arguments, "source"), **_get_layout_options(arguments)
    ).opened(required_tables)


def _get_layout_options(arguments: Namespace) -> dict[str, bool]:
    return {
        "text_ticket_numbers": arguments.text_ticket_numbers,
        "match_store": arguments.match_store,
    }


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_open_store_from_args(arguments, "target"))


def _open_load_target(arguments: Namespace) -> Target:
    if arguments.journal:
        return PlainWarehouse(
            _open_store_from_args(arguments, "target"), arguments.journal
        )
    return _open_warehouse(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description="Settle cash-register closures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Namespace], None], **locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for role, description in locations.items():
            subparser.add_argument(f"--{role}", required=True, help=description)
        return subparser

    def add_write_command(
        name: str,
        command: Callable[[Namespace], None],
        all_days: bool,
        **locations: str,
    ) -> ArgumentParser:
        subparser = _add_run_options(
            add_command(
                name, command, source=_STORE_HELP, target=_STORE_HELP, **locations
            ),
            all_days,
        )
        subparser.add_argument(
            "--no-gates",
            dest="gates",
            action="store_false",
            help="let no module stop a closure",
        )
        subparser.add_argument(
            "--journal",
            help="a folder through which to write to existing tables as they are",
        )
        return subparser

    for name, command in {
        "load": _load,
        "backfill": _backfill,
        "reload": _reload,
    }.items():
        add_write_command(name, command, all_days=False)
    subparser = add_write_command(
        "refresh",
        _refresh,
        all_days=True,
        positions="a folder for how far the source is read",
    )
    subparser.add_argument(
        "--cutoff",
        type=parse_day,
        metavar="YYYYMMDD",
        help="ignore rows received from this day on",
    )
    subparser = add_write_command(
        "verify",
        _verify,
        all_days=True,
        evidence="a folder for the report and the removed rows",
    )
    subparser.add_argument(
        "--mend", action="store_true", help="replace the closures that differ"
    )
    subparser.add_argument(
        "--compare-marks", action="store_true", help="take a send mark for damage too"
    )
    subparser = _add_day_options(
        add_command("compact", _compact, target="the warehouse's folder"), all_days=True
    )
    subparser.add_argument(
        "--file-mb",
        type=int,
        default=FILE_BYTES // 2**20,
        help="wanted size (default: %(default)s)",
    )
    _add_run_options(
        add_command("repair", _repair, source=_STORE_HELP, target=_STORE_HELP)
    )
    subparser = _add_run_options(
        add_command("report", _report, source=_STORE_HELP, target="a folder")
    )
    subparser.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="csv", help="default: %(default)s"
    )
    add_command("inherit", _inherit, source=_STORE_HELP, target=_STORE_HELP)
    _add_layout_options(
        add_command("snapshot", _snapshot, source=_STORE_HELP, target=_STORE_HELP)
    )
    subparser = _add_layout_options(
        add_command("supplement", _supplement, source=_STORE_HELP, target="a folder")
    )
    subparser.add_argument(
        "--since",
        type=parse_day,
        default=date.min,
        metavar="YYYYMMDD",
        help="first day of sale",
    )
    subparser = add_command(
        "hand-over",
        _hand_over,
        source=f"the warehouse: {_STORE_HELP}",
        target="a folder",
    )
    subparser.add_argument(
        "--journal",
        help="that of existing tables, in which the closures are then marked as sent",
    )
    _add_day_options(subparser, all_days=True)
    subparser = add_command(
        "query", _query, source="a folder of Parquet tables", target=_STORE_HELP
    )
    subparser.add_argument(
        "name",
        choices=discover_queries(*PACKAGES),
        metavar="name",
        help="one that `queries` lists",
    )
    add_command("queries", _queries)
    return parser


def _add_run_options(parser: ArgumentParser, all_days: bool = False) -> ArgumentParser:
    parser.add_argument(
        "--modules",
        nargs="+",
        default=list(Module),
        help=f"of {', '.join(Module)} (default: all)",
    )
    parser.add_argument(
        "--stores", nargs="+", type=int, help="store ids (default: all)"
    )
    parser.add_argument("--register", type=int, help="register number (default: all)")
    parser.add_argument(
        "--vat-rate",
        default=codes.VAT_RATE,
        help="VAT included in prices (default: %(default)s)",
    )
    parser.add_argument(
        "--half-open",
        action="store_true",
        help="give a boundary ticket only to the closure it ends",
    )
    return _add_layout_options(_add_day_options(parser, all_days))


def _add_day_options(parser: ArgumentParser, all_days: bool) -> ArgumentParser:
    for bound, limit in {"first": date.min, "last": date.max}.items():
        description = (
            f"{bound} closing day (default: {'none' if all_days else 'today'})"
        )
        parser.add_argument(
            f"--{bound}-day",
            metavar="YYYYMMDD",
            default=limit if all_days else None,
            help=description,
        )
    return parser


def _add_layout_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--text-ticket-numbers",
        action="store_true",
        help="the source stores ticket numbers as text",
    )
    parser.add_argument(
        "--match-store",
        action="store_true",
        help="its sheets and delivery records have a localid",
    )
    return parser
