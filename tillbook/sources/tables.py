"""Read source tables as DataFrames with their declared schemas."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import map_concurrently
from tillbook.functions.clock import within_days
from tillbook.functions.parsing import parse_identifier
from tillbook.sources.schemas import (
    ARRIVAL_TIME_COLUMN,
    LONG,
    SOURCE_TABLES,
    STRING,
    check_schema,
    schema,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.stores import FileStore, Store


class ReadRange(NamedTuple):
    """A date range to read, optionally limited to specific stores and registers."""

    first_day: date
    last_day: date
    stores: Sequence[int] | None = None
    registers: Sequence[int] | None = None


def read_source(
    store: Store,
    name: str,
    text_ticket_numbers: bool = False,
    match_store: bool = False,
) -> DataFrame:
    """Read a raw source table, or raise `SchemaMismatchError` listing its missing and incompatible columns.

    The arrival time column is optional because settlement does not use it. If the source lacks it, so does the result.
    """
    stored_schema = store.stored_schema(name)
    column_types = {column.name: column.dataType for column in SOURCE_TABLES[name]}
    if ARRIVAL_TIME_COLUMN not in map(str.lower, stored_schema.names):
        column_types.pop(ARRIVAL_TIME_COLUMN, None)
    if text_ticket_numbers and "ticketnumber" in column_types:
        column_types["ticketnumber"] = STRING
    if match_store and "ticketnumber" in column_types:
        column_types.setdefault("localid", LONG)
    check_schema(name, stored_schema, schema(**column_types))
    return store.read(name, schema(**column_types))


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name])


class SourceTables:
    """Provides source tables by attribute or by name. Each is loaded and validated on first access."""

    pos_totals = _table_property("pos_totals")
    tickets = _table_property("tickets")
    ticketitems = _table_property("ticketitems")
    measure_units = _table_property("measure_units")
    discounts = _table_property("discounts")
    payments = _table_property("payments")
    paymentmodes = _table_property("paymentmodes")
    sheets = _table_property("sheets")
    dispatchguide = _table_property("dispatchguide")
    addresses = _table_property("addresses")
    closure_ledger = _table_property("closure_ledger")
    ticket_uploads = _table_property("ticket_uploads")

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        live: Iterable[str] = (),
    ):
        self.spark = spark
        self._open_table = cache(open_table)
        self._live = set(live)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a source from tables stored as `<folder>/<table>.parquet`."""
        return cls.in_store(FileStore(spark, folder))

    @classmethod
    def in_store(
        cls,
        store: Store,
        *,
        text_ticket_numbers: bool = False,
        match_store: bool = False
    ) -> Self:
        """Create a source backed by any `Store`.

        Args:
            store: The storage backend, such as the production or test database.
            text_ticket_numbers: Whether ticket numbers are stored as strings. Non-numeric values are
                read as null, so they match no closure.
            match_store: Whether printed sheets and delivery records have a `localid` to use when joining guides.
        """

        def open_table(name: str) -> DataFrame:
            df = read_source(store, name, text_ticket_numbers, match_store)
            if (
                text_ticket_numbers
                and "ticketnumber" in df.columns
                and name != "ticket_uploads"
            ):
                return df.withColumn(
                    "ticketnumber", parse_identifier(F.col("ticketnumber"))
                )
            return df

        return cls(
            store.spark, open_table, live=() if store.cheap_to_rescan else SOURCE_TABLES
        )

    def opened(self, names: Iterable[str]) -> Self:
        """Eagerly load and validate the named tables in parallel, so a job fails before doing any work."""
        map_concurrently(self.spark, self.__getitem__, names)
        return self

    def replacing(self, replacements: Mapping[str, DataFrame]) -> Self:
        """Return a copy with the given tables replaced, for example by cleaned versions."""

        def open_table(name: str) -> DataFrame:
            return replacements[name] if name in replacements else self[name]

        return type(self)(self.spark, open_table, self._live - set(replacements))

    def mapped(
        self, transform: Callable[[DataFrame], DataFrame], having: Sequence[str]
    ) -> Self:
        """Return a copy with `transform` applied to every table that has all the columns in `having`."""

        def open_table(name: str) -> DataFrame:
            return (
                transform(self[name])
                if set(having) <= set(self[name].columns)
                else self[name]
            )

        return type(self)(self.spark, open_table, self._live)

    def filtered(self, table: str, condition: Column) -> Self:
        """Return a copy with one table filtered by `condition`."""

        def open_table(name: str) -> DataFrame:
            return self[name].filter(condition) if name == table else self[name]

        return type(self)(self.spark, open_table, self._live)

    def restricted(self, read_ranges: Sequence[ReadRange]) -> Self:
        """Return a copy limited to tickets and related rows in any of the ranges. The filters are pushed down."""

        def build_predicate(read_range: ReadRange, has_store: bool) -> Column:
            predicate = within_days(
                "opendate", read_range.first_day, read_range.last_day
            )
            if read_range.stores is not None and has_store:
                predicate &= F.col("localid").isin(*read_range.stores)
            if read_range.registers is not None:
                predicate &= F.col("pos").isin(*read_range.registers)
            return predicate

        def filter_to_ranges(df: DataFrame) -> DataFrame:
            return df.filter(
                _any_of(
                    [
                        build_predicate(read_range, "localid" in df.columns)
                        for read_range in read_ranges
                    ]
                )
            )

        return self.mapped(filter_to_ranges, having=["opendate"])

    def extracted(self, names: Sequence[str]) -> Self:
        """Snapshot the named tables from a live database, so that every output and retry sees the same rows."""
        live_tables = self._live.intersection(names)
        return self.replacing(
            map_concurrently(
                self.spark, lambda name: materialize(self[name], name), live_tables
            )
        )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a chain of hundreds causes deep recursion in the planner."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
