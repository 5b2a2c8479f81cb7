"""Table storage backends: a directory of files, a Spark catalog database or a JDBC database."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import ClassVar, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillbook import jvm
from tillbook.keys import TICKET
from tillbook.sources import files
from tillbook.sources.schemas import STRING, conform_to_schema
from tillbook.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from tillbook.sources.staging import (
    COPY_MARK,
    COPY_MARK_TYPE,
    ROW_NUMBER,
    StagingTable,
    copy_mark,
)
from tillbook.sources.table_files import TableFiles

# Builds a `SELECT` statement from the store's functions for qualifying table names and quoting column names.
ViewQuery = Callable[[Callable[[str], str], Callable[[str], str]], str]


class RowCountMismatchError(RuntimeError):
    """Raised when the row count in the database differs from the number of rows written."""


class Store(Protocol):
    """Storage interface used by sources, snapshots and the warehouse."""

    spark: SparkSession

    # Whether Spark can afford to scan a table repeatedly. If not, jobs extract it once.
    cheap_to_rescan: ClassVar[bool]
    has_views: ClassVar[bool]

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def stored_schema(self, table: str) -> StructType:
        """Return the table's actual schema."""

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        """Read the table with the declared schema."""

    def create(self, table: str, df: DataFrame) -> None:
        """Write a new table; fail if it exists."""

    def append(
        self, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows with a `run_id` column, creating the table if needed. Call once per run and table."""

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows into an existing table with exactly the same columns. A failure can leave a partial write."""

    def replace(
        self, table: str, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> None:
        """Delete the rows that match `keys_df` on its columns and insert `df`. This operation is idempotent.

        Key matching is null-safe. `pruning_filter` lets the scan skip data and must hold for every row to delete.
        """

    def can_replace(self, table: str) -> bool:
        """Return whether the table's storage layout supports `replace`."""

    def recover(self, table: str) -> None:
        """Complete an `insert` or `replace` that was interrupted after its commit point."""

    def create_view(self, view: str, build_query: ViewQuery) -> None:
        """Create a view. Only supported if `has_views` is true."""


@dataclass(frozen=True)
class FileStore:
    """Stores tables as Parquet or ORC files or directories named `<table>.<format>`."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    cheap_to_rescan: ClassVar[bool] = True
    has_views: ClassVar[bool] = False

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.file_format}"

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def stored_schema(self, table: str) -> StructType:
        return self.spark.read.load(self.path(table), self.file_format).schema

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        # Within a plan, Spark treats reads with the same path and options as identical, even if their files differ.
        return self.spark.read.load(
            self.path(table),
            self.file_format,
            declared_schema,
            listing=files.generate_sortable_id(),
        )

    def create(self, table: str, df: DataFrame) -> None:
        df.write.save(self.path(table), self.file_format, **files.AMOUNT_WRITE_OPTIONS)

    def append(
        self, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        # Write to the run's own partition directory to avoid sharing a staging directory with a crashed run.
        writer = df.write.partitionBy(*partition_by)
        writer.save(
            f"{self.path(table)}/run_id={run_id}",
            self.file_format,
            **files.AMOUNT_WRITE_OPTIONS,
        )

    def insert(self, table: str, df: DataFrame) -> None:
        self._files(table).insert(df)

    def replace(
        self, table: str, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> None:
        self._files(table).replace(keys_df, df, pruning_filter)

    def can_replace(self, table: str) -> bool:
        return not any(
            "=" in name for name in files.list_child_names(self.spark, self.path(table))
        )

    def recover(self, table: str) -> None:
        self._files(table).finish()

    def create_view(self, view: str, build_query: ViewQuery) -> None:
        raise NotImplementedError("a folder has no views")

    def _files(self, table: str) -> TableFiles:
        return TableFiles(self.spark, self.path(table), self.file_format)


@dataclass(frozen=True)
class CatalogStore:
    """Stores tables in a Spark catalog database.

    If `buckets` is set, tables that contain the ticket key are bucketed by it on creation. Downstream jobs can
    then net item scans and join them to tickets without a shuffle.
    """

    spark: SparkSession
    database: str
    table_format: str = "parquet"
    buckets: int | None = None

    cheap_to_rescan: ClassVar[bool] = True
    has_views: ClassVar[bool] = True

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def stored_schema(self, table: str) -> StructType:
        return self.spark.table(self._name(table)).schema

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.table(self._name(table)), declared_schema)

    def create(self, table: str, df: DataFrame) -> None:
        writer = df.write
        if self.buckets is not None and set(TICKET) <= set(df.columns):
            writer = (
                df.repartition(self.buckets, *TICKET)
                .write.bucketBy(self.buckets, *TICKET)
                .sortBy(*TICKET)
            )
        writer.saveAsTable(self._name(table), self.table_format)

    def append(
        self, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.withColumn("run_id", F.lit(run_id)).write.partitionBy(
            "run_id", *partition_by
        )
        writer.saveAsTable(self._name(table), self.table_format, mode="append")

    def insert(self, table: str, df: DataFrame) -> None:
        df.select(*self.stored_schema(table).names).write.insertInto(self._name(table))

    def replace(
        self, table: str, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> None:
        self._files(table).replace(keys_df, df, pruning_filter)
        self.spark.catalog.refreshTable(self._name(table))

    def can_replace(self, table: str) -> bool:
        is_flat = not any(
            c.isPartition or c.isBucket
            for c in self.spark.catalog.listColumns(self._name(table))
        )
        return is_flat and self._details(table).get("Provider", "").lower() in (
            "parquet",
            "orc",
        )

    def recover(self, table: str) -> None:
        if self.can_replace(table):
            self._files(table).finish()
            self.spark.catalog.refreshTable(self._name(table))

    def create_view(self, view: str, build_query: ViewQuery) -> None:
        self.spark.sql(
            f"CREATE VIEW {self._name(view)} AS {build_query(self._name, '`{}`'.format)}"
        )

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _details(self, table: str) -> dict[str, str]:
        return {
            name: value
            for name, value, _ in self.spark.sql(
                f"DESCRIBE EXTENDED {self._name(table)}"
            ).collect()
        }

    def _files(self, table: str) -> TableFiles:
        details = self._details(table)
        return TableFiles(self.spark, details["Location"], details["Provider"].lower())


# SQLSTATE codes for "table not found" in SQL Server, PostgreSQL, H2, Db2 and Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"S0002", "42P01", "42S02", "42704", "42X05"}

_ALL_ROWS_PREDICATE = "1 = 1"

# Tables are written in parallel, but concurrent DDL statements can deadlock on the database catalog.
_DDL_LOCK = Lock()

# Partition columns for JDBC reads, in order of preference. Ticket numbers distribute even one day or one large store.
_JDBC_PARTITION_COLUMNS = (
    "ticketnumber",
    "ticketsequencenumber",
    "ticketnumberclosed",
    "ticketnumber_closed",
    "localid",
)


@dataclass(frozen=True)
class JdbcStore:
    """Stores tables in a relational database accessed over JDBC.

    Spark converts JDBC timestamps with the JVM's time zone, so run the JVMs with `-Duser.timezone=UTC` to
    see the same wall-clock values as the database's other clients.

    Attributes:
        url: JDBC connection URL.
        options: Additional Spark JDBC options, such as `user` and `password`.
        table_names: Mapping from logical table names to schema-qualified database names, where they differ.
        connections: Maximum number of connections per read or write.
        ranges: Typical lower and upper bounds of partition columns, such as `ticketnumber`. Missing bounds are
            queried with MIN and MAX over the whole table. Rows outside the bounds are still read.
        staging_prefix: Prefix for staging table names, including the schema. `insert` and `replace` create and
            drop these tables. Any orphaned by a killed job are never read again.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    staging_prefix: str = "staged_"

    cheap_to_rescan: ClassVar[bool] = False
    has_views: ClassVar[bool] = True

    def exists(self, table: str) -> bool:
        try:
            self.stored_schema(table)
        except Py4JJavaError as error:
            # Re-raise other errors: mistaking an outage for an empty ledger would reload every closure.
            if jvm.get_sql_state(self.spark, error) in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def stored_schema(self, table: str) -> StructType:
        return self._reader().load(dbtable=self._name(table)).schema

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        df = conform_to_schema(
            self._reader().load(dbtable=self._name(table), **self._split(table)),
            declared_schema,
        )
        # The database collation may ignore case or trailing spaces. A no-op expression blocks predicate pushdown
        # on string columns, while numeric and timestamp predicates are still pushed down.
        string_columns = [
            column.name for column in declared_schema if column.dataType == STRING
        ]
        return df.withColumns(
            {name: F.concat(name, F.lit("")) for name in string_columns}
        )

    def create(self, table: str, df: DataFrame) -> None:
        self._write(table, df, "errorifexists")

    def append(
        self, table: str, df: DataFrame, run_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        run_df = df.withColumn("run_id", F.lit(run_id))
        run_predicate = f"\"run_id\" LIKE '{run_id}'"
        # Spark maps strings to a large object (LOB) type by default, which some databases cannot compare.
        column_types = ", ".join(
            f"{name} VARCHAR(64)" for name in run_df.columns if name.endswith("run_id")
        )
        self._write(
            table, run_df, "append", run_predicate, createTableColumnTypes=column_types
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert all rows exactly once in a single transaction, even if a task or the transaction is retried."""
        with self._staged(df) as staged_rows:
            self.transact(*staged_rows.insertion_into(self._name(table)))

    def replace(
        self, table: str, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> None:
        with self._staged(keys_df) as staged_keys, self._staged(df) as staged_rows:
            if index_columns := [
                column.name for column in keys_df.schema if column.dataType != STRING
            ]:
                self._define(staged_keys.index_on(index_columns))
            self.transact(
                *staged_keys.removal_from(self._name(table)),
                *staged_rows.insertion_into(self._name(table)),
            )

    def can_replace(self, table: str) -> bool:
        return True

    def recover(self, table: str) -> None:
        """Do nothing: transactions are atomic, so there are no partial writes to recover."""

    def create_view(self, view: str, build_query: ViewQuery) -> None:
        query = build_query(self._name, '"{}"'.format)
        self._define(f"CREATE VIEW {self._name(view)} AS {query}")

    def send(
        self, table: str, df: DataFrame, mode: str = "append", **options: str
    ) -> None:
        """Write rows from the executors. Each task commits independently, so retries can insert duplicates."""
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=self._name(table)
        )
        writer = writer.options(
            numPartitions=self.connections, batchsize=10_000
        ).options(**self.options)
        writer.save(mode=mode, **options)

    def transact(self, *statements: str) -> None:
        """Execute DML statements in a single transaction."""
        jvm.execute(self.spark, self.url, self.options, *statements)

    def _define(self, statement: str) -> None:
        with _DDL_LOCK:
            jvm.execute(self.spark, self.url, self.options, statement)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[StagingTable]:
        """Yield a new staging table verified to contain every row at least once.

        The rows are materialized first so that their row numbers are stable.
        """
        staging_name = f"{self.staging_prefix}{uuid.uuid4().hex[:16]}"
        numbered_df = df.withColumn(ROW_NUMBER, F.monotonically_increasing_id())
        count_exprs = {column: F.count(column) for column in numbered_df.columns}
        try:
            with scratch_scope():
                numbered_df, non_null_counts = materialize_with_metrics(
                    numbered_df, "staged", **count_exprs
                )
                marked_df = numbered_df.withColumn(COPY_MARK, copy_mark())
                self.send(
                    staging_name,
                    marked_df,
                    createTableColumnTypes=f"{COPY_MARK} {COPY_MARK_TYPE}",
                )
            count_query = (
                f'SELECT COUNT(DISTINCT "{ROW_NUMBER}") AS arrived FROM {staging_name}'
            )
            (actual_count,), expected_count = (
                self._reader().load(query=count_query).first(),
                non_null_counts[ROW_NUMBER],
            )
            if actual_count != expected_count:
                raise RowCountMismatchError(
                    f"{actual_count} of {expected_count} rows have reached the staging table"
                )
            staging_table = StagingTable(
                staging_name,
                df.schema,
                [c for c in df.columns if non_null_counts[c] < expected_count],
            )
            self._define(staging_table.index_on([ROW_NUMBER]))
            yield staging_table
        finally:
            if self.exists(staging_name):
                self._define(f"DROP TABLE {staging_name}")

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        count_predicate: str = _ALL_ROWS_PREDICATE,
        **options: str,
    ) -> None:
        """Write rows with `send` and validate the stored row count.

        The rows are materialized first so the whole cluster computes them, not just the few tasks with connections.
        """
        with scratch_scope():
            materialized_df, expected_count = materialize_with_count(df, table)
            self.send(table, materialized_df, mode, **options)
        count_query = f"SELECT COUNT(*) AS stored FROM {self._name(table)} WHERE {count_predicate}"
        (actual_count,) = self._reader().load(query=count_query).first()
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"table {table} holds {actual_count} rows of this write, not the {expected_count} sent"
            )

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def _reader(self) -> DataFrameReader:
        # Outside UTC, Spark shifts the timestamps it reads but not those in pushed-down predicates.
        reader = self.spark.read.format("jdbc").option(
            "pushDownPredicate", jvm.is_jvm_timezone_utc(self.spark)
        )
        return reader.options(
            url=self.url, preferTimestampNTZ=True, fetchsize=10_000
        ).options(**self.options)

    def _split(self, table: str) -> dict[str, str | int]:
        """Return the options for a partitioned JDBC read, or no options for a lookup table or an empty table."""
        table_schema = self.stored_schema(table)
        integer_columns = {
            column.name.lower(): column.name
            for column in table_schema
            if isinstance(column.dataType, IntegralType)
        }
        column = next(
            (
                integer_columns[name]
                for name in _JDBC_PARTITION_COLUMNS
                if name in integer_columns
            ),
            None,
        )
        if column is None or self.connections == 1:
            return {}
        bounds_query = f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {self._name(table)}'
        lower_bound, upper_bound = (
            self.ranges.get(column.lower())
            or self._reader().load(query=bounds_query).first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
