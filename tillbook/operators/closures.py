"""Find register closures, and compare them with the ledger of those already loaded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.functions.clock import to_day, within_days
from tillbook.functions.identifiers import closure_id
from tillbook.functions.money import or_zero
from tillbook.keys import CLOSURE, LEDGER_COLUMN_MAPPING, REGISTER
from tillbook.operators.ordered import with_running_aggregate
from tillbook.operators.predecessors import with_predecessors
from tillbook.operators.relational import join_nulls_equal, join_sparse
from tillbook.parameters import RunParameters
from tillbook.sources.schemas import (
    LEDGER,
    SEND_FLAGS,
    WAREHOUSE_TABLES,
    conform_to_schema,
)


def is_selected_register(
    stores: Sequence[int] | None = None, register: int | None = None
) -> Column:
    """Return a predicate for registers of trading stores, optionally limited to `stores` and `register`."""
    condition = (
        F.col("localid").between(codes.MIN_STORE_ID, codes.MAX_STORE_ID)
        & F.col("pos").isNotNull()
    )
    if stores is not None:
        condition &= F.col("localid").isin(*stores)
    if register is not None:
        condition &= F.col("pos") == register
    return condition


def filter_closing_records(
    totals: DataFrame, stores: Sequence[int] | None = None, register: int | None = None
) -> DataFrame:
    """Filter `totals` to the closing records of trading stores, optionally limited to `stores` and `register`."""
    return totals.filter(
        (F.col("subclass") == codes.CLOSURE_SUBCLASS)
        & is_selected_register(stores, register)
    )


def build_closure_ranges(
    totals: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Return each closure that closed in the date range, with its id and ticket number range.

    The ticket range runs from the counter of the predecessor (the register's record with the latest earlier
    `opened`) to the closure's own counter; a null counter is treated as 0. Predecessors tied on `opened` produce
    one closure each. Duplicate records produce one closure. A predecessor may have any closing date, or none.
    """
    counter = or_zero("ticketsequencenumber")
    closing = F.struct(
        "closed", counter.alias("ticketnumberclosed"), F.col("znumber").alias("z")
    )
    # Records with a null `opened` are never predecessors, so salt them by `closed` to avoid one large group.
    salt = F.when(F.col("opened").isNull(), F.col("closed"))
    openings = (
        filter_closing_records(totals)
        .groupBy(*REGISTER, "opened", salt.alias("apart"))
        .agg(F.collect_set(closing).alias("closings"))
    )
    opening = F.struct(
        "opened", F.array_distinct("closings.ticketnumberclosed").alias("counters")
    )
    value = F.when(F.col("opened").isNotNull(), opening)
    return (
        with_running_aggregate(
            openings,
            REGISTER,
            order=["opened"],
            block=to_day("opened"),
            value=value,
            aggregate=F.max,
        )
        .select(*REGISTER, "opened", "preceding.counters", F.inline("closings"))
        .filter(within_days("closed", first_day, last_day))
        .withColumn("previous", F.explode_outer("counters"))
        .withColumns({"id": closure_id(), "ticketnumberopened": or_zero("previous")})
        .select(*CLOSURE)
    )


def select_records(totals: DataFrame, parameters: RunParameters) -> DataFrame:
    """Return a run's closing records and their predecessors, which can replace `totals` for any day in the run."""
    records = filter_closing_records(totals, parameters.stores, parameters.register)
    date_range = parameters.closing_days
    if date_range == (date.min, date.max):
        return records
    return with_predecessors(
        records.filter(within_days("closed", *date_range)), records, *date_range
    )


def select_closures(totals: DataFrame, parameters: RunParameters) -> DataFrame:
    """Return the closures that a run covers. With a date range, the remaining history is not shuffled."""
    return build_closure_ranges(
        select_records(totals, parameters), *parameters.closing_days
    )


def order_by_closure(df: DataFrame) -> DataFrame:
    """Sort by store, register and opening time, keeping each closure's rows together."""
    return df.orderBy(
        *REGISTER, "opened", "closed", "ticketnumberopened", "ticketnumberclosed", "z"
    )


def get_loaded_ids(
    ledger: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Return the distinct ids of ledger entries that closed in the date range."""
    return (
        ledger.filter(within_days("closed", first_day, last_day))
        .select("id")
        .dropna()
        .distinct()
    )


def filter_pending_closures(closures: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return the closures whose id is not in `loaded_ids`."""
    return closures.join(loaded_ids, "id", "left_anti")


def filter_loaded_closures(closures: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return the closures whose id is in `loaded_ids`."""
    return closures.join(loaded_ids, "id", "left_semi")


def flag_loaded(closures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `is_loaded`: whether a closure matches one of the distinct ledger `entries` on all their columns."""
    joined = closures.join(
        entries.withColumn("is_loaded", F.lit(True)), entries.columns, "left"
    )
    return joined.withColumn("is_loaded", F.col("is_loaded").isNotNull())


def compute_daily_run_counts(closures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the closures that a daily run would find, skip and load, per store and closing day."""
    closing_day = to_day("closed").alias("closing_day")
    entries = ledger.select("id", closing_day).distinct()
    return (
        flag_loaded(closures.select("id", "localid", closing_day), entries)
        .groupBy("localid", "closing_day")
        .agg(
            F.count("*").alias("found"),
            F.count_if("is_loaded").alias("loaded"),
            F.count_if(~F.col("is_loaded")).alias("pending"),
        )
    )


def to_ledger_rows(closures: DataFrame) -> DataFrame:
    """Convert closures to the ledger schema."""
    constants = {
        "subclass": F.lit(codes.CLOSURE_SUBCLASS),
        "state": F.lit(codes.NOT_SENT),
    }
    return conform_to_schema(
        closures.withColumnsRenamed(LEDGER_COLUMN_MAPPING).withColumns(constants),
        WAREHOUSE_TABLES[LEDGER],
    )


def from_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to closures, skipping legacy entries, which have only an id and a timestamp."""
    return normalize_closure_columns(ledger.dropna(subset=REGISTER)).select(*CLOSURE)


def exclude_legacy_closures(closures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exclude closures loaded by the legacy system, whose ledger entries have only an id and a timestamp."""
    return filter_pending_closures(
        closures, get_loaded_ids(ledger.filter(F.col("localid").isNull()))
    )


def normalize_closure_columns(df: DataFrame) -> DataFrame:
    """Rename the closure columns of any warehouse table to the names used in the fact tables."""
    return df.withColumnsRenamed(
        {ledger_name: name for name, ledger_name in LEDGER_COLUMN_MAPPING.items()}
    )


def align_closure_columns(df: DataFrame, closures: DataFrame) -> DataFrame:
    """Rename the columns of `closures` to match the warehouse table `df`."""
    return closures.withColumnsRenamed(
        {
            name: ledger_name
            for name, ledger_name in LEDGER_COLUMN_MAPPING.items()
            if ledger_name in df.columns
        }
    )


def filter_by_closures(
    df: DataFrame,
    closures: DataFrame,
    how: str = "left_semi",
    allow_rescan: bool = False,
) -> DataFrame:
    """Semi-join or anti-join any warehouse table to `closures`, using all columns of `closures` as the join key.

    Very few rows from other closures are shuffled. For `left_anti`, this optimization needs a second read of
    `df` and applies only if `allow_rescan` is set.
    """
    keys = align_closure_columns(df, closures)
    join = join_sparse if allow_rescan or how == "left_semi" else join_nulls_equal
    return join(df, keys, keys.columns, how)


def drop_send_status_columns(df: DataFrame) -> DataFrame:
    """Drop the status columns that a sender updates from any warehouse table."""
    return df.drop("state", *SEND_FLAGS)
