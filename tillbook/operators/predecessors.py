"""Find the predecessors of a small set of closing records without shuffling the full history.

Nearly every predecessor opened at most a few days earlier, so that lookback window is read with a pushed-down filter.
This leaves registers that are new, were idle or have an incorrect clock. For those, the scan is restricted to their
stores' history, which each task pre-aggregates to the latest opening before each unresolved day.

Every read is materialized immediately, so the records may come straight from a live database.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    day_literal,
    to_day,
    subtract_days,
    latest_day,
    within_days,
)
from tillbook.keys import REGISTER
from tillbook.operators.relational import broadcast_if_small, bloom_prefilter, union_all
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Length of the lookback window. Affects performance only, never the result.
RECENT_DAYS = 7

# The only columns needed from a predecessor record.
_PREDECESSOR_COLUMNS = [*REGISTER, "opened", "ticketsequencenumber", "subclass"]


def with_predecessors(
    targets: DataFrame, records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return `targets` plus the records needed to derive the same closures for them as from all `records`.

    The added records have a null closing time, so they produce no closures themselves. They include every predecessor
    of a target record, including ties. Most targets should have opened between `first_day` and `last_day`.
    """
    start = subtract_days(first_day, RECENT_DAYS)
    is_recent = within_days("opened", start, last_day)
    candidates = materialize(
        union_all([targets, records.filter(is_recent).select(*_PREDECESSOR_COLUMNS)]),
        "records",
    )
    unresolved, scan_filter = _materialize_with_scan_filter(
        _find_unresolved_days(candidates, is_recent, start)
    )
    if scan_filter is None:
        return candidates
    history = records.filter(scan_filter & ~is_recent).select(*_PREDECESSOR_COLUMNS)
    history = materialize(bloom_prefilter(history, unresolved, REGISTER), "history")
    predecessors = bloom_prefilter(
        history, _get_latest_openings(history, unresolved), [*REGISTER, "opened"]
    )
    return union_all([candidates, materialize(predecessors, "predecessors")])


def _find_unresolved_days(
    candidates: DataFrame, is_recent: Column, start: date
) -> DataFrame:
    """Return registers with a closure whose predecessor may not be recent, and the `days` to search back from."""
    is_closure = F.col("closed").isNotNull()
    opened = F.col("opened")
    other_days = F.collect_set(F.when(is_closure & ~is_recent, to_day("opened")))
    lacks_predecessor = F.min(F.when(is_closure & is_recent, opened)) == F.min(
        F.when(is_recent, opened)
    )
    days = F.when(
        lacks_predecessor, F.array_append(other_days, day_literal(start))
    ).otherwise(other_days)
    return (
        candidates.groupBy(*REGISTER).agg(days.alias("days")).filter(F.size("days") > 0)
    )


def _materialize_with_scan_filter(
    unresolved: DataFrame,
) -> tuple[DataFrame, Column | None]:
    """Materialize `unresolved` and return it with a pushdown filter covering all relevant records, or None if empty.

    Only trading stores have closing records, so the filter lists a few hundred stores at most.
    """
    unresolved, metrics = materialize_with_metrics(
        unresolved,
        "doubts",
        stores=F.collect_set("localid"),
        first_register=F.min("pos"),
        last_register=F.max("pos"),
        last_day=latest_day("array_max(days)"),
    )
    if not metrics.stores:
        return unresolved, None
    in_scope = F.col("localid").isin(*metrics.stores) & F.col("pos").between(
        metrics.first_register, metrics.last_register
    )
    return unresolved, in_scope & within_days("opened", date.min, metrics.last_day)


def _get_latest_openings(history: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return each register's openings on its unresolved days, plus the latest opening before each of those days."""
    day = to_day("opened")
    next_day = F.array_min(
        F.filter("days", lambda unresolved_day: unresolved_day >= day)
    )
    return (
        history.join(broadcast_if_small(unresolved), REGISTER)
        .withColumn("next_day", next_day)
        .filter(F.col("next_day").isNotNull())
        .groupBy(
            *REGISTER,
            "next_day",
            F.when(F.col("next_day") == day, F.col("opened")).alias("on_that_day")
        )
        .agg(F.max("opened").alias("opened"))
    )
