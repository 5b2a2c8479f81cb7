"""Window computations over groups that may be too large for one task.

A regular window processes an entire group in one task. These functions use a two-level prefix scan instead:
split each group into consecutive blocks, aggregate each block to one row, and scan only those partial aggregates
per group. Each block is then scanned independently, seeded with the aggregate of the preceding blocks. The input
is read twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.clock import to_day
from tillbook.functions.money import or_zero
from tillbook.operators.relational import count_rows, union_all

_BLOCKS_PER_DOUBLING = 4096


def preceding_rows_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows in the group before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale block number that is non-decreasing in `value` and fine-grained at any magnitude."""
    number = value.cast("double")
    return (
        F.signum(number) * F.floor(F.log2(F.abs(number) + 1) * _BLOCKS_PER_DOUBLING)
    ).cast("long")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[Column | str],
    block: Column,
    value: Column,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Add `value` aggregated over the group's earlier rows (`preceding`) and over the entire group (`overall`).

    Args:
        df: The input DataFrame.
        keys: Grouping columns; null is treated as a regular key value.
        order: Sort order within each group.
        block: The expression that splits a group into blocks. Must be non-decreasing along `order`.
        value: The expression to aggregate.
        aggregate: An aggregate function that can merge its own partial results: `sum`, `min` or `max`.
    """
    block_rows = df.withColumns(
        {"_block": block, "_value": value, "_is_row": F.lit(True)}
    )
    preceding_blocks = preceding_rows_window(keys, ["_block"])
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_summary"))
        .select(
            *keys,
            "_block",
            aggregate("_summary").over(preceding_blocks).alias("_value"),
            aggregate("_summary").over(all_blocks).alias("overall"),
            F.lit(False).alias("_is_row"),
        )
    )
    preceding_in_block = preceding_rows_window([*keys, "_block"], ["_is_row", *order])
    return (
        union_all([block_rows, seed_rows])
        .withColumn("preceding", aggregate("_value").over(preceding_in_block))
        .withColumn("overall", F.max("overall").over(preceding_in_block))
        .filter("_is_row")
        .drop("_block", "_value", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[Column | str],
    block: Column,
    name: str,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`."""
    running_counts = with_running_aggregate(
        df, keys, order=order, block=block, value=F.lit(1), aggregate=F.sum
    )
    return running_counts.withColumn(name, or_zero("preceding") + 1).drop(
        "preceding", "overall"
    )


def asof_join_backward(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """As-of join: add the group's latest event time strictly before each row's `time_col`, or null if none."""
    # Input rows have a null `_event`, so they sort before events with the same timestamp.
    return _asof_join(
        df,
        events,
        keys,
        time_col,
        name,
        order=[time_col, "_event"],
        block=to_day(time_col),
        nearest=F.max,
    )


def asof_join_forward(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """As-of join: add the group's earliest event time at or after each row's `time_col`, or null if none."""
    descending = [F.desc(time_col), F.desc("_event")]
    return _asof_join(
        df,
        events,
        keys,
        time_col,
        name,
        order=descending,
        block=-F.unix_date(to_day(time_col)),
        nearest=F.min,
    )


def compute_cumulative_frequencies(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct non-null values with their `frequency`, as input for `percentile`.

    `preceding` counts the group's smaller values, including duplicates, and `overall` counts all its values.
    """
    return with_running_aggregate(
        count_rows(df.filter(F.col(value).isNotNull()), [value, *keys], "frequency"),
        keys,
        order=[value],
        block=magnitude_bucket(F.col(value)),
        value=F.col("frequency"),
        aggregate=F.sum,
    )


def percentile(value: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `compute_cumulative_frequencies`.

    For a group of n values, this is the value at rank ceil(percent * n / 100).
    """
    reaches_rank = (or_zero("preceding") + F.col("frequency")) * 100 >= F.col(
        "overall"
    ) * percent
    return F.min(F.when(reaches_rank, F.col(value)))


def _asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
    *,
    order: Sequence[Column | str],
    block: Column,
    nearest: Callable[[str], Column],
) -> DataFrame:
    event_times = events.filter(F.col(time_col).isNotNull()).select(
        *keys, time_col, F.col(time_col).alias("_event")
    )
    combined = union_all([df, event_times])
    matched = with_running_aggregate(
        combined,
        keys,
        order=order,
        block=block,
        value=F.col("_event"),
        aggregate=nearest,
    )
    return (
        matched.filter(F.col("_event").isNull())
        .withColumnRenamed("preceding", name)
        .drop("_event", "overall")
    )
