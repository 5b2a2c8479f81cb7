"""Generic join, union and row count helpers shared by the domain operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import jvm

MAX_BROADCAST_BYTES = 8 * 2**20

# Maximum number of rows (two longs each) that `bloom_prefilter` broadcasts. The false positive rate is about 10%
# with 12 million build-side keys and 50% with 35 million.
FILTER_ROWS = 2**20

# A build side this small is broadcast anyway, so prefiltering would save nothing.
UNFILTERED_BYTES = 2**18

_PARTITION_COUNT_UPPER_BOUND = 2**24

# Maximum length of the arrays that `explode_copies` builds.
_COPIES_PER_CHUNK = 100_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table's files are small; otherwise let Spark decide at runtime."""
    return (
        F.broadcast(lookup)
        if jvm.estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def bloom_prefilter(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most rows that have no match in `partners`, before any shuffle. Key types must match on both sides.

    Uses a Bloom filter in which each key sets three bits of one long. Its size is bounded, so a larger `partners`
    only lets more false positives through to the exact join that follows. Pass `how="left_anti"` to get the dropped
    rows instead.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    position = F.expr(f"pmod({key_hash}, {FILTER_ROWS})")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom = partners.groupBy(position.alias("_position")).agg(
        F.bit_or(bits).alias("_bits")
    )
    might_match = (position == F.col("_position")) & (
        F.col("_bits").bitwiseOR(bits) == F.col("_bits")
    )
    return rows.join(F.broadcast(bloom), might_match, how)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill and split skewed partitions, when both sides grow with ticket volume.

    Ticket keys compress so well that Spark would otherwise mistake millions of rows for a small table.
    """
    return rows.hint("merge")


def allowing_skew_split(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions.

    Adaptive query execution splits a skewed join partition only if both sides come straight from a shuffle
    and the next step does not rely on the join's partitioning. Wherever keys may be skewed, use this to wrap an
    aggregate that is joined on its grouping keys, or a join whose keys the next step groups by.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str]]
) -> DataFrame:
    """Build a small DataFrame from string literals, avoiding the Python workers that `createDataFrame` would start."""
    values = (F.lit(value) for row in rows for value in row)
    return spark.range(1, numPartitions=1).select(
        F.stack(F.lit(len(rows)), *values).alias(*columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def move_string_columns_last(rows: DataFrame) -> DataFrame:
    """Move string columns last to reduce shuffle size, as amount offsets then do not depend on string lengths."""
    return rows.select(
        *(
            name
            for name, dtype in sorted(
                rows.dtypes, key=lambda column: column[1] == "string"
            )
        )
    )


def move_columns_first(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns first, if present. Values that repeat together compress better in a shuffle if adjacent."""
    return rows.select(
        *(name for name in names if name in rows.columns), *rows.drop(*names).columns
    )


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner and left (outer, semi or anti) joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_sparse(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a left (outer, semi or anti) `join_nulls_equal`, prefiltered so that few unmatched rows are shuffled.

    `rows` is read twice, except in a semi join.
    """
    filter_keys = [
        name
        for name, dtype in partners.dtypes
        if name in keys and (name, dtype) in rows.dtypes
    ]
    if not filter_keys or jvm.estimate_size_bytes(partners) <= UNFILTERED_BYTES:
        return join_nulls_equal(rows, partners, keys, how)
    joined = join_nulls_equal(
        bloom_prefilter(rows, partners, filter_keys), partners, keys, how
    )
    return (
        joined
        if how == "left_semi"
        else union_all(
            [joined, bloom_prefilter(rows, partners, filter_keys, "left_anti")]
        )
    )


def count_rows(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the rows per `keys` into a column called `name`."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def diff_row_counts(
    rows: DataFrame, other_rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row whose counts differ, with its count in `rows` minus that in `other_rows` as `balance`.

    Only the columns of `rows` are compared. `partition_by` keeps related rows adjacent, which reduces shuffle size.
    """
    sides = [
        side.select(*rows.columns, F.lit(sign).alias("balance"))
        for side, sign in ((rows, 1), (other_rows, -1))
    ]
    unioned = (
        move_string_columns_last(union_all(sides)).repartition(*partition_by)
        if partition_by
        else union_all(sides)
    )
    return (
        unioned.groupBy(*rows.columns)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop that column. `copies` must be positive."""
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(
        F.col("copies") - F.col("_start"), F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    return (
        rows.withColumn("_start", F.explode(chunk_starts))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop("copies", "_start", "_copy")
    )
