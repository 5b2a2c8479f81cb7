"""Fuzzy-join strings by edit distance without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_distance(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct row pairs whose strings have a Levenshtein `distance` of at most `max_distance`.

    When a string is split into `max_distance + 1` segments, at least one is unchanged by the edits, and the edits
    before and after it bound how far it can shift (Li, Deng, Wang and Feng, Pass-Join, 2011). An equi-join on
    segments therefore finds every match, and the distance is computed only for those candidate pairs.
    """
    join_keys = ["_fragment", "_length", "_piece"]
    segments = _split_into_segments(
        right.withColumn("_length", F.length(right_col)), max_distance + 1
    ).select(
        *right.columns,
        "_length",
        "_piece",
        F.expr(f"substring({right_col}, _start + 1, _size)").alias("_fragment"),
    )
    length_diff = F.length(left_col) - F.col("_length")
    index = F.col("_piece")
    lengths = F.sequence(
        F.greatest(F.length(left_col) - max_distance, F.lit(0)),
        F.length(left_col) + max_distance,
    )
    edits_after = max_distance - index
    shifts = F.sequence(
        F.greatest(-index, length_diff - edits_after),
        F.least(index, length_diff + edits_after),
    )
    probes = (
        _split_into_segments(
            left.filter(F.col(left_col).isNotNull()).withColumn(
                "_length", F.explode(lengths)
            ),
            max_distance + 1,
        )
        .withColumn("_shift", F.explode(shifts))
        .filter(F.col("_start") + F.col("_shift") >= 0)
        .withColumn(
            "_fragment", F.expr(f"substring({left_col}, _start + _shift + 1, _size)")
        )
    )
    return (
        probes.join(segments, join_keys)
        .select(
            *left.columns,
            *right.columns,
            F.levenshtein(left_col, right_col, max_distance).alias("distance"),
        )
        .filter(F.col("distance").between(0, max_distance))
        .distinct()
    )


def _split_into_segments(df: DataFrame, num_segments: int) -> DataFrame:
    """Explode to one row per segment (`_piece`) of a string of `_length`, with its `_start` and `_size`."""
    start, end = (
        f"CAST({index} * _length DIV {num_segments} AS INT)"
        for index in ("_piece", "(_piece + 1)")
    )
    exploded = df.withColumn("_piece", F.explode(F.lit(list(range(num_segments)))))
    return exploded.withColumns(
        {"_start": F.expr(start), "_size": F.expr(f"{end} - {start}")}
    )
