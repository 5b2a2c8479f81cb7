"""Use checksums to find the closures that match in two sets of tables, so only the rest need a row-level comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import bloom_prefilter, union_all
from tillbook.sources.scratch import materialize_with_metrics

_DIGESTS = ("_digest", "_other_digest")


def compare_checksums(
    first: Mapping[str, DataFrame], second: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the `first_rows` and `second_rows` counts and an `are_equal` flag per table (`dataset`) and `keys`.

    Groups are equal if their row counts and the order-independent sums of their 128-bit row hashes match. Each hash
    covers all columns of `first`. Only partial sums are shuffled.
    """

    def hash_rows(name: str) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = ", ".join(
            f"isnull(`{column}`), `{column}`" for column in first[name].columns
        )
        hashes = (
            f"xxhash64({seed}, {hash_inputs}) AS {digest}"
            for seed, digest in enumerate(_DIGESTS)
        )
        return _union_with_sign(name, first[name], second[name]).selectExpr(
            *keys, "dataset", "_sign", *hashes
        )

    # Split each long into 32-bit halves so that the sums do not overflow.
    halves = [
        half
        for digest in _DIGESTS
        for half in (f"shiftright({digest}, 32)", f"({digest} & {2**32 - 1})")
    ]
    are_equal = F.expr(
        " AND ".join(f"sum(_sign * {term}) = 0" for term in ("1", *halves))
    ).alias("are_equal")
    row_counts = [
        F.expr("count_if(_sign > 0) AS first_rows"),
        F.expr("count_if(_sign < 0) AS second_rows"),
    ]
    return (
        union_all(map(hash_rows, first))
        .groupBy(*keys, "dataset")
        .agg(*row_counts, are_equal)
    )


@dataclass(frozen=True)
class ChecksumScreening:
    """Result of screening two sets of tables. Each row is either counted in `decided` or left for row-level comparison.

    Attributes:
        decided: The groups from `compare_checksums` that are equal or exist on only one side.
        first: The remaining rows of each table on the first side.
        second: The remaining rows on the second side, with the same columns.
    """

    decided: DataFrame
    first: Mapping[str, DataFrame]
    second: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls,
        first: Mapping[str, DataFrame],
        second: Mapping[str, DataFrame],
        keys: Sequence[str],
    ) -> Self:
        """Screen by checksum, using only the tables and columns in `first`. Reads both sides once."""
        first, second = dict(first), {name: second[name] for name in first}
        needs_diff = F.expr("NOT are_equal AND first_rows > 0 AND second_rows > 0")
        group_keys = [*keys, "dataset"]
        groups, (tables_to_diff,) = materialize_with_metrics(
            compare_checksums(first, second, keys),
            "checksums",
            tables=F.collect_set(F.when(needs_diff, F.col("dataset"))),
        )
        groups_to_diff = groups.filter(needs_diff)
        table_needs_diff = F.col("dataset").isin(tables_to_diff)

        def get_rows_to_diff(name: str, sign: int) -> DataFrame:
            df = _union_with_sign(name, first[name], second[name]).filter(
                F.col("_sign") == sign
            )
            df = (
                bloom_prefilter(df, groups_to_diff, group_keys)
                if name in tables_to_diff
                else df.limit(0)
            )
            return df.select(*first[name].columns)

        # Bloom filter false positives are compared row by row, so exclude them here to avoid double counting.
        skipped_groups = bloom_prefilter(
            groups.filter(table_needs_diff), groups_to_diff, group_keys, "left_anti"
        )
        sides = (
            {name: get_rows_to_diff(name, sign) for name in first} for sign in (1, -1)
        )
        return cls(groups.filter(~table_needs_diff).unionByName(skipped_groups), *sides)


def _union_with_sign(name: str, first: DataFrame, second: DataFrame) -> DataFrame:
    columns = [*(f"`{column}`" for column in first.columns), f"'{name}' AS dataset"]
    return first.selectExpr(*columns, "1 AS _sign").union(
        second.selectExpr(*columns, "-1 AS _sign")
    )
