"""Prune candidate groups in a set similarity join with a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are grouped, and the matrix stores the union of each group's tokens. A query's overlap with that union is
an upper bound on its overlap with any member, so most groups can be pruned without comparing their members. The
grouping affects how tight the bound is, but never its correctness.

Each set is a row with a `node` ID, its `tokens`, their count (`n_shingles`), a MinHash `signature`, and the number of
tokens that may also occur in other sets (`shareable`).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, random_constants
from tillbook.llm.corpus import staged
from tillbook.operators.relational import (
    allowing_skew_split,
    disable_broadcast,
    bloom_prefilter,
)

SIGNATURE_SIZE = 64

# Number of MinHash values per set that are used as bucket keys to find candidate groups.
_OFFERS = 8
# Minimum estimated similarity between a set and its group leader, as a fraction of the join threshold.
_LIKENESS = 0.6
_HASH_MULTIPLIERS = random_constants(SIGNATURE_SIZE, seed=13) | np.uint64(1)


def minhash_signatures(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature for each of the sets concatenated in `tokens`. All sets must be non-empty."""
    starts = lengths_to_offsets(sizes)[:-1]
    min_hashes = [
        np.minimum.reduceat(tokens * multiplier, starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    return np.column_stack(min_hashes).view(np.int64)


def match_size_bounds(max_overlap: Column, percent: int) -> dict[str, Column]:
    """Return the minimum (`least`) and maximum (`most`) size of a matching set, given `max_overlap` shared tokens."""
    size = F.col("n_shingles")
    max_size = (
        F.call_function("div", (100 + percent) * max_overlap, F.lit(percent)) - size
    )
    return {
        "least": F.call_function("div", percent * size + 99, F.lit(100)),
        "most": max_size,
    }


def passes_size_filter() -> Column:
    """Check whether the range from `match_size_bounds` overlaps the range from `smallest` to `largest`."""
    return F.greatest("least", "smallest") <= F.least("most", "largest")


@dataclass(frozen=True)
class TokenGroupMatrix:
    """An index of grouped sets for a similarity join with a Jaccard threshold of `percent`.

    Attributes:
        members: One row per set, with its `group` and its `centrality` among similar sets.
        groups: One row per `group`, with its `rank` by member count and its `smallest` and `largest` set sizes.
        unions: One row per `group` and distinct `token` among its members.
    """

    percent: int
    members: DataFrame
    groups: DataFrame
    unions: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, percent: int) -> Self:
        members = staged(
            sets.drop("signature").join(
                disable_broadcast(_assign_groups(sets, percent)), "node"
            ),
            "members",
        )
        groups = members.groupBy("group").agg(
            F.struct(F.count("*").alias("members"), "group").alias("rank"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
        unions = members.select(F.explode("tokens").alias("token"), "group").distinct()
        return cls(percent, members, staged(groups, "groups"), staged(unions, "unions"))

    def openings(self) -> DataFrame:
        """Return the candidate (`node`, `group`) pairs to search, with their `match_size_bounds`.

        A node's candidates are its own group (`is_own`) and any groups not pruned by the overlap bound. Cross-group
        pairs only need to be found in one direction, so nodes skip lower-ranked groups, and members of the largest
        group search no others.
        """
        own_groups = self.members.selectExpr(
            "node", "n_shingles", "group", "shareable AS overlap", "true AS is_own"
        )
        return (
            own_groups.unionByName(self._overlaps().withColumn("is_own", F.lit(False)))
            .withColumns(match_size_bounds(F.col("overlap"), self.percent))
            .join(self.groups, "group")
            .filter(
                passes_size_filter() & ~(F.col("is_own") & (F.col("rank.members") == 1))
            )
            .select("node", "group", "is_own", "least", "most")
        )

    def _overlaps(self) -> DataFrame:
        """Compute each member's `overlap` with the token unions of other groups that could meet the threshold.

        Uses prefix filtering: a union with enough overlap must contain one of the member's rarest tokens, so only those
        are looked up. A passage common to many groups thus produces no candidates unless it makes up most of a text.

        Only tokens that also occur in a higher-ranked group can contribute. These are computed once per group, so the
        many near-duplicates in a large group do not each look up the tokens it shares with a few small groups.
        """
        shared_tokens = staged(
            self.unions.groupBy("token").count().filter("count > 1"), "shared-tokens"
        )
        shared_unions = staged(
            bloom_prefilter(self.unions, shared_tokens, ["token"]), "shared-unions"
        )
        token_stats = shared_unions.join(self.groups, "group").groupBy("token")
        token_stats = token_stats.agg(
            F.count("*").alias("count"), F.max("rank")["group"].alias("highest")
        ).filter("count > 1")
        outranked = shared_unions.join(
            allowing_skew_split(token_stats), "token"
        ).filter("group != highest")
        outranked = staged(outranked.drop("highest"), "outranked-unions")
        tokens = self.members.select(
            "node", "group", "n_shingles", F.explode("tokens").alias("token")
        )
        queries = (
            bloom_prefilter(tokens, outranked, ["token", "group"])
            .join(outranked.hint("shuffle_hash"), ["token", "group"])
            .groupBy("node", "group", "n_shingles")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                    "tokens"
                )
            )
            .withColumns(match_size_bounds(F.size("tokens").cast("long"), self.percent))
            .filter("least <= most")
            .join(self.groups.selectExpr("group", "rank AS own_rank"), "group")
            .drop("group")
        )
        queries = staged(queries, "queries")
        prefix_tokens = F.slice(
            "tokens", 1, (F.size("tokens") - F.col("least") + 1).cast("int")
        )
        candidates = (
            queries.select(
                "node",
                "own_rank",
                "least",
                "most",
                F.explode(prefix_tokens).alias("token"),
            )
            .join(shared_unions.join(self.groups, "group"), "token")
            .filter((F.col("own_rank") < F.col("rank")) & passes_size_filter())
            .select("node", "group")
            .distinct()
        )
        return (
            candidates.join(queries, "node")
            .select("node", "n_shingles", "group", F.explode("tokens").alias("token"))
            .join(shared_unions, ["token", "group"], "left_semi")
            .groupBy("node", "n_shingles", "group")
            .agg(F.count("*").alias("overlap"))
        )


def _assign_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each `node` to the `group` of the most central similar set that shares a MinHash bucket with it.

    An original text has the most MinHash collisions with texts derived from it, so near-duplicates cluster around it.
    """
    bucket_keys = ["hash", "function"]
    buckets = sets.select(
        "node",
        F.expr("shareable / n_shingles AS share"),
        F.posexplode("signature").alias("function", "hash"),
    )
    centrality = F.struct(F.sum("count").alias("fellows"), "share", "node").alias(
        "centrality"
    )
    ranked = buckets.join(
        disable_broadcast(allowing_skew_split(buckets.groupBy(*bucket_keys).count())),
        bucket_keys,
    )
    ranked = ranked.groupBy("node", "share").agg(centrality).drop("share")
    ranked = staged(
        ranked.join(sets.select("node", "signature"), "node"), "centralities"
    )

    probes = ranked.select(
        "node",
        "centrality",
        F.posexplode(F.slice("signature", 1, _OFFERS)).alias(*bucket_keys[::-1]),
    )
    leaders = probes.groupBy(*bucket_keys).agg(
        F.max("centrality")["node"].alias("group")
    )
    signature_overlap = F.size(F.array_intersect("signature", "leader_signature"))
    assignments = (
        probes.join(allowing_skew_split(leaders), bucket_keys)
        .select("node", "group")
        .distinct()
        .join(ranked.select("node", "signature"), "node")
        .join(
            ranked.selectExpr(
                "node AS group", "centrality AS leader", "signature AS leader_signature"
            ),
            "group",
        )
        .filter(signature_overlap >= _LIKENESS * percent / 100 * SIGNATURE_SIZE)
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("group"))
    )
    return ranked.join(assignments, "node", "left").select(
        "node", "centrality", F.coalesce("group", "node").alias("group")
    )
