"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import allowing_skew_split
from tillbook.sources.scratch import materialize, materialize_with_count

# Reusing a seed for a few iterations contracts hubs quickly; reseeding avoids worst-case orderings along paths.
_ITERATIONS_PER_SEED = 3


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that `a` < `b`, and deduplicate the edges."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def neighbours(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as `node` and `neighbour`."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (smallest node) and `component_size` of each `node` with an edge (`a`, `b`) to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into its
    neighbour with the highest random priority. The number of iterations is logarithmic in component size,
    regardless of diameter, and each iteration processes fewer edges than the previous one.
    """
    remaining_edges, edge_count = materialize_with_count(
        to_undirected_edges(edges), "links"
    )
    mappings = [_select_representatives(remaining_edges, draw=0)]
    while edge_count:
        remaining_edges, edge_count = materialize_with_count(
            _contract_edges(remaining_edges, mappings[-1]), "links"
        )
        if edge_count:
            mappings.append(
                _select_representatives(
                    remaining_edges, draw=len(mappings) // _ITERATIONS_PER_SEED
                )
            )
    members = mappings.pop()
    for mapping in reversed(mappings):
        roots = allowing_skew_split(members.toDF("leader", "final_leader"))
        members = mapping.join(roots, "leader", "left").selectExpr(
            "node", "coalesce(final_leader, leader) AS leader"
        )
    members = materialize(members, "members")
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(allowing_skew_split(components), "leader").drop("leader")


def _select_representatives(edges: DataFrame, draw: int) -> DataFrame:
    """Pick each node's `leader` from itself and its neighbours by highest hash priority, seeded with `draw`."""

    def with_priority(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(draw), name).alias("priority"), F.col(name).alias("node")
        )

    highest_priority = F.max(
        F.greatest(with_priority("node"), with_priority("neighbour"))
    )
    return (
        neighbours(edges).groupBy("node").agg(highest_priority["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(
            allowing_skew_split(representatives.toDF(endpoint, "leader")), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return to_undirected_edges(edges)
