"""Cluster registers by hourly sales profile, to plan closing and load times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import HOURS_PER_DAY
from tillbook.functions.money import sum_or_zero
from tillbook.keys import REGISTER
from tillbook.operators.relational import count_rows
from tillbook.operators.tickets import is_sale, get_ticket_keys
from tillbook.sources.scratch import materialize

Centroid = tuple[float, ...]

# Round centroids so that results do not depend on floating-point summation order.
_DECIMAL_PLACES = 12


def build_hourly_sales_profiles(tickets: DataFrame, min_sales: int = 50) -> DataFrame:
    """Compute the share of sales per hour of day (`profile`) for each register with at least `min_sales` sales."""
    sales = get_ticket_keys(tickets.filter(is_sale())).withColumn(
        "hour", F.hour("opendate")
    )
    sales_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "sales")))
    profile = F.transform(
        F.lit(list(range(HOURS_PER_DAY))),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("ticket_count"),
    )
    return (
        count_rows(sales, [*REGISTER, "hour"], "sales")
        .groupBy(*REGISTER)
        .agg(sum_or_zero("sales").alias("ticket_count"), sales_by_hour.alias("by_hour"))
        .filter(F.col("ticket_count") >= min_sales)
        .select(*REGISTER, "ticket_count", profile.alias("profile"))
    )


def segment_registers(
    profiles: DataFrame, num_segments: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Assign each register a `segment` using k-means, and add the `distance` from its profile to the centroid.

    Clusters are initialized from each register's peak daypart, and no iteration can worsen the fit. Unlike
    random initialization, this gives the same segments regardless of partitioning.
    """
    profiles = materialize(profiles, "profiles")
    segment = _peak_daypart(num_segments)
    centroids = _compute_centroids(profiles, segment)
    for _ in range(max_iterations if centroids else 0):
        previous_centroids = _reseed_empty_clusters(
            profiles, list(centroids.values()), num_segments
        )
        segment = _nearest_centroid(previous_centroids)["segment"]
        centroids = _compute_centroids(profiles, segment)
        if list(centroids.values()) == previous_centroids:
            break
    assigned = profiles.withColumn("segment", segment)
    distances = [
        F.when(F.col("segment") == index, _distance_to_centroid(centroid))
        for index, centroid in centroids.items()
    ]
    return assigned.withColumn("distance", F.coalesce(*distances, F.lit(0.0))).drop(
        "profile"
    )


def _peak_daypart(num_parts: int) -> Column:
    bounds = [HOURS_PER_DAY * part // num_parts for part in range(num_parts + 1)]
    shares = F.array(
        *(
            _sum(F.slice("profile", start + 1, end - start))
            for start, end in zip(bounds, bounds[1:])
        )
    )
    return (F.array_position(shares, F.array_max(shares)) - 1).cast("int")


def _compute_centroids(profiles: DataFrame, segment: Column) -> dict[int, Centroid]:
    means = (
        F.expr(f"round(avg(profile[{hour}]), {_DECIMAL_PLACES})")
        for hour in range(HOURS_PER_DAY)
    )
    rows = (
        profiles.withColumn("segment", segment).groupBy("segment").agg(*means).collect()
    )
    return {index: tuple(centroid) for index, *centroid in sorted(rows)}


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed one empty cluster with the profile farthest from its nearest centroid, if that distance is nonzero."""
    if len(centroids) == num_segments:
        return centroids
    farthest = profiles.agg(
        F.max(F.struct(_nearest_centroid(centroids)["distance"], "profile"))
    ).first()[0]
    distance, profile = farthest
    return (
        [*centroids, tuple(profile)]
        if round(distance, _DECIMAL_PLACES - 2)
        else centroids
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    candidates = (
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _distance_to_centroid(centroid: Centroid) -> Column:
    means = ", ".join(f"{mean!r}D" for mean in centroid)
    return F.sqrt(
        _sum(
            F.expr(
                f"zip_with(profile, array({means}), (share, mean) -> pow(share - mean, 2))"
            )
        )
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
