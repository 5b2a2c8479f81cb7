"""Build a Spark session with the recommended settings for tillbook jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default. Numeric overflow must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache size of 100, and a backfill reuses them for each month.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session-scoped artifacts are added, and per-session class loaders slow down every plan compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A few megabytes of item scans contain hundreds of thousands of rows to aggregate, enough for several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("tillbook")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
