"""Entry points that fit each model to a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.anomalies import closure_features, rank_closures
from tillbook.models.cancellations import score_sales
from tillbook.models.elasticity import fit_elasticities
from tillbook.models.forecasts import forecast_item_demand, forecast_store_sales
from tillbook.models.segments import segment_registers, build_hourly_sales_profiles
from tillbook.operators.scans import sold_scans, compute_sold_ticket_values
from tillbook.plans.settlement import Settlement
from tillbook.sources.tables import SourceTables

# Default prediction start dates. Models are trained on the data before the start date.
FORECAST_START_DATE = date(2024, 3, 18)
SCORING_START_DATE = date(2024, 3, 1)


def store_sales_forecast(
    spark: SparkSession, source_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each store's daily sales over a two-week horizon."""
    tables = SourceTables.in_folder(spark, source_dir)
    return forecast_store_sales(
        compute_sold_ticket_values(tables.ticketitems, tables.tickets), first_day
    )


def item_demand_forecast(
    spark: SparkSession, source_dir: str, first_week: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each item's chain-wide weekly quantity over a two-week horizon."""
    tables = SourceTables.in_folder(spark, source_dir)
    return forecast_item_demand(
        sold_scans(tables.ticketitems, tables.tickets), first_week
    )


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's weekly demand."""
    tables = SourceTables.in_folder(spark, source_dir)
    return fit_elasticities(sold_scans(tables.ticketitems, tables.tickets))


def register_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster registers into four segments by hourly sales profile."""
    return segment_registers(
        build_hourly_sales_profiles(SourceTables.in_folder(spark, source_dir).tickets)
    )


def cancellation_risk(
    spark: SparkSession, source_dir: str, first_day: date = SCORING_START_DATE
) -> DataFrame:
    """Estimate the cancellation probability of each recent sale."""
    tables = SourceTables.in_folder(spark, source_dir)
    return score_sales(tables.tickets, tables.ticketitems, first_day)


def closure_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each closure's anomaly score, the main reason for it, and its review rank within the store."""
    return rank_closures(
        closure_features(Settlement.of_folder(spark, source_dir).share("documents"))
    )
