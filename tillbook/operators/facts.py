"""Conform settlement results to the warehouse's fact table schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import codes
from tillbook.sources.schemas import FACT_TABLES, SEND_FLAGS, conform_to_schema


def conform_to_fact_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the fact table's schema, setting any send flags to not sent."""
    flagged = df.withColumns(dict.fromkeys(SEND_FLAGS, F.lit(codes.NOT_SENT)))
    return conform_to_schema(flagged, FACT_TABLES[table])
