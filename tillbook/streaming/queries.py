"""Queries that replay the full history in a source directory through each streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import SourceTables
from tillbook.streaming.payments import HourlyTakings, SalePayments
from tillbook.streaming.registers import RegisterActivity, RegisterStatus
from tillbook.streaming.tickets import TicketDeduplication, UploadUpsert
