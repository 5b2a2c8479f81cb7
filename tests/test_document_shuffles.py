"""Tests for the shuffle overhead that documents add to a settlement."""

from pyspark.sql import functions as F

from tests.measuring import collect_metric
from tests.sample import values
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import materialize

NUMBERS = 500
NUMBER_BYTES = 128


def test_document_numbers_are_not_shuffled_with_scans(spark, sample):
    # Duplicate each ticket under many synthetic, incompressible document numbers.
    numbers = F.broadcast(spark.range(NUMBERS))
    tickets = sample.tickets.crossJoin(numbers).withColumn(
        "document", F.expr("sha2(concat(ticketnumber, id), 512)")
    )
    tables = sample.replacing({"tickets": materialize(tickets.drop("id"), "tickets")})
    detail = Settlement.of(tables).share("documents").sales_detail()
    assert (
        collect_metric(detail, "ShuffleExchangeExec", "shuffleBytesWritten")
        < NUMBERS * NUMBER_BYTES
    )
    expected = (
        Settlement.of(sample)
        .sales_detail()
        .withColumn("grossamount", F.col("grossamount") * NUMBERS)
    )
    assert (
        values(detail, "id", "item", "grossamount")
        == values(expected, "id", "item", "grossamount")
        != []
    )
