"""Test that ticket and scan row layouts improve shuffle compression. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.measuring import collect_metric
from tillbook.keys import REGISTER, REGISTER_DAY, TICKET_COLUMNS
from tillbook.operators.narrowing import build_label_dictionary, repartition_encoded
from tillbook.operators.sales import build_document_lines
from tillbook.operators.tickets import assign_documents
from tillbook.parameters import Bounds
from tillbook.sources.scratch import materialize

TICKET_COUNT = 6000


@pytest.fixture(scope="module")
def tickets(spark) -> DataFrame:
    df = spark.range(TICKET_COUNT, numPartitions=1).selectExpr(
        "101 + pmod(xxhash64(id), 20) AS localid",
        "1L AS pos",
        "localid * 7919 + id div 20 AS ticketnumber",
        "timestampadd(MILLISECOND, id * 9000 + pmod(xxhash64(id, 1), 9000), timestamp_ntz'2024-03-05') AS opendate",
        "string(ticketnumber + 5000000) AS document",
        "'sale' AS documenttype",
        "'TEL' AS invoicetype",
        "cast(xxhash64(id, 2) % 5 AS decimal(19,4)) AS rounded",
    )
    return materialize(df, "tickets")


def shuffled_bytes(df: DataFrame) -> int:
    return collect_metric(df, "ShuffleExchangeExec", "shuffleBytesWritten")


def test_ticket_closure_join_shuffles_fewer_bytes_than_plain_repartition(tickets):
    dated_df = tickets.withColumn("day", F.to_date("opendate"))
    ranges = dated_df.selectExpr(
        *REGISTER_DAY, "0L AS ticketnumberopened", "9999999L AS ticketnumberclosed"
    ).distinct()
    assigned_df = assign_documents(
        tickets, F.broadcast(materialize(ranges, "days")), Bounds.INCLUSIVE, 2
    )
    assert shuffled_bytes(assigned_df) < 0.95 * shuffled_bytes(
        dated_df.repartition(2, *REGISTER_DAY)
    )
    assert (
        assigned_df.agg(F.sum("copies"), F.sum("rounded")).first()
        == tickets.agg(F.count("*"), F.sum("rounded")).first()
    )


def test_adjacent_product_and_price_columns_reduce_shuffle_bytes(tickets, sample):
    generated_scans = tickets.withColumn(
        "place", F.explode(F.array(*map(F.lit, range(3))))
    ).selectExpr(
        "1L AS measure",
        *TICKET_COLUMNS,
        "string(pmod(xxhash64(opendate, place), 100)) AS item",
        "concat('Item ', item) AS description",
        "cast(1 + pmod(xxhash64(place, opendate), 3) AS decimal(19,4)) AS umsignedquantity",
        "cast(pmod(xxhash64(item), 9000) AS decimal(19,4)) AS unitamount",
        "cast(umsignedquantity * unitamount AS decimal(19,4)) AS signednationalamount",
    )
    scans = materialize(generated_scans, "scans")
    document = materialize(tickets.limit(1).withColumn("copies", F.lit(1)), "documents")
    lines = build_document_lines(scans, sample.discounts, document, 3)
    baseline_df = repartition_encoded(
        scans,
        REGISTER,
        3,
        build_label_dictionary(scans, ["item", "description", "measure"]),
    )
    assert shuffled_bytes(lines) < 0.95 * shuffled_bytes(baseline_df)
    expected = scans.join(document, TICKET_COLUMNS).agg(F.sum("signednationalamount"))
    assert lines.agg(F.sum("amount")).first() == expected.first()
