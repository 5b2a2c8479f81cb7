"""Check that items outside the monthly top N keep their rank without their amounts being shuffled further."""

from pyspark.sql import functions as F

from tests.measuring import collect_metric
from tests.sample import values
from tillbook.analytics.items import rank_best_sellers
from tillbook.functions.money import AMOUNT_TYPE
from tillbook.sources.scratch import materialize

ITEMS = 10_000


def test_amounts_outside_top_n_are_not_shuffled_after_ranking(spark):
    # Each amount has seven incompressible bytes.
    amounts = {
        name: F.xxhash64("id", F.lit(name)) % 2**56
        for name in ("grossamount", "umquantity")
    }
    sales = spark.range(ITEMS).select(
        F.lit(101).alias("localid"),
        F.expr("timestamp_ntz'2024-03-05' AS closed"),
        F.expr("string(id) AS item"),
        *(
            (units.cast("decimal(19)") / 10**4).cast(AMOUNT_TYPE).alias(name)
            for name, units in amounts.items()
        ),
    )
    detail = materialize(sales, "detail")
    top_n_bytes, all_items_bytes = (
        collect_metric(
            rank_best_sellers(detail, top_n),
            "ShuffleExchangeExec",
            "shuffleBytesWritten",
        )
        for top_n in (10, ITEMS)
    )
    assert all_items_bytes - top_n_bytes > 14 * (ITEMS - 10)


def test_reports_previous_rank_outside_top_n(spark):
    detail = spark.range(60).selectExpr(
        "101L AS localid",
        "if(id < 30, timestamp_ntz'2024-02-05', timestamp_ntz'2024-03-05') AS closed",
        "string(id % 30) AS item",
        f"cast(if(id < 30, -id, id * 10000000000000) AS {AMOUNT_TYPE}) AS grossamount",
        f"cast(1 AS {AMOUNT_TYPE}) AS umquantity",
    )
    assert values(rank_best_sellers(detail, 1), "item", "gross", "previous_place") == [
        ("0", 0, None),
        ("29", 59e13, 30),
    ]
