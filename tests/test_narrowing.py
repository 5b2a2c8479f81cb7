"""Test that shuffle size optimizations reduce shuffled bytes without changing row values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.measuring import collect_metric, shuffle_keys
from tests.sample import create_df, values
from tillbook.operators import guides, narrowing, registers, sales
from tillbook.operators.narrowing import build_label_dictionary, repartition_encoded
from tillbook.operators.tickets import is_guide
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import materialize

PRODUCTS = 500
DESCRIPTION_BYTES = 128


@pytest.fixture(scope="module")
def wordy(spark, sample):
    """Return the sample with each scan replicated across many synthetic products with incompressible descriptions."""
    products = F.broadcast(
        spark.range(PRODUCTS).selectExpr(
            "string(id) AS item", "sha2(string(id), 512) description"
        )
    )
    scans = (
        sample.ticketitems.drop("item", "description")
        .crossJoin(products)
        .unionByName(sample.ticketitems)
    )
    return sample.replacing(
        {"ticketitems": materialize(scans.select(*sample.ticketitems.columns), "scans")}
    )


@pytest.fixture
def several_tasks(monkeypatch):
    monkeypatch.setattr(registers, "TASK_ROWS", 2000)


def test_repartition_encoded_preserves_rare_labels_and_extreme_amounts(
    spark, monkeypatch
):
    monkeypatch.setattr(narrowing, "MAX_LABELS", 2)
    amounts = [
        Decimal(text)
        for text in (
            "0.0001",
            "-99999999999999.9999",
            "100000000000000",
            "-999999999999999.9999",
        )
    ]
    labels = [
        *[("a", "milk")] * 3,
        *[("a", "Milk ")] * 2,
        ("", ""),
        ("a", None),
        (None, None),
        *[("b", "x" * 300)] * 4,
    ]
    scans = [
        (pos, *label, amount)
        for pos, label in enumerate(labels)
        for amount in [*amounts, None]
    ]
    df = create_df(
        spark,
        "pos long, item string, description string, amount decimal(19,4)",
        scans * 2,
    )
    label_dictionary = build_label_dictionary(df, ["item", "description"])
    assert values(label_dictionary, "description") == [("Milk ",), ("milk",)]
    repartitioned_df = repartition_encoded(df, ["pos"], 3, label_dictionary)
    assert repartitioned_df.dtypes == df.dtypes and values(repartitioned_df) == values(
        df
    )


def test_scans_are_shuffled_without_descriptions(wordy, several_tasks):
    shuffle_bytes = collect_metric(
        Settlement.of(wordy).all_lines, "ShuffleExchangeExec", "shuffleBytesWritten"
    )
    assert shuffle_bytes < wordy.ticketitems.count() * DESCRIPTION_BYTES / 3


def test_dictionary_encoded_and_skew_fallback_plans_produce_same_lines(
    wordy, several_tasks, monkeypatch, set_option
):
    monkeypatch.setattr(narrowing, "MAX_LABELS", PRODUCTS // 2)
    encoded_plan_df = Settlement.of(wordy).sale_lines
    expected = values(encoded_plan_df)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    assert (
        values(Settlement.of(wordy).sale_lines, *encoded_plan_df.columns) == expected
        and len(expected) > PRODUCTS
    )


def test_guide_detail_does_not_shuffle_by_item(wordy):
    settlement = Settlement.of(wordy).share("guide_items")
    items = materialize(settlement.with_destinations(settlement.guide_items), "items")
    shuffles = shuffle_keys(guides.guide_detail(items))
    assert shuffles and all("item" not in keys for keys in shuffles)


def test_sale_line_aggregations_shuffle_once_by_closure_key(wordy):
    lines = Settlement.of(wordy).share("sale_lines").sale_lines
    for df in (
        sales.sales_detail(lines),
        sales.item_prices(lines, wordy.measure_units),
    ):
        assert shuffle_keys(df) == [["closed", "localid", "pos"]]


def test_guide_sums_are_populated_only_for_guide_lines(sample):
    has_sums_df = (
        Settlement.of(sample)
        .all_lines.groupBy(is_guide())
        .agg(F.count(F.coalesce(*guides.ITEM_SUMS)) > 0)
    )
    assert dict(has_sums_df.collect()) == {False: False, True: True}
