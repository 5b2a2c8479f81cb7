"""Test settlement partitioned by register: shuffle counts and equivalence with the skew fallback plan."""

import gzip

import pytest

from tests.jumble import generate_random_source
from tests.measuring import count_shuffles_per_scan
from tests.sample import values
from tillbook.operators.registers import estimate_register_partitions
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import sparing_disk


@pytest.mark.parametrize("output", [Settlement.sales_detail, Settlement.item_prices])
def test_scans_are_shuffled_once_when_each_register_fits_in_one_task(
    sample, set_option, output
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert count_shuffles_per_scan(output(Settlement.of(sample)), "ticketitems") == [1]


def test_payments_are_shuffled_once_when_each_register_fits_in_one_task(
    sample, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert count_shuffles_per_scan(
        Settlement.of(sample).payment_totals(), "payments"
    ) == [1]


def test_register_partitioned_materialized_and_skew_fallback_plans_produce_same_rows(
    tables_of, set_option
):
    def collect_outputs(settlement: Settlement) -> list[list[tuple]]:
        return [
            values(df)
            for df in (
                settlement.sales_detail(),
                settlement.item_prices(),
                settlement.paid,
            )
        ]

    tables = tables_of(generate_random_source(seed=2))
    assert estimate_register_partitions(
        tables.ticketitems, tables.discounts, tables.tickets
    )
    partitioned = collect_outputs(Settlement.of(tables))
    materialized = collect_outputs(Settlement.of(tables).share("all_lines"))
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    assert estimate_register_partitions(tables.tickets) is None
    assert partitioned == materialized == collect_outputs(
        Settlement.of(tables)
    ) and all(partitioned)


def test_overlapping_jobs_restore_session_config(spark):
    config_keys = [
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "spark.sql.files.maxPartitionBytes",
    ]
    original_values = list(map(spark.conf.get, config_keys))
    contexts = [sparing_disk(spark), sparing_disk(spark)]
    for context in contexts:
        context.__enter__()
    overridden_values = list(map(spark.conf.get, config_keys))
    for context in contexts:
        context.__exit__(None, None, None)
    assert (
        overridden_values != original_values == list(map(spark.conf.get, config_keys))
    )
