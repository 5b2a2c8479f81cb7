"""Test the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.sample import single_day_parameters, scan, make_sample_source, values
from tillbook.operators import relational
from tillbook.operators.sales import filter_known_measures, net_scans
from tillbook.operators.scans import sold_scans
from tillbook.plans.profiles import FactTables, Profile
from tillbook.plans.settlement import Settlement
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SourceTables


@pytest.fixture
def plan_of(capsys, set_option):
    set_option("spark.sql.maxMetadataStringLength", "10000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def large_cluster(set_option):
    """Configure Spark to plan small test data as if it were too large to broadcast or process in a single task."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.shuffle.partitions", "32")
    set_option("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def get_operators_after_scan(plan: str, table: str) -> list[list[str]]:
    """Return the operators from each file scan of a table up to the plan root, in execution order."""
    operator_paths, stack = [], []
    for indent, operator in re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE):
        stack = [(depth, node) for depth, node in stack if depth < len(indent)] + [
            (len(indent), operator)
        ]
        if "FileScan" in operator and re.search(f"Location: [^]]*{table}", operator):
            operator_paths.append([node for _, node in reversed(stack)])
    return operator_paths


def filter_exchanges(operators: list[str]) -> list[str]:
    return [operator for operator in operators if operator.startswith("Exchange")]


def test_output_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    sample, plan_of
):
    settlement = Settlement.of(sample)
    unshared = [
        settlement.sales_header(),
        settlement.sales_detail(),
        settlement.guide_detail(),
        settlement.verdicts,
    ]
    for df in [*unshared, *FactTables(settlement, Profile.LOAD).values()]:
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(df)
        )


def test_sales_header_reads_ticketitems_once_with_column_pruning(sample, plan_of):
    (file_scan,) = re.findall(
        r"FileScan.*ticketitems\.parquet.*",
        plan_of(Settlement.of(sample).sales_header()),
    )
    assert "signednationalamount" in file_scan and "umsignedquantity" not in file_scan


def test_incremental_run_pushes_down_date_and_store_filters(sample, plan_of):
    settlement = Settlement.of(sample, single_day_parameters(stores=[101]))
    (pushed_filters,) = re.findall(
        r"ticketitems\.parquet.*PushedFilters: (.*?\])",
        plan_of(settlement.sales_detail()),
    )
    assert "GreaterThanOrEqual(opendate,2024-03-05T00:00)" in pushed_filters
    assert "LessThan(opendate,2024-03-06T00:00)" in pushed_filters
    assert "EqualTo(localid,101)" in pushed_filters


def test_clock_skew_widens_date_filter_only_for_affected_register(
    sample, tables_of, plan_of
):
    source = make_sample_source().closure("2020-01-01", "19:00", 9, localid=103, pos=7)
    source.ticket(1, "2021-06-01 09:00", scan("old"), localid=103, pos=7)
    detail = Settlement.of(tables_of(source), single_day_parameters()).sales_detail()
    (pushed_filters,) = re.findall(
        r"ticketitems\.parquet.*PushedFilters: (.*?\])", plan_of(detail)
    )
    upper_bound = "LessThan(opendate,2024-03-06T00:00)"
    assert (
        re.search(
            r"Or\(.*2024-03-05T00:00.*2020-01-01T00:00.*localid,103.*pos,7",
            pushed_filters,
        )
        and upper_bound in pushed_filters
    )
    assert values(detail.where("localid = 103"), "item") == [("old",)]
    assert values(detail.where("localid != 103")) == values(
        Settlement.of(sample, single_day_parameters()).sales_detail()
    )


def test_sale_lines_shuffle_three_times_with_no_extra_shuffle_for_discounts(
    sample, plan_of, large_cluster
):
    settlement = Settlement.of(sample)
    for df in (
        settlement.sales_header(),
        settlement.sales_detail(),
        settlement.item_prices(),
    ):
        plan = plan_of(df)
        (item_ops,), (discount_ops,) = get_operators_after_scan(
            plan, "ticketitems"
        ), get_operators_after_scan(plan, "discounts")
        assert len(filter_exchanges(item_ops)) == 3 and filter_exchanges(
            discount_ops
        ) == filter_exchanges(item_ops)


def test_guide_header_deduplicates_ticket_keys_before_shuffle(
    sample, plan_of, large_cluster
):
    (operators,) = get_operators_after_scan(
        plan_of(Settlement.of(sample).guide_header()), "ticketitems"
    )
    partial_aggregate = re.sub(
        r"#\d+L?", "", operators[operators.index(filter_exchanges(operators)[0]) - 1]
    )
    assert (
        partial_aggregate
        == "HashAggregate(keys=[opendate, ticketnumber, localid, pos], functions=[])"
    )


def test_load_profile_reads_ticketitems_once(
    sample, plan_of, large_cluster, monkeypatch
):
    intermediate_dfs = []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        intermediate_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr("tillbook.plans.settlement.materialize", materialize_spy)
    outputs = list(
        FactTables(
            Settlement.of(sample, single_day_parameters()), Profile.LOAD
        ).values()
    )
    assert (
        sum(
            len(get_operators_after_scan(plan_of(df), "ticketitems"))
            for df in [*intermediate_dfs, *outputs]
        )
        == 1
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_at_ten_keys_per_row(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "FILTER_ROWS", 100)
    candidate_keys = [
        key
        for (key,) in values(
            relational.bloom_prefilter(spark.range(20_000), spark.range(1000), ["id"])
        )
    ]
    assert (
        candidate_keys[:1000] == list(range(1000)) and len(candidate_keys) < 1000 + 1900
    )


def test_lookup_is_broadcast_only_within_size_limit(
    sample, plan_of, large_cluster, monkeypatch
):
    assert "BroadcastExchange" in plan_of(
        Settlement.of(sample).share().payment_totals()
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    assert "BroadcastExchange" not in plan_of(
        Settlement.of(sample).share().payment_totals()
    )


def test_incremental_run_returns_same_rows_when_prefilter_capacity_is_exceeded(
    sample, monkeypatch
):
    expected = values(Settlement.of(sample, single_day_parameters()).sales_detail())
    monkeypatch.setattr(relational, "FILTER_ROWS", 1)
    assert (
        values(Settlement.of(sample, single_day_parameters()).sales_detail())
        == expected
    )


def test_skewed_ticket_is_preaggregated_or_split_across_tasks(
    spark, data_dir, plan_of, large_cluster
):
    tables = SourceTables.in_folder(spark, str(data_dir / "sf0.001"))
    single_scan_df = sold_scans(tables.ticketitems, tables.tickets).dropna().limit(1)
    hot_key_df = single_scan_df.withColumn(
        "signednationalamount", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    )
    skewed_df = tables.ticketitems.unionByName(hot_key_df).repartition(8)
    tables = tables.replacing({"ticketitems": materialize(skewed_df, "crowded")})
    item_totals = (
        sold_scans(tables.ticketitems, tables.tickets)
        .groupBy("item")
        .agg(F.sum("signednationalamount"))
    )
    item_totals.collect()
    assert "skew=true" in plan_of(item_totals)
    # The header needs no skew split: each task aggregates the ticket's scans into one row before the first shuffle.
    (operators,) = get_operators_after_scan(
        plan_of(Settlement.of(tables).sales_header()), "crowded"
    )
    assert (
        "partial_sum(signednationalamount"
        in operators[operators.index(filter_exchanges(operators)[0]) - 1]
    )


def test_duplicate_tickets_and_scans_are_counted_without_join_explosion(sample):
    num_copies = 100_000
    duplicated_tables = {
        name: relational.explode_copies(
            sample[name]
            .where("ticketnumber = 20")
            .withColumn("copies", F.lit(num_copies))
        )
        for name in ("tickets", "ticketitems", "payments")
    }
    settlement = Settlement.of(sample.replacing(duplicated_tables))
    assert values(settlement.sales_detail(), "umquantity") == [(num_copies**2,)] * 2
    assert (
        values(settlement.payment_totals(), "grossamount")
        == [(1190 * num_copies**2,)] * 2
    )
