"""Check basket analysis and item tracing against brute-force results, and sketches against exact counts."""

import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import connect
from tests.sample import SourceBuilder, parse_timestamp, create_df, scan, values
from tillbook.analytics import queries
from tillbook.analytics.baskets import (
    _pair_up,
    build_basket_items,
    find_frequent_itemsets,
    find_item_pairs,
)
from tillbook.analytics.items import group_related_item_codes
from tillbook.analytics.sketches import find_heavy_hitters
from tillbook.analytics.transfers import trace_items
from tillbook.definitions import build_sql


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(6)
    sizes = [*(rng.randint(1, 4) for _ in range(60)), *range(5, 13)]
    return [sorted(rng.sample("ABCDEFGHIJKñ", size)) for size in sizes]


@pytest.fixture(scope="module")
def members(tables_of, baskets):
    source = SourceBuilder().ticket(-1, "09:00", scan("A", 0)).ticket(0, "09:00")
    for number, basket in enumerate(baskets):
        excluded_scans = [
            scan(None),
            scan("voided"),
            scan("voided", -1),
            scan("unweighed", None),
        ]
        source.ticket(
            number, "09:00", *map(scan, [*basket, basket[0]]), *excluded_scans
        )
    tables = tables_of(source)
    return build_basket_items(tables.ticketitems, tables.tickets)


@pytest.mark.parametrize("chunk_size", [3, 100])
def test_pair_counts_are_exact_for_any_chunk_size(baskets, members, chunk_size):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = values(
        find_item_pairs(members, min_baskets=5, chunk_size=chunk_size),
        "item_a",
        "item_b",
        "baskets",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 5
    )


@pytest.mark.parametrize(
    ("min_share", "min_count", "chunk"),
    [(Fraction(1, 1000), 3, 100), (Fraction(1, 10), 7, 3)],
)
def test_finds_frequent_itemsets_of_every_size(
    baskets, members, min_share, min_count, chunk
):
    subsets = (
        subset
        for basket in baskets
        for size in range(2, 13)
        for subset in combinations(basket, size)
    )
    actual = values(
        find_frequent_itemsets(members, 3, min_share, chunk), "itemset", "baskets"
    )
    assert actual == sorted(
        (list(subset), count)
        for subset, count in Counter(subsets).items()
        if count >= min_count
    )


def test_large_basket_is_counted_without_pair_explosion(spark, monkeypatch):
    items = [f"{i:04}" for i in range(5000)]
    transactions = [items, *[items[:3]] * 4, *([item] for item in items * 4)]
    rows = [
        ("09:00", number, 101, 1, item)
        for number, basket in enumerate(transactions)
        for item in basket
    ]
    basket_items = create_df(
        spark,
        "opendate timestamp_ntz, ticketnumber long, localid long, pos long, item string",
        rows,
    )
    pair_dfs = []

    def spy_pair_up(*args):
        pair_dfs.append(_pair_up(*args))
        return pair_dfs[-1]

    monkeypatch.setattr("tillbook.analytics.baskets._pair_up", spy_pair_up)
    actual = values(
        find_frequent_itemsets(basket_items, min_share=Fraction(0)),
        "itemset",
        "baskets",
    )
    assert actual == sorted(
        (list(subset), 5) for size in (2, 3) for subset in combinations(items[:3], size)
    )
    assert [pairs.count() for pairs in pair_dfs] == [12, 4]


def test_groups_item_codes_transitively_by_non_blank_description(spark):
    linked_rows = [("42", "Tea"), ("0042", " TEA "), ("0042", "Green"), ("7", "green")]
    rows = [*linked_rows, ("8", " "), ("9", " "), (None, "Tea")]
    groups = group_related_item_codes(
        create_df(spark, "item string, description string", rows)
    )
    assert values(groups) == [
        ("0042", "0042", 3),
        ("42", "0042", 3),
        ("7", "0042", 3),
        ("8", "8", 1),
        ("9", "9", 1),
    ]


def test_trace_respects_time_order_and_tracks_earliest_arrival_and_min_hops_separately(
    spark,
):
    transfers = [
        (1, 2, 8),
        (2, 3, 8),
        (1, 3, 15),
        (3, 4, 10),
        (4, 2, 11),
        (4, 1, 11),
        (2, 5, 7),
        (3, 0, 20),
    ]
    rows = [
        ("A", 1, sender, receiver, date(2024, 3, 5), f"{hour:02}:00:00")
        for sender, receiver, hour in transfers
    ]
    lines = create_df(
        spark,
        "item string, quantity long, localid long, localiddestino long, date date, hour string",
        rows,
    )
    assert values(trace_items(lines, origin=1)) == [
        ("A", 2, parse_timestamp("08:00"), 1),
        ("A", 3, parse_timestamp("08:00"), 1),
        ("A", 4, parse_timestamp("10:00"), 3),
    ]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'nearly' ELSE CAST(id AS STRING) END AS item"
    scans = spark.range(400_000, numPartitions=5).selectExpr(
        item_expr, "TIMESTAMP_NTZ '2024-03-05 09:00:00' AS opendate"
    )
    assert values(find_heavy_hitters(scans), "item", "scan_estimate") == [
        ("frequent", pytest.approx(2000, abs=160))
    ]


class TestSketches:
    @pytest.fixture
    def source_dir(self, data_dir):
        return str(data_dir / "sf0.1")

    @pytest.fixture
    def exactly(self, source_dir):
        connection = connect(source_dir)
        connection.execute(f"CREATE VIEW sold AS {build_sql('sold_scans')}")
        return lambda sql: connection.sql(sql).fetchall()

    def test_quantiles_are_within_their_rank_error(self, spark, source_dir, exactly):
        ticket_values = exactly("""SELECT localid, list(value) FROM (
                   SELECT localid, sum(signednationalamount)::DOUBLE AS value FROM sold
                   GROUP BY localid, pos, ticketnumber, opendate HAVING value IS NOT NULL)
               GROUP BY ROLLUP (localid)""")
        estimates = {
            row.localid: row
            for row in queries.approx_ticket_quantiles(spark, source_dir).collect()
        }
        assert len(estimates) == len(ticket_values)
        for store, store_values in ticket_values:
            exact, row = np.array(store_values), estimates[store]
            assert row.ticket_count == len(exact)
            for quantile, estimate in {
                0.5: row.p50,
                0.9: row.p90,
                0.99: row.p99,
            }.items():
                assert (exact < estimate).sum() <= (quantile + 0.002) * len(exact) + 1
                assert (exact <= estimate).sum() >= (quantile - 0.002) * len(exact) - 1

    def test_reach_is_within_five_percent(self, spark, source_dir, exactly):
        counts = exactly(
            """SELECT item, date_trunc('month', opendate)::DATE AS month, count(*),
                      count(DISTINCT (localid, pos, ticketnumber, opendate))
               FROM sold WHERE item IS NOT NULL GROUP BY item, ROLLUP (month)"""
        )
        estimates = {
            row[:2]: row
            for row in queries.approx_item_reach(spark, source_dir).collect()
        }
        assert len(estimates) == len(counts)
        for item, month, scan_count, ticket_count in counts:
            assert estimates[item, month].scan_count == scan_count
            assert estimates[item, month].ticket_estimate == pytest.approx(
                ticket_count, rel=0.05
            )

    def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
        self, spark, source_dir, exactly
    ):
        counts = exactly(
            """SELECT date_trunc('week', opendate)::DATE AS week, item, count(*), sum(count(*)) OVER (PARTITION BY week)
               FROM ticketitems WHERE item IS NOT NULL AND opendate IS NOT NULL GROUP BY week, item"""
        )
        estimates = {
            row[:2]: row
            for row in queries.approx_frequent_items(spark, source_dir).collect()
        }
        for week, item, scan_count, week_scans in counts:
            if row := estimates.get((week, item)):
                assert (
                    row.week_scans == week_scans and scan_count >= 0.0042 * week_scans
                )
                assert abs(row.scan_estimate - scan_count) <= 0.0004 * week_scans
            else:
                assert scan_count < 0.005 * week_scans
