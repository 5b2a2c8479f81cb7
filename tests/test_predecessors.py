"""Test that closures in a date range are selected without shuffling earlier history."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.jumble import generate_random_source
from tests.measuring import shuffled_rows
from tests.sample import SourceBuilder, parse_timestamp, single_day_parameters, values
from tillbook.operators import predecessors, relational
from tillbook.operators.closures import build_closure_ranges, select_closures
from tillbook.parameters import RunParameters
from tillbook.sources import scratch, tables

BOUND_COLUMNS = ["pos", "ticketnumberopened", "ticketnumberclosed"]


@pytest.fixture
def steps(monkeypatch) -> list[DataFrame]:
    """Record the DataFrames passed to `materialize` during a test so their plans can be inspected."""
    recorded_dfs = []
    original_materialize = scratch.materialize

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        recorded_dfs.append(df)
        return original_materialize(df, label)

    for module in (scratch, predecessors, tables):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return recorded_dfs


def registers_with_history(days: int) -> SourceBuilder:
    """Build closure history for four registers: one that closes daily, one idle, one with clock skew and one new."""
    source = SourceBuilder()
    for days_ago in range(1, days):
        opened = parse_timestamp("08:00") - timedelta(days_ago)
        closed = parse_timestamp("20:00") - timedelta(days_ago)
        for pos in (1, 2, 3) if days_ago >= 30 else (1, 3):
            source.closure(opened, closed, 10_000 - days_ago, pos=pos)
    source.closure(parse_timestamp("08:00") - timedelta(30), None, 77, pos=2).closure(
        parse_timestamp("09:00") - timedelta(20), "20:00", 5, pos=3
    )
    return (
        source.closure("08:00", "20:00", 10_000)
        .closure("08:00", "20:00", 9, pos=2)
        .closure(None, "20:00", 4, pos=4)
    )


def test_single_day_shuffle_row_count_is_independent_of_history_length(
    tables_of, steps
):
    shuffle_row_counts = []
    for days in (60, 3650):
        steps.clear()
        totals = tables_of(registers_with_history(days)).pos_totals
        closures = select_closures(totals, single_day_parameters())
        assert values(closures, *BOUND_COLUMNS) == [
            (1, 9999, 10_000),
            (2, 77, 9),
            (2, 9970, 9),
            (3, 9980, 5),
            (4, 0, 4),
        ]
        shuffle_row_counts.append(sum(map(shuffled_rows, [*steps, closures])))
    assert (
        shuffle_row_counts[0]
        == shuffle_row_counts[1]
        < shuffled_rows(build_closure_ranges(totals)) / 100
    )


@pytest.mark.parametrize(
    ("first_day", "last_day", "recent_days"),
    [
        ("20240220", "20240220", 7),
        ("20240210", "20240225", 0),
        (date.min, "20240201", 1),
        ("20240310", date.max, 2),
    ],
)
def test_incremental_closures_match_full_history_computation(
    tables_of, monkeypatch, first_day, last_day, recent_days
):
    monkeypatch.setattr(predecessors, "RECENT_DAYS", recent_days)
    if not recent_days:
        monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    totals = tables_of(generate_random_source(seed=2)).pos_totals
    parameters = RunParameters(first_day=first_day, last_day=last_day)
    expected = values(build_closure_ranges(totals, *parameters.closing_days))
    assert values(select_closures(totals, parameters)) == expected != []
