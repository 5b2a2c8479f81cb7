"""Tests for counting changed rows between two warehouse snapshots."""

from tests.measuring import shuffled_rows
from tests.sample import values
from tillbook.jobs.controls import (
    compute_change_totals,
    count_rows_by_content,
    diff_tables,
)
from tillbook.operators.relational import union_all
from tillbook.sources.schemas import FACT_TABLES, conform_to_schema, create_empty_df


def test_diff_matches_full_comparison_without_shuffling_unchanged_closures(spark):
    schema = FACT_TABLES["deposits"]
    df = spark.range(10_000).selectExpr(
        "string(id % 100) AS id", "id % 100 DIV 99 AS localid", "id AS amount"
    )
    valid_df = conform_to_schema(
        union_all([create_empty_df(spark, schema), df]), schema
    )
    # Simulate corruption: one closure missing, one duplicated, one modified, and an unexpected store.
    corrupted_df = union_all(
        [valid_df.filter("id != '1' AND amount != 3"), valid_df.filter("id = '2'")]
    )
    before = {"deposits": corrupted_df}
    after = {"deposits": valid_df.filter("localid = 0")}
    actual = diff_tables(before, after)
    expected = compute_change_totals(
        count_rows_by_content(before), count_rows_by_content(after)
    )
    assert values(actual) == values(expected) and actual.dtypes == expected.dtypes
    assert shuffled_rows(actual) < 5000
