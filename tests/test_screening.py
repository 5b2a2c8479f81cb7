"""Test that large tables are compared and filtered without shuffling irrelevant rows."""

import pytest

from tests.measuring import shuffled_rows
from tests.sample import values
from tillbook.operators import relational


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_matches_null_safe_join_and_shuffles_few_rows(
    spark, set_option, monkeypatch, how
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(relational, "UNFILTERED_BYTES", 0)
    left_df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    right_df = spark.range(20).selectExpr("nullif(id % 10, 0) AS key", "id AS label")
    joined_df = relational.join_sparse(left_df, right_df, ["key"], how)
    assert values(joined_df) == values(
        relational.join_nulls_equal(left_df, right_df, ["key"], how)
    )
    assert shuffled_rows(joined_df) < 200
