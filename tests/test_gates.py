"""Check that gates shuffle and materialize little more than the closures they evaluate."""

from pyspark.sql import functions as F

from tests.measuring import shuffled_rows
from tests.sample import EVENING, MORNING, scan, make_sample_source, values
from tillbook.keys import CLOSURE
from tillbook.operators import relational
from tillbook.operators.gates import filter_by_gates
from tillbook.parameters import Module
from tillbook.plans import settlement
from tillbook.plans.queries import load_tenders
from tillbook.sources.scratch import materialize


def test_gate_filter_shuffles_few_passing_rows(spark, set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(relational, "UNFILTERED_BYTES", 0)
    closures = spark.range(1000).select(*(F.col("id").alias(name) for name in CLOSURE))
    closures = materialize(
        closures.withColumn("z", F.expr("nullif(id % 3, 0)")), "closures"
    )
    bucket = F.col("id") % 100
    stopped_at = F.when(bucket == 0, Module.SALES.value).when(
        bucket == 1, Module.DEPOSITS.value
    )
    df = closures.union(closures)
    filtered_df = filter_by_gates(
        df, closures.withColumn("stopped_at", stopped_at), [Module.SALES]
    )
    assert shuffled_rows(filtered_df) < 100
    assert values(filtered_df) == values(df.filter(bucket != 0))


def test_tenders_apply_sales_gate_without_materializing_line_items(
    spark, tmp_path, monkeypatch
):
    materialized_columns = set()

    def spy_materialize(df, label):
        materialized_columns.update(df.columns)
        return materialize(df, label)

    monkeypatch.setattr(settlement, "materialize", spy_materialize)
    # Store 102's only sale has a payment but no line item, because its unit of measure is unknown.
    source = make_sample_source().ticket(
        4, "11:00", scan("A", measure=77), payments=[(1, None, 1190)], localid=102
    )
    tenders = load_tenders(spark, source.write(tmp_path))
    assert dict(tenders.groupBy("id").count().collect()) == {MORNING: 5, EVENING: 2}
    assert materialized_columns and "item" not in materialized_columns
