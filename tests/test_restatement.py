"""Test that point-in-time headers aggregate duplicate tickets when joining them to closures."""

import pytest

from tests.measuring import shuffle_keys
from tests.sample import MORNING, scan, make_sample_source, values
from tillbook.jobs import restatement
from tillbook.plans.settlement import lines_of


@pytest.mark.parametrize(("threshold", "fits_a_task"), [("256m", True), ("1", False)])
def test_tickets_are_shuffled_by_number_only_if_a_register_is_too_large(
    spark, tables_of, tmp_path, monkeypatch, set_option, threshold, fits_a_task
):
    shuffles = []

    def lines_of_spy(documents, tables):
        shuffles.extend(shuffle_keys(documents))
        return lines_of(documents, tables)

    monkeypatch.setattr(restatement, "lines_of", lines_of_spy)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", threshold)
    source = (
        make_sample_source()
        .ticket(17, "13:00", scan("A"))
        .ticket(17, "13:00")
        .ticket(17, "13:00", received="15:00")
    )
    headers = restatement.RestatableHeaders(spark, str(tmp_path))
    headers.settle(tables_of(source))
    assert (
        shuffles and all("ticketnumber" not in keys for keys in shuffles) == fits_a_task
    )
    assert (
        dict(values(headers.read(), "id", "grossamounttotal"))[MORNING]
        == 5192 + 2 * 1190
    )
