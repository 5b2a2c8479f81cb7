"""Test how many rows the integrity audit shuffles to identify rows to quarantine."""

from tests.measuring import shuffled_rows
from tests.sample import SourceBuilder, scan, values
from tillbook.audits.integrity import quarantine_failures
from tillbook.sources.stores import FileStore


def test_scans_of_valid_tickets_are_not_shuffled(
    spark, tables_of, tmp_path, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tillbook.operators.relational.UNFILTERED_BYTES", 0)
    source = SourceBuilder().ticket(
        1, "09:00", *[scan("A")] * 2000, scan("B", measure=9), payments=[(1, None, 1)]
    )
    source.add(
        "ticketitems", localid=101, pos=1, ticketnumber=2, opendate="10:00", **scan("C")
    )
    shuffle_row_counts = {}

    class InstrumentedStore(FileStore):
        def create(self, table, df):
            shuffle_row_counts[table] = shuffled_rows(df)
            super().create(table, df)

    failures = quarantine_failures(
        tables_of(source), InstrumentedStore(spark, str(tmp_path))
    ).filter("failed_rows > 0")
    assert values(failures, "rule", "failed_rows") == [
        ("no_ticket", 1),
        ("unknown_measure", 1),
    ]
    assert shuffle_row_counts["ticketitems"] < 20
