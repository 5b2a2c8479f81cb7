"""Tests for warehouse load, restart, backfill, repair and reporting, using the ten-ticket sample."""

import csv
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.sample import (
    scan,
    get_file_mtimes,
    make_sample_source,
    values,
)
from tillbook import cli
from tillbook.sources.stores import JdbcStore


def read_raw_table(store, table: str):
    return store.read(table, store.stored_schema(table))


class TestCommandLine:

    def test_lists_queries_and_writes_query_result(self, spark, tmp_path, capsys):
        cli.main(["queries"])
        assert "unsettled_tickets" in capsys.readouterr().out
        source_dir = make_sample_source().ticket(99, "22:00").write(tmp_path / "source")
        cli.main(
            [
                "query",
                "unsettled_tickets",
                "--source",
                source_dir,
                "--target",
                str(tmp_path),
            ]
        )
        result = spark.read.parquet(str(tmp_path / "unsettled_tickets.parquet"))
        assert values(result, "ticketnumber", "reason") == [
            (99, "outside_ticket_range")
        ]

    def test_rejects_unknown_module_before_writing(self, tmp_path, capsys):
        with pytest.raises(SystemExit):
            cli.main(
                [
                    "load",
                    "--source",
                    str(tmp_path),
                    "--target",
                    str(tmp_path),
                    "--modules",
                    "COMPRAS",
                ]
            )
        assert "unknown modules ['COMPRAS']" in capsys.readouterr().err
        assert not get_file_mtimes(tmp_path)

    def test_jdbc_store_reads_options_and_table_names_from_spark_conf(
        self, spark, set_option
    ):
        # The user and URL are dummy values; no connection is opened.
        url = "jdbc:postgresql://example.invalid/pos"
        set_option("spark.tillbook.source.user", "reader")
        set_option("spark.tillbook.source.table.pos_totals", "pos.totals")
        set_option("spark.tillbook.source.range.ticketnumber", "1, 9999")
        ranges = {"ticketnumber": (1, 9999)}
        expected = JdbcStore(
            spark, url, {"user": "reader"}, {"pos_totals": "pos.totals"}, ranges=ranges
        )
        assert cli.open_store(spark, "source", url) == expected
