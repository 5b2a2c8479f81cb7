from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.sample import (
    SourceBuilder,
    create_df,
    sort_rows,
    scan,
    make_sample_source,
    values,
)
from tillbook.concurrency import run_concurrently
from tillbook.plans.queries import sales_header
from tillbook.sources import files, scratch
from tillbook.sources.schemas import SchemaMismatchError, schema
from tillbook.sources.stores import FileStore
from tillbook.sources.tables import SourceTables

# Synthetic strings that naive serialization would corrupt.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "sale",
        "Sale",
        "sale ",
        " padded ",
        "null",
        "\\N",
        "#1",
        "x" * 40_000,
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend",
        "\r",
        "\n",
        "tab\t",
        "ñ",
        "ñ",
        "𝄞",
    ),
]


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        (index, text, "10:15:00.123456", "-12345678901.2345")
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema_ddl = (
        "ticketnumber long, text string, moment timestamp_ntz, amount decimal(19,4)"
    )
    return create_df(spark, schema_ddl, [*rows, (None, None, None, None)])


def test_missing_column_raises_schema_mismatch_with_column_name(spark, tmp_path):
    source = make_sample_source()
    source_dir = source.write(tmp_path)
    pq.write_table(
        source.table("ticketitems").drop_columns("signednationalamount"),
        f"{source_dir}/ticketitems.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="ticketitems: column signednationalamount is missing"
    ):
        sales_header(spark, source_dir)


def test_narrower_types_and_string_ticket_numbers_are_cast_on_read(spark, tmp_path):
    tickets = SourceBuilder().ticket(1, "09:00").ticket(2, "09:00").table("tickets")
    tickets = tickets.set_column(0, "localid", tickets["localid"].cast(pa.int32()))
    pq.write_table(
        tickets.set_column(2, "ticketnumber", [["12", "12A"]]),
        tmp_path / "tickets.parquet",
    )
    tables = SourceTables.in_store(
        FileStore(spark, str(tmp_path)), text_ticket_numbers=True
    )
    assert values(tables.tickets, "localid", "ticketnumber") == [(101, None), (101, 12)]


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    def create_folder() -> Path:
        return Path(urlparse(scratch.create_scratch_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with scratch.scratch_scope():
        scoped_folders = run_concurrently(spark, create_folder, create_folder)
        assert all(folder.exists() for folder in scoped_folders)
    assert sort_rows(
        (folder.exists(),) for folder in [unscoped_folder, *scoped_folders]
    ) == [(False,), (False,), (True,)]


def test_scratch_folder_is_created_under_configured_path(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    )
