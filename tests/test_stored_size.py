"""Test that FileStore tables dictionary-encode repeated amounts and are readable by other engines."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tillbook.sources.stores import FileStore


@pytest.mark.parametrize(
    ("write", "arguments"), [(FileStore.create, ()), (FileStore.append, ("first",))]
)
def test_repeated_amounts_are_dictionary_encoded(spark, tmp_path, write, arguments):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "cast(id % 50 * 19.99 AS decimal(19,4)) AS amount"
    )
    store = FileStore(spark, str(tmp_path))
    write(store, "scans", df, *arguments)
    (part_file,) = Path(store.path("scans")).rglob("part-*")
    assert (
        "RLE_DICTIONARY" in pq.read_metadata(part_file).row_group(0).column(1).encodings
    )
    assert duckdb.sql(f"SELECT id, amount FROM '{part_file}'").fetchall() == list(
        map(tuple, df.collect())
    )
