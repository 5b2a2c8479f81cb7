"""Tests for inserting and replacing rows in existing tables under retried writes and partial failures."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.sample import create_df, sort_rows, values
from tillbook.sources import files
from tillbook.sources.stores import CatalogStore, FileStore, JdbcStore

COLUMNS = "name string, number long, note string"
# Two exact duplicates, plus distinct rows that a database might compare as equal.
ROWS = [
    ("a", 1, "x"),
    ("a", 1, "x"),
    ("a", 1, "X"),
    ("a", 1, "x "),
    ("a", None, None),
    (None, 2, ""),
    ("b", 2, "é"),
]


class RetryingDatabase(JdbcStore):
    """Simulates lost commit acknowledgements by replaying some task inserts and every transaction."""

    def send(self, table, df, mode="append", **options):
        super().send(table, df, mode, **options)
        super().send(table, df, "append", **options)
        super().send(table, df.limit(2), "append", **options)

    def transact(self, *statements):
        super().transact(*statements)
        super().transact(*statements)


@pytest.fixture
def table() -> str:
    return f"t{uuid.uuid4().hex}"


def read_rows(store, table: str) -> list[tuple]:
    return values(store.read(table, store.stored_schema(table)))


class TestFolder:
    @pytest.fixture
    def store(self, spark, tmp_path, table):
        store = FileStore(spark, str(tmp_path))
        store.create(table, create_df(spark, COLUMNS, ROWS[:4]).coalesce(1))
        store.insert(table, create_df(spark, COLUMNS, ROWS[4:]).coalesce(1))
        return store

    def replace_last_row(self, store, table):
        keys = create_df(store.spark, "name string", [("b",)])
        updates = create_df(store.spark, COLUMNS, [("b", 9, None)])
        store.replace(table, keys, updates, F.lit(True))

    def test_replace_rewrites_only_affected_files_and_retains_originals(
        self, store, table, tmp_path
    ):
        original_files = {
            path.name for path in tmp_path.glob(f"{table}.parquet/part-*")
        }
        self.replace_last_row(store, table)
        unchanged_files = original_files & {
            path.name for path in tmp_path.glob(f"{table}.parquet/part-*")
        }
        assert (
            len(unchanged_files) == 1
            and {path.name for path in tmp_path.rglob("outgoing/part-*")}
            == original_files - unchanged_files
        )

    @pytest.mark.parametrize("renames", range(4))
    def test_replace_retry_after_rename_failure_preserves_other_rows(
        self, store, table, monkeypatch, renames
    ):
        original_rename, completed = files.rename, []

        def failing_rename(*args):
            if len(completed) == renames:
                raise ConnectionError("lost")
            completed.append(original_rename(*args))

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, "rename", failing_rename)
            self.replace_last_row(store, table)
        self.replace_last_row(store, table)
        assert read_rows(store, table) == sort_rows([*ROWS[:6], ("b", 9, None)])

    def test_partitioned_table_does_not_support_replace(self, spark, store, table):
        create_df(spark, COLUMNS, ROWS).write.partitionBy("name").parquet(
            store.path("divided")
        )
        create_df(spark, COLUMNS, ROWS).write.partitionBy("name").saveAsTable(table)
        assert store.can_replace(table)
        assert not store.can_replace("divided") and not CatalogStore(
            spark, "default"
        ).can_replace(table)
