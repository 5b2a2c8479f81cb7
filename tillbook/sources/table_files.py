"""Copy-on-write updates for an unpartitioned table directory, rewriting only the affected files.

A change is staged next to the table and applied by renaming files. If it is interrupted, the next change
completes it first. Readers that list the directory mid-change may miss rows, but never see duplicates.

    <parent>/_changes/<table>/draft/<change>/    being staged: the `incoming` files and the names of files to remove
    <parent>/_changes/<table>/open/<change>/     committed and being applied
    <parent>/_changes/<table>/done/<change>/     applied: `outgoing` files are left to the directory's retention policy
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import (
    broadcast_if_small,
    join_nulls_equal,
    join_sparse,
    bloom_prefilter,
)
from tillbook.sources import files


@dataclass(frozen=True)
class TableFiles:
    """Manages the data files of the table at `path`. Assumes a single writer."""

    spark: SparkSession
    path: str
    file_format: str

    def insert(self, df: DataFrame) -> None:
        """Insert rows. Spark's append mode would also publish files left in the staging directory by a crashed write."""
        self._change(df, outgoing=[])

    def replace(
        self, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> None:
        """See `Store.replace`."""
        self.finish()
        existing_df = self.spark.read.load(
            self.path, self.file_format, df.schema, listing=files.generate_sortable_id()
        )
        file_keys_df = existing_df.filter(pruning_filter).select(
            *keys_df.columns, F.col("_metadata.file_name").alias("_file")
        )
        candidates_df = bloom_prefilter(file_keys_df, keys_df, keys_df.columns)
        matched_df = join_nulls_equal(
            candidates_df, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
        affected_files = [
            unquote(name) for (name,) in matched_df.select("_file").distinct().collect()
        ]
        if affected_files:
            paths = [f"{self.path}/{name}" for name in affected_files]
            affected_df = self.spark.read.load(paths, self.file_format, df.schema)
            df = join_sparse(
                affected_df, broadcast_if_small(keys_df), keys_df.columns, "left_anti"
            ).unionByName(df)
        self._change(df, affected_files)

    def finish(self) -> None:
        """Apply any committed changes that are still pending."""
        for change_id in files.list_child_names(self.spark, self._folder("open")):
            change_dir = f"{self._folder('open')}/{change_id}"
            for name in json.loads(
                files.read_text(self.spark, f"{change_dir}/outgoing.json")
            ):
                if files.exists(self.spark, f"{self.path}/{name}"):
                    files.rename(
                        self.spark,
                        f"{self.path}/{name}",
                        f"{change_dir}/outgoing/{name}",
                    )
            for name in files.list_child_names(self.spark, f"{change_dir}/incoming"):
                if name.startswith("part-"):
                    files.rename(
                        self.spark,
                        f"{change_dir}/incoming/{name}",
                        f"{self.path}/{name}",
                    )
            files.rename(self.spark, change_dir, f"{self._folder('done')}/{change_id}")

    def _change(self, incoming_df: DataFrame, outgoing: Sequence[str]) -> None:
        change_id = files.generate_sortable_id()
        draft_dir = f"{self._folder('draft')}/{change_id}"
        incoming_df.write.save(
            f"{draft_dir}/incoming", self.file_format, compression=files.COMPRESSION
        )
        files.write_text(self.spark, f"{draft_dir}/outgoing.json", json.dumps(outgoing))
        files.rename(self.spark, draft_dir, f"{self._folder('open')}/{change_id}")
        self.finish()

    def _folder(self, state: str) -> str:
        parent, name = self.path.rstrip("/").rsplit("/", 1)
        return f"{parent}/_changes/{name}/{state}"
