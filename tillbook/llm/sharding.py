"""Partition a corpus into shards of nearly equal byte size using a fixed number of virtual slots.

Each record hashes to a stable slot; only the small slot-to-shard map changes. Rebalancing produces a new version of
the map, so only records in reassigned slots need to move.

The partition key is the text hash, which colocates identical texts. If the copies of a text do not fit in any shard,
its key is salted with the document ID. The set of salted texts is recomputed for each version.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ordered import with_row_number
from tillbook.sources import files

_UNASSIGNED = -1
# Texts whose copies exceed this fraction of a shard are assigned first, and may overfill it by the same fraction.
_HEAVY_SHARE = 0.05
# Row numbers within each shard are computed in 2**_BLOCK_BITS blocks.
_BLOCK_BITS = 10


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add the sharding columns: `size` (UTF-8 byte length, 0 if null, plus 1 for a separator) and `text_hash`."""
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    return docs.withColumns({"size": size, "text_hash": F.xxhash64(text)})


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard map. Input records must have a `doc_id` and the columns added by `with_sizes`.

    Attributes:
        version: Version number, starting at 1.
        shards: Number of shards.
        owners: Shard assigned to each slot.
        spread_texts: Hashes of the texts that are salted with the document ID; fewer than 20 per shard.
    """

    version: int
    shards: int
    owners: list[int]
    spread_texts: list[int]

    @classmethod
    def plan(cls, records: DataFrame, shards: int, num_slots: int = 4096) -> Self:
        """Build the initial slot map for a corpus."""
        return cls(0, shards, [_UNASSIGNED] * num_slots, []).rebalanced(
            records, tolerance=0
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, version: int | None = None) -> Self:
        """Read a stored slot map, defaulting to the latest version."""
        names = [
            name
            for name in files.list_child_names(spark, folder)
            if name.startswith("version-")
        ]
        if not names:
            raise FileNotFoundError(f"{folder} holds no slot map")
        name = names[-1] if version is None else _file_name(version)
        return cls(**json.loads(files.read_text(spark, f"{folder}/{name}")))

    def store(self, spark: SparkSession, folder: str) -> None:
        """Atomically write this version to a folder, failing if the version already exists."""
        temp_path = f"{folder}/draft-{files.generate_sortable_id()}.json"
        files.write_text(spark, temp_path, json.dumps(asdict(self)))
        files.rename(spark, temp_path, f"{folder}/{_file_name(self.version)}")

    def rebalanced(
        self, records: DataFrame, shards: int | None = None, tolerance: float = 0.01
    ) -> Self:
        """Return the next version, rebalanced for an updated corpus or a different shard count.

        Heavy hitters are assigned first. Unassigned slots then go to the least-loaded shard, largest first. Finally,
        slots move from overloaded shards to the least-loaded one until the load range is at most `tolerance` times
        the mean load, or no move improves the balance.
        """
        shards = self.shards if shards is None else shards
        if not 1 <= shards <= len(self.owners):
            raise ValueError(
                f"shards must be from 1 to the number of slots, {len(self.owners)}"
            )
        owners, salted_hashes = self._place_heavy_texts(records, shards)
        next_map = replace(
            self, version=self.version + 1, shards=shards, spread_texts=salted_hashes
        )
        # Give each slot a tiny base size (under one byte in total) so empty slots are also distributed evenly.
        sizes = np.full(len(self.owners), 0.5 / len(self.owners))
        for slot, size in (
            records.groupBy(next_map._slot()).agg(F.sum("size")).collect()
        ):
            sizes[slot] += size
        loads = np.array([sizes[owners == shard].sum() for shard in range(shards)])
        for slot in sorted(
            np.flatnonzero(owners == _UNASSIGNED), key=lambda slot: -sizes[slot]
        ):
            owners[slot] = loads.argmin()
            loads[owners[slot]] += sizes[slot]
        while np.ptp(loads) > tolerance * loads.mean():
            target_shard = loads.argmin()
            gains = sizes * (loads[owners] - loads[target_shard] - sizes)
            candidates = np.flatnonzero((sizes > 1) & (gains > sizes / 2))
            if not len(candidates):
                break
            slot = candidates[
                np.lexsort([gains[candidates], loads[owners[candidates]]])[-1]
            ]
            loads[[owners[slot], target_shard]] += [-sizes[slot], sizes[slot]]
            owners[slot] = target_shard
        return replace(next_map, owners=owners.tolist())

    def assign(self, records: DataFrame) -> DataFrame:
        """Add or overwrite the `virtual_slot` and `shard` columns without a shuffle."""
        owners = F.from_json(F.lit(json.dumps(self.owners)), "array<int>")
        return records.withColumn("virtual_slot", self._slot()).withColumn(
            "shard", F.get(owners, "virtual_slot")
        )

    def arrange(self, records: DataFrame) -> DataFrame:
        """Apply `assign` and add a zero-based `position` within each shard, in pseudorandom order.

        Every row gets a distinct position, including duplicates and rows with a null ID.
        """
        sort_key = F.xxhash64("doc_id", "text_hash")
        wrapped = self.assign(records).select(
            F.struct("*").alias("row"), "shard", sort_key.alias("draw")
        )
        block = F.shiftright("draw", 64 - _BLOCK_BITS)
        numbered = with_row_number(
            wrapped, ["shard"], order=["draw"], block=block, name="number"
        )
        return numbered.select(
            F.col("row").withField("position", F.col("number") - 1).alias("row")
        ).select("row.*")

    def write(self, records: DataFrame, folder: str) -> None:
        """Write records to a new folder as Parquet partitioned by `shard`, allowing multiple tasks per shard."""
        self.assign(records).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(folder)

    def _place_heavy_texts(
        self, records: DataFrame, shards: int
    ) -> tuple[np.ndarray, list[int]]:
        """Assign each heavy-hitter text to a shard with capacity, preferring its current shard.

        Return the updated slot owners and the hashes of texts that fit in no shard and need salting. Other texts are
        small enough to be rebalanced afterwards.
        """
        mean_load = (records.agg(F.sum("size")).first()[0] or 0) / shards
        text_sizes = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
        heavy_hitters = (
            text_sizes.filter(F.col("size") > _HEAVY_SHARE * mean_load)
            .select("size", "text_hash")
            .collect()
        )
        owners = np.array(self.owners)
        loads = np.zeros(shards)
        pinned_slots = set()
        salted_hashes = []
        owners[owners >= shards] = _UNASSIGNED
        for size, text_hash in sorted(heavy_hitters, reverse=True):
            slot = text_hash % len(owners)
            has_capacity = loads + size <= (1 + _HEAVY_SHARE) * mean_load
            keep_owner = slot in pinned_slots or (
                owners[slot] != _UNASSIGNED and has_capacity[owners[slot]]
            )
            shard = owners[slot] if keep_owner else loads.argmin()
            if has_capacity[shard]:
                owners[slot] = shard
                loads[shard] += size
                pinned_slots.add(slot)
            else:
                salted_hashes.append(text_hash)
        return owners, sorted(salted_hashes)

    def _slot(self) -> Column:
        is_salted = F.col("text_hash").isin(self.spread_texts)
        key = F.when(
            is_salted, F.xxhash64(F.col("doc_id").cast("long"), "text_hash")
        ).otherwise(F.col("text_hash"))
        return F.pmod(key, F.lit(len(self.owners))).cast("int")


def _file_name(version: int) -> str:
    return f"version-{version:08d}.json"
