import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.sample import sort_rows, values
from tillbook.llm.queries import shard_manifest
from tillbook.llm.sharding import SlotMap, with_sizes

ROWS = [
    (doc_id, random_text(doc_id % 900, 5 + doc_id % 900 % 40)) for doc_id in range(1000)
]


def get_shard_sizes(slot_map, records_df) -> list[int]:
    return [
        size
        for _, size in values(slot_map.assign(records_df).groupBy("shard").sum("size"))
    ]


def test_shards_are_balanced_and_colocate_duplicates_except_hot_keys(spark):
    hot_text = random_text(5000, 25)
    records_df = with_sizes(
        corpus(spark, [*ROWS, *((doc_id, hot_text) for doc_id in range(1000, 1500))])
    )
    slot_map = SlotMap.plan(records_df, 8)
    sizes = get_shard_sizes(slot_map, records_df)
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in set(values(slot_map.assign(records_df), "text", "shard"))
    )
    assert {text for text, num_shards in shards_per_text.items() if num_shards > 1} == {
        hot_text
    }
    assert SlotMap.plan(records_df.repartition(7), 8) == slot_map


def test_rebalancing_splits_duplicate_groups_only_when_they_exceed_a_shard(spark):
    first_text = random_text(5000, 25)
    second_text = random_text(5001, 25)

    def make_records(first_count: int, second_count: int):
        return with_sizes(
            corpus(
                spark,
                [
                    *ROWS,
                    *enumerate(
                        [first_text] * first_count + [second_text] * second_count, 1000
                    ),
                ],
            )
        )

    slot_map = SlotMap.plan(make_records(0, 0), 8)
    for records_df, split_texts in [
        (make_records(110, 110), set()),
        (make_records(110, 500), {second_text}),
        (make_records(110, 20), set()),
    ]:
        slot_map = slot_map.rebalanced(records_df)
        shards_per_text = Counter(
            text
            for text, _ in set(values(slot_map.assign(records_df), "text", "shard"))
        )
        assert {
            text for text, num_shards in shards_per_text.items() if num_shards > 1
        } == split_texts
        sizes = get_shard_sizes(slot_map, records_df)
        assert max(sizes) < 1.02 * min(sizes)


def test_manifest_matches_reference_hashing_and_greedy_assignment(spark, tmp_path):
    texts = dict(ROWS) | {1000: None, 1001: ""}
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    # Spark's xxhash64 uses seed 42 and returns the seed unchanged for null input.
    slots = {
        n: 42 if texts[n] is None else xxhash.xxh64_intdigest(data, 42) % 4096
        for n, data in encoded.items()
    }
    slot_sizes = Counter()
    shard_loads = [(0, 0)] * 8
    shard_by_slot = {}
    for doc_id, slot in slots.items():
        slot_sizes[slot] += len(encoded[doc_id]) + 1
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_by_slot[slot] = shard = shard_loads.index(min(shard_loads))
        shard_loads[shard] = (
            shard_loads[shard][0] + slot_sizes[slot],
            shard_loads[shard][1] + 1,
        )
    manifest_df = shard_manifest(spark, str(tmp_path))
    expected = [
        (n, len(data) + 1, zlib.crc32(data), slots[n], shard_by_slot[slots[n]])
        for n, data in encoded.items()
    ]
    assert (
        values(manifest_df, "doc_id", "size", "text_crc32", "virtual_slot", "shard")
        == expected
    )


def test_edge_case_rows_keep_columns_and_get_unique_positions(spark):
    rows = [*ROWS[:60], *edge_case_rows()]
    records_df = with_sizes(with_clashing_columns(corpus(spark, rows)))
    arranged = SlotMap.plan(records_df, 3).arrange(records_df).collect()
    assert sort_rows((row.doc_id, row.text) for row in arranged) == sort_rows(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 1
        and row.row == row["a.b"] == "extra"
        for row in arranged
    )
    positions_by_shard = defaultdict(list)
    for row in arranged:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_minimises_slot_movement(spark):
    records_df = with_sizes(corpus(spark, ROWS))
    initial_map = SlotMap.plan(records_df, 4)
    assert initial_map.rebalanced(records_df).owners == initial_map.owners
    scaled_out = initial_map.rebalanced(records_df, shards=5)
    scaled_in = initial_map.rebalanced(records_df, shards=3)
    assert {
        new for old, new in zip(initial_map.owners, scaled_out.owners) if old != new
    } == {4}
    assert {
        old for old, new in zip(initial_map.owners, scaled_in.owners) if old != new
    } == {3}
    for slot_map in (scaled_out, scaled_in):
        sizes = get_shard_sizes(slot_map, records_df)
        assert (
            slot_map.version == 2
            and len(sizes) == slot_map.shards
            and max(sizes) < 1.02 * min(sizes)
        )


def test_slot_map_versions_are_retained_and_written_shards_contain_all_records(
    spark, tmp_path
):
    records_df = with_sizes(corpus(spark, ROWS[:50]))
    map_dir = str(tmp_path / "map")
    map_v1 = SlotMap.plan(records_df, 2)
    map_v2 = map_v1.rebalanced(records_df, shards=3)
    for slot_map in (map_v1, map_v2):
        slot_map.store(spark, map_dir)
    assert (SlotMap.read(spark, map_dir, 1), SlotMap.read(spark, map_dir)) == (
        map_v1,
        map_v2,
    )
    with pytest.raises(FileExistsError):
        map_v1.store(spark, map_dir)
    map_v2.write(records_df, str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard"]
    assert values(spark.read.parquet(str(tmp_path / "shards")), *columns) == values(
        map_v2.assign(records_df), *columns
    )


def test_slots_are_distributed_evenly_for_empty_corpus(spark):
    records_df = with_sizes(corpus(spark, []))
    slot_map = SlotMap.plan(records_df, 8)
    assert (
        set(Counter(slot_map.owners).values()) == {512}
        and slot_map.arrange(records_df).isEmpty()
    )
