"""Tests for sharding with virtual slots."""

import zlib
from collections import Counter

import pytest

from tablewright.llm import queries
from tablewright.llm.sharding import (
    ShardMap,
    assign_shards,
    number_within_shards,
    plan_shards,
    write_shards,
)
from tablewright.roles import InputError
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    load_document_texts,
)
from tests.support import get_physical_plan


def get_shard_sizes(sharded_df):
    sizes_df = sharded_df.selectExpr("shard", "length(text) + 1 AS size")
    return [total for _, total in sizes_df.groupBy("shard").sum("size").collect()]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same text."""
    text_expr = "if(id % 3 = 0, repeat('x', 200), repeat(id, id % 50)) AS text"
    return spark.range(30_000).selectExpr("id AS doc_id", text_expr)


def test_corpus_shards_are_balanced_with_contiguous_positions(spark, data_dir):
    result_df = queries.document_shards(spark, data_dir)
    texts = load_document_texts(data_dir)
    rows = result_df.toPandas().set_index("doc_id")
    assert sorted(rows.index) == sorted(texts) and "Python" not in get_physical_plan(
        result_df
    )
    assert rows["size"].to_dict() == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
    assert rows.text_crc32.to_dict() == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in rows.groupby("shard")
    )
    assert (rows.groupby(rows.index.map(texts)).shard.nunique() == 1).all()


def test_hot_key_is_split_and_resharding_moves_few_slots(spark, skewed, tmp_path):
    map_8, replanned_map_8, map_9, map_7 = (
        plan_shards(skewed, str(tmp_path), num_shards) for num_shards in (8, 8, 9, 7)
    )
    assert len(map_8.scattered) == 1 and replanned_map_8.owners == map_8.owners
    assert {new for old, new in zip(map_8.owners, map_9.owners) if old != new} == {8}
    assert {old for old, new in zip(map_9.owners, map_7.owners) if old != new} == {7, 8}
    for shard_map in (map_8, map_9, map_7):
        shard_sizes = get_shard_sizes(assign_shards(skewed, shard_map))
        assert len(shard_sizes) == shard_map.shards and max(shard_sizes) < 1.02 * min(
            shard_sizes
        )
    assert (
        ShardMap.load(spark, str(tmp_path), 1),
        ShardMap.load(spark, str(tmp_path)),
    ) == (map_8, map_7)
    assert "Exchange" not in get_physical_plan(assign_shards(skewed, map_7))


def test_initial_map_greedily_assigns_largest_slot_to_least_loaded_shard(
    spark, tmp_path
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(id % 2000, id % 50) AS text"
    )
    slot_sizes = Counter()
    shard_sizes = [0] * 5
    owners = {}
    for text_hash, text in docs_df.selectExpr("xxhash64(text)", "text").collect():
        slot_sizes[text_hash % 64] += len(text) + 1
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        owners[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[owners[slot]] += slot_sizes[slot]
    assert plan_shards(docs_df, str(tmp_path), 5, slots=64).owners == [
        owners[slot] for slot in range(64)
    ]


@pytest.mark.parametrize(("copies", "is_split"), [(2500, False), (6000, True)])
def test_splits_only_groups_larger_than_a_shard(spark, tmp_path, copies, is_split):
    text_expr = f"lpad(if(id < {copies}, 0, id div 2), 9, '0') AS text"
    docs_df = spark.range(copies + 40_000).selectExpr("id AS doc_id", text_expr)
    sharded_df = assign_shards(
        docs_df, plan_shards(docs_df, str(tmp_path), 16, slots=512)
    )
    shards_per_text = sharded_df.toPandas().groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["0" * 9] * is_split


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "é" * 300_000),
    ]
    docs_df = make_documents_df(spark, rows)
    shard_map = plan_shards(docs_df, f"{tmp_path}/maps", 2)
    numbered_df = number_within_shards(assign_shards(docs_df, shard_map))
    assert_extra_columns_preserved(numbered_df, "shard", "virtual_slot", "position")
    positions = [(row.shard, row.position) for row in numbered_df.collect()]
    row_counts = Counter(shard for shard, _ in positions)
    assert len(positions) == len(rows) and set(positions) == {
        (shard, n) for shard in row_counts for n in range(row_counts[shard])
    }
    write_shards(docs_df, shard_map, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text")
    assert Counter(map(tuple, written_df.collect())) == Counter(rows)


def test_empty_input_assigns_slots_round_robin(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    shard_map = plan_shards(docs_df, str(tmp_path), 3, slots=6)
    assert shard_map.owners == [0, 1, 2, 0, 1, 2]
    assert number_within_shards(assign_shards(docs_df, shard_map)).count() == 0
    with pytest.raises(InputError, match="6 slots"):
        plan_shards(docs_df, str(tmp_path), 7)
