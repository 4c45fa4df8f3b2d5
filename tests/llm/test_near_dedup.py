"""Tests for near-duplicate detection and the underlying LSH bucket linking and connected components."""

import itertools
import random

from pyspark.sql.functions import spark_partition_id

from tablewright.llm import buckets, queries, queries_sql, similarity
from tablewright.llm.components import connected_components
from tablewright.llm.near_dedup import (
    MISS_RATE,
    TensoredBands,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tablewright.operators import joins
from tablewright.runtime import create_small_df
from tests.llm.brute_force import (
    shingle_set,
    cluster_by_jaccard,
    find_connected_components,
)
from tests.llm.corpus import make_documents_df, replace_words, make_random_text
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def test_groups_match_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.near_duplicates(spark, data_dir),
        run_sql(queries_sql.NEAR_DUPLICATES, data_dir),
    )


def test_tuning_selects_fewest_half_bands_that_meet_miss_rate():
    bands = TensoredBands.tuned(80, MISS_RATE)
    assert (
        bands.miss_rate(0.8)
        <= MISS_RATE
        < TensoredBands(bands.halves - 1).miss_rate(0.8)
    )


def test_chains_dense_clusters_and_threshold_boundary_match_brute_force(spark):
    rng = random.Random(5)
    base_text = make_random_text(1, 150)
    template = make_random_text(2, 40)
    long_text = make_random_text(3, 60_000)
    chain_words = make_random_text(4, 400).split()
    boundary_words = make_random_text(5, 104).split()
    texts = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(0, 5)), mark=f"e{n}x"
        )
        for n in range(150)
    ]
    texts += [
        f"{template} {make_random_text(100 + n, rng.randint(2, 12))}" for n in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        long_text,
        replace_words(long_text, 59_999),
    ]
    texts += ["Two words", "two\tWORDS", "two words more", None, None, "", " "]
    rng.shuffle(texts)
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in enumerate(texts)}
    roots = cluster_by_jaccard(shingle_sets)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (make_random_text(seed, 100) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, replace_words(a, 0)),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (7, d),
        (8, None),
        (6, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        {*rows} - {rows[2], rows[3]}, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_oversized_buckets_preserve_links_when_tiled_and_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "TILE_WEIGHT", 50_000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(6)
    shingle_sets = {
        node: set(rng.sample(range(18), rng.randint(8, 11))) for node in range(150)
    }
    shingles_df = create_small_df(
        spark,
        zip(shingle_sets, map(list, shingle_sets.values())),
        "node long, shingles array<long>",
    )
    single_bucket_df = shingles_df.selectExpr("0L AS key", "node")
    roots_df = buckets.link_buckets(
        single_bucket_df,
        lambda nodes_df: nodes_df.join(shingles_df, "node"),
        80,
        str(tmp_path),
    )
    expected = [
        (node, root)
        for node, root in cluster_by_jaccard(shingle_sets).items()
        if node != root
    ]
    assert len(expected) > 10 and collect_sorted_rows(roots_df) == expected


def test_finds_connected_components_across_multiple_tasks(spark, tmp_path):
    nodes = random.Random(7).sample(range(-(2**62), 2**62, 2**40), 400)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2]), (nodes[0], nodes[0]), edges[0]]
    roots_df = connected_components(
        create_small_df(spark, edges, "a long, b long"),
        str(tmp_path),
        links_per_task=100,
    )
    assert collect_sorted_rows(roots_df) == sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_drops_singleton_keys_and_spreads_hot_key_across_partitions(spark):
    key_expr = "xxhash64(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id % 15000 ELSE id END) AS key"
    keyed_df = spark.range(30_000, numPartitions=4).selectExpr(key_expr, "id AS node")
    expected_df = keyed_df.join(
        keyed_df.groupBy("key").count().where("count > 1"), "key", "left_semi"
    )
    actual_pdf = (
        buckets.drop_singleton_keys(keyed_df, shard_bytes=20_000)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(zip(actual_pdf.key, actual_pdf.node)) == collect_sorted_rows(expected_df)
        and len(actual_pdf) == 10_200
    )
    assert actual_pdf.task.value_counts().max() < len(actual_pdf) / 4
    assert buckets.drop_singleton_keys(keyed_df.limit(0)).count() == 0


def test_duplicates_across_runs_and_shards_share_component_id_with_salted_join(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = {
        n: make_random_text(0 if n % 3 == 0 else n % 100, 60) for n in range(1, 300)
    }
    texts |= {
        0: replace_words(make_random_text(0, 60), 59),
        300: None,
        301: "",
        302: " ",
    }
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [*texts.items(), (7, texts[7])]).repartition(5)
    )
    component_id_by_text = {
        text: n for n, text in sorted(texts.items(), reverse=True)
    } | {make_random_text(0, 60): 0}
    expected = [
        (n, component_id_by_text[text] if n < 300 else n) for n, text in texts.items()
    ]
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == sorted(
        [*expected, (7, 7)]
    )
