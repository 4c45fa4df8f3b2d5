"""Tests for the descriptive catalog's quantized vector index."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import joins
from tablewright.operators.code_search import CodeSearchConfig
from tablewright.operators.quantizer import Quantizer, l2_normalize
from tablewright.plans.catalog_index import build_index, search_index, update_index
from tablewright.queries import catalog as queries
from tablewright.roles import InputError
from tablewright.runtime import create_small_df

WRITES_SCHEMA = "write_id long, index_kind string, record_id string, written_at timestamp_ntz, embedding array<float>"


def make_writes_df(spark, rows):
    """Create a catalog writes DataFrame from ``(write_id, record_id, day, vector)`` tuples."""
    writes = [
        (write_id, "descriptive", record_id, datetime(2025, 1, day), [*vector])
        for write_id, record_id, day, vector in rows
    ]
    return create_small_df(spark, writes, WRITES_SCHEMA)


def make_lookups_df(spark, vectors):
    return create_small_df(
        spark, enumerate(map(list, vectors)), "lookup_id long, embedding array<float>"
    )


def filter_valid_embeddings(pdf):
    is_valid = pdf.embedding.map(
        lambda v: v is not None and len(v) == 768 and np.isfinite(v).all() and v.any()
    )
    return pdf[is_valid.astype(bool)]


def cosine_similarities(left, right):
    left, right = (np.stack(vectors).astype(float) for vectors in (left, right))
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def assert_close_to_exact_search(results, exact_scores):
    """Assert that the top-5 results have exact cosine scores and high recall.

    ``exact_scores`` has one row per lookup ID and one column per write ID.
    """
    results = results.sort_values(
        ["lookup_id", "score", "record_id"], ascending=[True, False, True]
    )
    row_idx = exact_scores.index.get_indexer(results.lookup_id)
    col_idx = exact_scores.columns.get_indexer(results.write_id)
    assert (
        list(results["rank"]) == [1, 2, 3, 4, 5] * len(exact_scores)
        and min(row_idx.min(), col_idx.min()) >= 0
    )
    assert not results.duplicated(["lookup_id", "record_id"]).any()
    np.testing.assert_allclose(
        results.score, exact_scores.to_numpy()[row_idx, col_idx], atol=1e-6
    )
    assert (
        results.score >= np.sort(exact_scores, axis=1)[row_idx, -5] - 1e-6
    ).mean() >= 0.93


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_built_and_updated_indexes_approximate_exact_search_on_latest_records(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    writes = filter_valid_embeddings(
        pd.read_parquet(f"{input_dir}/catalog_writes.parquet").query(
            "index_kind == 'descriptive'"
        )
    )
    lookups = filter_valid_embeddings(
        pd.read_parquet(f"{input_dir}/column_lookups.parquet")
    )
    results = queries.catalog_index_job(spark, input_dir).toPandas()
    for stage, stage_writes in (
        ("built", writes[writes.written_at < "2025-07-01"]),
        ("updated", writes),
    ):
        latest = stage_writes.sort_values(["written_at", "write_id"]).drop_duplicates(
            "record_id", keep="last"
        )
        exact_scores = pd.DataFrame(
            cosine_similarities(lookups.embedding, latest.embedding),
            lookups.lookup_id,
            latest.write_id,
        )
        assert_close_to_exact_search(results[results.stage == stage], exact_scores)


def test_codes_are_compact_and_preserve_direction_of_unseen_vectors(spark, tmp_path):
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(300, 768)))
    Quantizer.fit(vectors[:100], 100).save(spark, f"{tmp_path}/quantizer")
    quantizer = Quantizer.load(spark, f"{tmp_path}/quantizer")
    codes = quantizer.encode(vectors[100:])
    assert (
        codes.nbytes == 200 * 194
        and (quantizer.decode(codes) * vectors[100:]).sum(axis=1).min() > 0.88
    )


def test_searches_skewed_catalog_in_small_tiles_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 768))[rng.integers(40, size=1700)] + rng.normal(
        size=(1700, 768)
    )
    vectors[::3] = vectors[0]
    record_vectors = vectors[:1500]
    lookup_vectors = vectors[1500:]
    report = build_index(
        make_writes_df(
            spark, [(n, f"r{n}", 1, v) for n, v in enumerate(record_vectors)]
        ),
        str(tmp_path),
    ).first()
    assert report.records == 1500 and report.stored_code_bytes < min(
        1500 * 384, report.stored_record_bytes / 8
    )
    results_df = search_index(
        make_lookups_df(spark, lookup_vectors),
        str(tmp_path),
        CodeSearchConfig(tile_records=100, tile_lookups=30),
    )
    assert_close_to_exact_search(
        results_df.toPandas(),
        pd.DataFrame(cosine_similarities(lookup_vectors, record_vectors)),
    )


def test_upsert_and_search_do_not_refit_quantizer(spark, tmp_path, monkeypatch):
    (a, b, c), index_dir = np.random.default_rng(3).normal(size=(3, 768)), str(tmp_path)
    with pytest.raises(InputError, match="No search data"):
        search_index(make_lookups_df(spark, [a]), index_dir)
    assert build_index(make_writes_df(spark, []), index_dir).first().records == 0
    assert search_index(make_lookups_df(spark, [a]), index_dir).count() == 0
    monkeypatch.delattr(Quantizer, "fit")
    build_index(make_writes_df(spark, [(1, "x", 2, a), (2, "y", 2, b)]), index_dir)
    newer_write = (3, "x", 3, c)
    late_write = (4, "y", 1, a)
    invalid_write = (5, "y", 9, a[:5])
    report = update_index(
        make_writes_df(spark, [newer_write, late_write, invalid_write]), index_dir
    ).first()
    assert (report.records, report.skipped_writes, report.code_bytes) == (2, 1, 194)
    results = sorted(
        search_index(make_lookups_df(spark, [a + b / 2, 0 * a]), index_dir).collect()
    )
    assert [row[:4] for row in results] == [(0, 1, "y", 2), (0, 2, "x", 3)]
    assert search_index(make_lookups_df(spark, []), index_dir).count() == 0
