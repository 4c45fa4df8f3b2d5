"""Tests for cosine similarity search: exact within a key and approximate across all records."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.clustered_search import (
    ClusteringConfig,
    approx_nearest_neighbors,
)
from tablewright.queries.catalog import approx_catalog_search
from tablewright.queries.catalog_sql import UPSERT_CATALOG
from tests.support import from_pandas, run_sql


def compute_cosine_similarities(lookups, records):
    left, right = (np.stack(pdf.embedding).astype(float) for pdf in (lookups, records))
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def assert_high_recall(neighbors, lookups, records, k):
    exact_scores = pd.DataFrame(
        compute_cosine_similarities(lookups, records),
        lookups.lookup_id,
        records.record_id,
    )
    neighbors = neighbors.toPandas().sort_values(["lookup_id", "rank"])
    assert list(neighbors["rank"]) == list(range(1, k + 1)) * len(lookups)
    assert not neighbors.duplicated(["lookup_id", "record_id"]).any()
    np.testing.assert_allclose(
        neighbors.score,
        [
            exact_scores.at[pair]
            for pair in zip(neighbors.lookup_id, neighbors.record_id)
        ],
        atol=1e-12,
    )
    kth_best_score = pd.Series(np.sort(exact_scores, axis=1)[:, -k], exact_scores.index)
    assert (
        np.mean(
            neighbors.score.to_numpy()
            >= kth_best_score[neighbors.lookup_id].to_numpy() - 1e-12
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)

    def make_embeddings(num_rows):
        table_names = rng.choice(
            np.array(["hot", "a", "b", None]), num_rows, p=[0.7, 0.2, 0.01, 0.09]
        )
        return pd.DataFrame(
            {
                "table_name": table_names,
                "embedding": list(rng.normal(size=(num_rows, 12)).astype(np.float32)),
            }
        )

    lookups = make_embeddings(200).assign(lookup_id=range(200))
    records = make_embeddings(300).assign(record_id=[f"r{i}" for i in range(300)])
    records["embedding"] = [records.embedding[0 if i < 100 else i] for i in range(300)]
    lookups.loc[0, "table_name"] = "without records"
    return lookups, records


@pytest.mark.parametrize(("size", "cluster_records"), [(300, 10), (3, 1)])
def test_approximate_search_has_high_recall_on_unclustered_data(
    spark, vectors, size, cluster_records
):
    lookups, records = vectors[0], vectors[1][-size:]
    neighbors_df = approx_nearest_neighbors(
        from_pandas(spark, lookups),
        from_pandas(spark, records),
        5,
        ClusteringConfig(cluster_records=cluster_records),
    )
    assert_high_recall(neighbors_df, lookups, records, min(size, 5))


def test_uses_two_level_clustering_when_clusters_exceed_broadcast_limit(
    spark, vectors, caplog
):
    lookups, records = vectors
    with caplog.at_level("INFO", "tablewright"):
        two_level_config = ClusteringConfig(cluster_records=4, max_clusters=3)
        neighbors_df = approx_nearest_neighbors(
            from_pandas(spark, lookups),
            from_pandas(spark, records),
            5,
            two_level_config,
        )
    assert "second-level" in caplog.text
    assert_high_recall(neighbors_df, lookups, records, 5)


def test_empty_lookups_or_records_return_no_neighbors(spark, vectors):
    lookups_df, records_df = (from_pandas(spark, pdf) for pdf in vectors)
    assert approx_nearest_neighbors(lookups_df, records_df.limit(0), 5).count() == 0
    assert approx_nearest_neighbors(lookups_df.limit(0), records_df, 5).count() == 0


def test_approximate_search_has_high_recall_on_warehouse_catalog(spark, data_dir):
    latest_writes = (
        run_sql(UPSERT_CATALOG, data_dir)
        .to_pandas()
        .query("index_kind == 'descriptive'")
    )
    records = pd.read_parquet(f"{data_dir}/catalog_writes.parquet").merge(
        latest_writes[["write_id"]]
    )
    lookups = pd.read_parquet(f"{data_dir}/column_lookups.parquet").dropna(
        subset="embedding"
    )
    valid_mask = [
        len(vector) == 768 and np.isfinite(vector).all() and vector.any()
        for vector in lookups.embedding
    ]
    assert_high_recall(
        approx_catalog_search(spark, data_dir), lookups[valid_mask], records, 5
    )
