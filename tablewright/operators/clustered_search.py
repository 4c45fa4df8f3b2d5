"""Approximate top-k cosine search over all records, using an inverted file (IVF) index.

Records are clustered around centroids fitted on a sample, and each query probes only the clusters of its
nearest centroids. The number of probes needed to reach the target recall depends on the data, so it is
first estimated on a small sample of queries.

The number of centroids that can be broadcast is limited, so larger catalogs split each cluster into subclusters
around sampled records. These second-level centroids stay in a DataFrame, and their count grows with the catalog.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, explode, lit

from tablewright.functions.draws import DEFAULT_SEED, uniform
from tablewright.operators.ordering import top_n_per_group
from tablewright.operators.tiles import MAX_MATRIX_ENTRIES, to_matrix, iter_slices
from tablewright.operators.vector_search import (
    cosine_matcher,
    nearest_by_key,
    unit_rows,
)
from tablewright.runtime import materialize, run_concurrently

_SAMPLE_PER_CLUSTER = 64
_KMEANS_ITERATIONS = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustered search.

    A search probes just enough clusters to reach ``recall`` on about ``trial_lookups`` sampled queries.
    ``cluster_records`` is the target cluster size. Catalogs that need well over ``max_clusters`` clusters use
    a two-level index, with each level tuned to that recall.
    """

    recall: float = 0.97
    trial_lookups: int = 400
    cluster_records: int = 256
    max_clusters: int = 4096


def approx_nearest_neighbors(
    queries_df: DataFrame,
    records_df: DataFrame,
    k: int,
    config: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` records with exact cosine scores, in `nearest_by_key` format."""
    spark = records_df.sparkSession
    records_df = materialize(records_df)
    record_count, query_count = run_concurrently(
        spark, records_df.count, queries_df.count
    )
    num_clusters = min(
        math.ceil(record_count / config.cluster_records), config.max_clusters
    )
    is_sample_query = (
        uniform("lookup_id", "trials") * query_count < config.trial_lookups
    )
    if num_clusters < 2 or not query_count:
        clustered_df, probe_clusters = records_df.withColumn("cluster", lit(0)), lit(
            [0]
        )
    else:
        sample_df = records_df.where(
            uniform("record_id", "centres")
            < num_clusters * _SAMPLE_PER_CLUSTER / record_count
        )
        centroids_bc = spark.sparkContext.broadcast(
            _fit_centroids(sample_df, num_clusters)
        )
        clustered_df = materialize(
            records_df.withColumn("cluster", _assign_cluster(centroids_bc))
        )
        cluster_sizes, num_probes = run_concurrently(
            spark,
            lambda: dict(clustered_df.groupBy("cluster").count().collect()),
            lambda: _estimate_num_probes(
                queries_df.where(is_sample_query),
                clustered_df,
                centroids_bc.value,
                k,
                config.recall,
            ),
        )
        log.info("Each lookup visits %d of %d clusters", num_probes, num_clusters)
        probe_clusters = _select_probe_clusters(
            centroids_bc,
            np.array([cluster_sizes.get(i, 0) for i in range(num_clusters)]),
            num_probes,
            k,
        )
    routes_df = materialize(
        queries_df.select("lookup_id", "embedding", probe_clusters.alias("clusters"))
    )
    routed_df = routes_df.withColumn("cluster", explode("clusters"))
    if record_count > 2 * config.max_clusters * config.cluster_records:
        return _search_subclusters(
            routed_df, is_sample_query, clustered_df, k, config
        ).drop("cluster")
    return nearest_by_key(routed_df, clustered_df, ["cluster"], k).drop("cluster")


def _search_subclusters(
    routed_df: DataFrame,
    is_sample_query: Column,
    clustered_df: DataFrame,
    k: int,
    config: ClusteringConfig,
) -> DataFrame:
    """Search only the nearest subclusters within the clusters that each query probes.

    Each subcluster is represented by a sampled record, its ``leader``. The number of subclusters probed is doubled
    until the sample queries reach the target recall relative to a full search of their clusters.
    """
    points_df = clustered_df.select("record_id", "embedding", "cluster")
    is_sampled_leader = uniform("record_id", "leaders") * config.cluster_records < 1
    fallback_leaders_df = (
        top_n_per_group(points_df, ["cluster"], ["record_id"], 1)
        .where(~is_sampled_leader)
        .drop("rank")
    )
    leaders_df = materialize(
        points_df.where(is_sampled_leader).union(fallback_leaders_df)
    )
    assignments_df = nearest_by_key(
        points_df.withColumnRenamed("record_id", "lookup_id"),
        leaders_df,
        ["cluster"],
        1,
    )
    subclustered_df = materialize(
        clustered_df.join(
            assignments_df.selectExpr("lookup_id AS record_id", "record_id AS leader"),
            "record_id",
        )
    )

    def search(probes_df: DataFrame, num_probes: int) -> DataFrame:
        nearest_leaders_df = nearest_by_key(
            probes_df, leaders_df, ["cluster"], num_probes
        ).selectExpr("lookup_id", "record_id AS leader")
        vectors_df = probes_df.where("cluster = clusters[0]").select(
            "lookup_id", "embedding"
        )
        return nearest_by_key(
            materialize(nearest_leaders_df).join(vectors_df, "lookup_id"),
            subclustered_df,
            ["leader"],
            k,
        ).drop("leader")

    sample_queries_df, num_probes, join_keys = (
        routed_df.where(is_sample_query),
        2 * k,
        ["lookup_id", "record_id"],
    )
    baseline_df = materialize(
        nearest_by_key(sample_queries_df, points_df, ["cluster"], k).select(join_keys)
    )
    while (
        baseline_df.join(search(sample_queries_df, num_probes), join_keys).count()
        < config.recall * baseline_df.count()
    ):
        num_probes *= 2
    log.info("Each lookup visits %d second-level clusters", num_probes)
    return search(routed_df, num_probes)


def _fit_centroids(sample_df: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit k-means on the L2-normalized sample and return L2-normalized centroids."""
    vectors_df = sample_df.select(array_to_vector(sample_df.embedding).alias("vector"))
    normalized_df = Normalizer(inputCol="vector", outputCol="features").transform(
        vectors_df
    )
    model = KMeans(
        k=num_clusters, initMode="random", maxIter=_KMEANS_ITERATIONS, seed=DEFAULT_SEED
    ).fit(normalized_df)
    return unit_rows(np.array(model.clusterCenters())).astype(np.float32)


def _iter_centroid_similarities(
    embeddings: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between the embeddings and all centroids, in row blocks of bounded size."""
    for vectors in iter_slices(
        to_matrix(embeddings), MAX_MATRIX_ENTRIES // len(centroids)
    ):
        yield unit_rows(vectors).astype(np.float32) @ centroids.T


def _assign_cluster(centroids_bc: Broadcast) -> Column:
    @arrow_udf("long")
    def nearest_centroid(embeddings):
        return pa.array(
            np.concatenate(
                [
                    block.argmax(axis=1)
                    for block in _iter_centroid_similarities(
                        embeddings, centroids_bc.value
                    )
                ]
            )
        )

    return nearest_centroid("embedding")


def _select_probe_clusters(
    centroids_bc: Broadcast, cluster_sizes: np.ndarray, num_probes: int, k: int
) -> Column:
    """Select each row's ``num_probes`` nearest clusters, adding more if they hold fewer than ``k`` records."""

    @arrow_udf("array<bigint>")
    def select_clusters(embeddings):
        selected = []
        for block in _iter_centroid_similarities(embeddings, centroids_bc.value):
            order = np.argsort(-block, axis=1, kind="stable")
            min_probes = (cluster_sizes[order].cumsum(axis=1) < k).sum(axis=1) + 1
            selected += [
                clusters[: max(num_probes, required)].copy()
                for clusters, required in zip(order, min_probes)
            ]
        return pa.array(selected, pa.list_(pa.int64()))

    return select_clusters("embedding")


def _estimate_num_probes(
    sample_queries_df: DataFrame,
    clustered_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate the number of probes needed to reach ``recall``.

    Runs an exact search for the sample queries in one scan, then ranks their matches' clusters by centroid similarity.
    """
    embeddings = (
        sample_queries_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    queries_bc = sample_queries_df.sparkSession.sparkContext.broadcast(
        pa.record_batch({"vector": embeddings})
    )

    def top_k_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_idx, record_idx, scores = cosine_matcher(
                to_matrix(batch["embedding"]), k
            )(queries_bc.value)
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "cluster": batch["cluster"].take(record_idx),
                    "score": scores,
                }
            )

    records_df = clustered_df.select("cluster", "embedding")
    candidates_df = records_df.mapInArrow(
        top_k_per_batch, "trial long, cluster long, score double"
    )
    top_matches = top_n_per_group(
        candidates_df, ["trial"], [desc("score"), "cluster"], k
    ).toArrow()
    order = np.argsort(
        -np.concatenate(list(_iter_centroid_similarities(embeddings, centroids))),
        axis=1,
        kind="stable",
    )
    cluster_ranks = order.argsort(axis=1)[
        top_matches["trial"].to_numpy(), top_matches["cluster"].to_numpy()
    ]
    return int(np.quantile(cluster_ranks, recall, method="higher")) + 1
