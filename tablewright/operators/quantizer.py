"""Compress unit vectors into short codes using product quantisation (Jégou, Douze and Schmid, 2011).

A code stores the ID of the nearest coarse centroid, followed by the index of the nearest of 256 codewords for each
subvector of the residual. It takes two bytes plus one byte per subvector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tablewright.functions.catalog_fields import EMBEDDING_DIM
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.tiles import to_list_array, to_matrix
from tablewright.roles import InputError
from tablewright.sources.files import escape_glob

_CODEBOOK_SIZE = 256
_CODEBOOK_ROWS, _LLOYD_STEPS = 2048, 4


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantiser settings.

    Each vector is split into ``parts`` subvectors. Up to ``max_clusters`` centroids are trained on at most
    ``sample_rows`` vectors.
    """

    parts: int = 192
    max_clusters: int = 2048
    sample_rows: int = 2**15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.parts < 1
            or EMBEDDING_DIM % self.parts
            or not 0 < self.max_clusters <= 2**13
        ):
            raise InputError(
                f"The parts must divide {EMBEDDING_DIM}, and there must be 1 to {2**13} clusters."
            )


@dataclass(frozen=True)
class Quantizer:
    """A trained product quantiser, which takes a few megabytes regardless of catalog size.

    ``centres`` is indexed by cluster, and ``codebooks`` by codeword and subvector.
    """

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_records: int,
        config: QuantizerConfig = QuantizerConfig(),
    ) -> Quantizer:
        """Train on a shuffled sample of unit vectors from ``n_records`` records. The sample may be small or empty."""
        rng = np.random.default_rng(config.seed)
        n_clusters = min(math.isqrt(n_records), config.max_clusters, len(sample))
        centroids = (
            _fit_kmeans(sample, n_clusters)
            if n_clusters
            else np.zeros((1, EMBEDDING_DIM), np.float32)
        )
        residuals = (
            sample[-_CODEBOOK_ROWS:]
            - centroids[find_nearest_centroids(sample[-_CODEBOOK_ROWS:], centroids)]
        )
        # Pad a small sample with noise so that the codebooks generalise to records added later.
        noise = rng.normal(
            0,
            0.8 / math.sqrt(EMBEDDING_DIM),
            (_CODEBOOK_ROWS - len(residuals), EMBEDDING_DIM),
        )
        subvectors = np.split(
            rng.permutation(np.concatenate([residuals, noise], dtype=np.float32)),
            config.parts,
            axis=1,
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(np.ascontiguousarray(sub), _CODEBOOK_SIZE)
                    for sub in subvectors
                ],
                axis=1,
            ),
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes."""
        cluster_ids = find_nearest_centroids(vectors, self.centres)
        subvectors = np.split(
            vectors - self.centres[cluster_ids], self.codebooks.shape[1], axis=1
        )
        codeword_ids = (
            find_nearest_centroids(sub, self.codebooks[:, i])
            for i, sub in enumerate(subvectors)
        )
        return np.column_stack([*np.divmod(cluster_ids, 256), *codeword_ids]).astype(
            np.uint8
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate unit vectors from their codes."""
        residuals = self.codebooks[codes[:, 2:], np.arange(self.codebooks.shape[1])]
        return l2_normalize(
            self.centres[get_cluster_ids(codes)]
            + residuals.reshape(len(codes), EMBEDDING_DIM)
        )

    def clusters_by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cluster IDs for each unit vector, sorted by ascending cosine distance."""
        return np.argsort(
            -vectors @ l2_normalize(self.centres).T, axis=1, kind="stable"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the quantiser to a new Parquet table of vectors.

        Codebook row i concatenates codeword i of every subvector. The centroids follow the codebook rows.
        """
        vectors = np.concatenate(
            [self.codebooks.reshape(_CODEBOOK_SIZE, EMBEDDING_DIM), self.centres]
        )
        row_numbers = np.arange(len(vectors))
        parts = np.full(len(vectors), self.codebooks.shape[1])
        table = pa.table(
            {"number": row_numbers, "parts": parts, "vector": to_list_array(vectors)}
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Quantizer:
        """Load a quantiser written by `save`."""
        table = spark.read.parquet(escape_glob(path)).toArrow().sort_by("number")
        vectors = to_matrix(table["vector"]).astype(np.float32)
        return cls(
            vectors[_CODEBOOK_SIZE:],
            vectors[:_CODEBOOK_SIZE].reshape(
                _CODEBOOK_SIZE, table["parts"][0].as_py(), -1
            ),
        )


def get_cluster_ids(codes: np.ndarray) -> np.ndarray:
    """Extract the cluster ID from the first two bytes of each code."""
    return codes[:, 0].astype(np.int32) * 256 + codes[:, 1]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, as float32. All-zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (vectors / np.where(norms > 0, norms, 1))
        .astype(np.float32)
        .reshape(-1, EMBEDDING_DIM)
    )


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    scores = vectors @ np.ascontiguousarray(centroids.T)
    scores -= (centroids * centroids).sum(axis=1) / 2
    return scores.argmax(axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Run k-means, using the first ``k`` vectors as the initial centroids."""
    centroids = vectors[:k].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = find_nearest_centroids(vectors, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(vectors[order], starts) / sizes[:, None]
        )
    return centroids
