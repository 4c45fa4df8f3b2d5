"""Train word embeddings using only the text in a table.

Word co-occurrences are counted into a sparse association matrix, which is reduced to a low rank by randomised subspace
iteration (Halko, Martinsson and Tropp, 2011). A word's factors are its matrix row projected onto the leading subspace,
so words used in similar contexts get similar vectors, even if they never co-occur and are spelled differently.

The input is scanned once. Later stages scale with the vocabulary, which stays distributed: only a rank-by-rank Gram
matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
)

from tablewright.functions.catalog_fields import EMBEDDING_DIM
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.joins import lookup_join, estimate_row_bytes
from tablewright.operators.tiles import to_list_array, to_matrix
from tablewright.roles import InputError
from tablewright.runtime import materialize_as_parquet
from tablewright.sources.files import escape_glob, exists, write_parquet

WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class WordVectorConfig:
    """Hyperparameters for training word vectors with ``rank`` latent factors.

    Two words co-occur if they are at most ``window`` positions apart among a text's distinct words. Their association
    is the co-occurrence count divided by the geometric mean of their word counts. ``smoothing`` is added to each word
    count so that chance co-occurrences of rare words do not dominate the factors.
    """

    window: int = 12
    rank: int = 64
    smoothing: float = 10.0
    iterations: int = 2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class WordVectors:
    """A word embedding model.

    ``table`` has one row per ``word``, with its document frequency ``n``, its IDF ``weight`` and its ``factors``.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        text: Column | str,
        config: WordVectorConfig = WordVectorConfig(),
    ) -> WordVectors:
        """Fit the model on all texts, without truncating or deduplicating them. Null texts are treated as empty."""
        if not 0 < config.rank <= EMBEDDING_DIM:
            raise InputError(f"The rank must be from 1 to {EMBEDDING_DIM}.")
        tokenized = materialize_as_parquet(
            texts.select(distinct_words(text).alias("words"))
        )
        counts = materialize_as_parquet(
            tokenized.select(explode("words").alias("word"))
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        vocab_size, counts_bytes = counts.agg(
            count("*"), coalesce(F.sum(estimate_row_bytes(counts)), lit(0))
        ).first()
        matrix = materialize_as_parquet(
            _build_association_matrix(tokenized, counts, counts_bytes, config)
        )
        rank = config.rank

        def multiply_by_matrix(factors: DataFrame) -> DataFrame:
            return materialize_as_parquet(
                _sum_weighted_factors(
                    matrix, factors, counts_bytes + 8 * rank * vocab_size, rank
                ).withColumnRenamed("key", "word")
            )

        init_expr = f"transform(sequence(1, {rank:d}), axis -> xxhash64({config.seed:d}, word, axis) / {2.0**63}D)"
        product = multiply_by_matrix(
            counts.selectExpr("word", f"{init_expr} AS factors")
        )
        for _ in range(config.iterations):
            product = multiply_by_matrix(
                product.withColumn(
                    "factors",
                    _multiply_factors(
                        _compute_whitening_matrix(product, rank), "double"
                    ),
                )
            )
        idf_weight = log1p(tokenized.count() / col("n")).alias("weight")
        normalized_factors = _multiply_factors(
            np.eye(rank), "float", normalize=True
        ).alias("factors")
        return cls(
            product.join(counts, "word").select(
                "word", "n", idf_weight, normalized_factors
            )
        )

    def save(self, path: str) -> WordVectors:
        """Write the model as a Parquet table and return a model backed by the written files."""
        return WordVectors(write_parquet(self.table, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors:
        """Load a model written by `save`."""
        if not exists(spark, path):
            raise InputError(f"No text model is saved in {path}.")
        return cls(spark.read.parquet(escape_glob(path)))

    def words(self) -> DataFrame:
        """Return each ``word`` with its document frequency ``n`` and its L2-normalised ``embedding``."""
        return self.table.select("word", "n", _factors_to_embedding(self._measure()[1]))

    def embed(self, table: DataFrame, text: Column) -> DataFrame:
        """Embed each text as the L2-normalised, IDF-weighted sum of its word vectors. Implements `Embedder`.

        The embedding is null if no word is in the vocabulary. Texts are deduplicated by word set before embedding, so
        texts with the same words get identical vectors.
        """
        (model_bytes, rank), words = self._measure(), sort_array(distinct_words(text))
        word_sets = table.select(words.alias("words")).distinct()
        terms = word_sets.select(
            _hash_words(col("words")).alias("key"), explode("words").alias("word")
        )
        sums = _sum_weighted_factors(
            terms, self.table.select("word", "weight", "factors"), model_bytes, rank
        )
        embeddings = sums.select(
            col("key").alias("_words"), _factors_to_embedding(rank)
        )
        keyed_df = table.drop("embedding").withColumn("_words", _hash_words(words))
        return lookup_join(keyed_df, embeddings, ["_words"]).drop("_words")

    def _measure(self) -> tuple[int, int]:
        """Return the model's estimated size in bytes and its rank."""
        model_bytes, rank = self.table.agg(
            F.sum(estimate_row_bytes(self.table)), F.max(size("factors"))
        ).first()
        return model_bytes or 0, rank or 1


def distinct_words(text: Column | str) -> Column:
    """Split text into distinct lowercase alphanumeric tokens, in order of first occurrence."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    )


def _build_association_matrix(
    tokenized: DataFrame, counts: DataFrame, counts_bytes: int, config: WordVectorConfig
) -> DataFrame:
    """Build the symmetric association matrix as (``key``, ``word``, ``weight``) rows.

    On the diagonal, a word co-occurs with itself once per text that contains it.
    """
    offsets = tokenized.where("size(words) > 1").selectExpr(
        "words",
        f"explode(sequence(1, least({config.window:d}, size(words) - 1))) AS gap",
    )
    pairs = offsets.selectExpr(
        "inline(arrays_zip(slice(words, 1, size(words) - gap), slice(words, gap + 1, size(words)))) AS (one, other)"
    )
    cooccurrences = pairs.groupBy(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).count()
    entries = cooccurrences.selectExpr(
        "stack(2, one, other, other, one) AS (key, word)", "count"
    )
    entries = entries.union(counts.select("word", "word", "n"))
    for join_key in ("key", "word"):
        entries = lookup_join(
            entries, counts.toDF(join_key, f"{join_key}_n"), [join_key], counts_bytes
        )
    geometric_mean = sqrt(
        (col("key_n") + config.smoothing) * (col("word_n") + config.smoothing)
    )
    return entries.select(
        "key", "word", (col("count") / geometric_mean).alias("weight")
    )


def _sum_weighted_factors(
    terms: DataFrame, word_factors: DataFrame, word_factors_bytes: int, rank: int
) -> DataFrame:
    """Sum ``weight`` times ``factors`` over the words of each ``key``, with partial aggregation before the shuffle."""
    matched_terms = lookup_join(
        terms, word_factors, ["word"], word_factors_bytes
    ).where("factors IS NOT NULL")
    sum_exprs = ", ".join(f"sum(weight * factors[{axis}])" for axis in range(rank))
    return matched_terms.groupBy("key").agg(expr(f"array({sum_exprs}) AS factors"))


def _compute_whitening_matrix(table: DataFrame, rank: int) -> np.ndarray:
    """Compute the matrix that orthonormalises the columns of ``factors`` and zeroes linearly dependent directions."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["factors"]) for batch in batches)
        gram = sum((block.T @ block for block in blocks), np.zeros((rank, rank)))
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    gram_entries = (
        table.select("factors")
        .mapInArrow(compute_partition_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.bincount(*(column.to_numpy() for column in gram_entries), rank**2).reshape(
            rank, rank
        )
    )
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )


def _multiply_factors(
    matrix: np.ndarray, element_type: str, normalize: bool = False
) -> Column:
    """Multiply each row's ``factors`` by a matrix, optionally L2-normalising the result."""

    def multiply(factors: pa.Array) -> pa.Array:
        product = to_matrix(factors) @ matrix
        if normalize:
            product /= np.maximum(
                np.linalg.norm(product, axis=1, keepdims=True), 1e-300
            )
        return to_list_array(
            product.astype({"float": np.float32, "double": np.float64}[element_type])
        )

    return arrow_udf(multiply, f"array<{element_type}>")("factors")


def _factors_to_embedding(rank: int) -> Column:
    """Map factors to a unit vector of size `EMBEDDING_DIM`. The DCT basis is orthogonal, so angles are preserved."""
    dct_basis = np.cos(
        np.outer(np.arange(rank) + 0.5, np.arange(EMBEDDING_DIM) + 0.5)
        * np.pi
        / EMBEDDING_DIM
    )
    return _multiply_factors(dct_basis, "float", normalize=True).alias("embedding")


def _hash_words(words: Column) -> Column:
    return md5(array_join(words, " "))
