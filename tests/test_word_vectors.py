"""Tests for word vectors trained on a table's own text. The sentences generated here are synthetic."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tablewright.operators.word_vectors import WordVectorConfig, WordVectors
from tablewright.plans.catalogs import train_text_model
from tablewright.queries import catalog as queries
from tablewright.runtime import create_small_df
from tests.support import collect_sorted_rows

# Synonym pairs that never co-occur, mapped to their shared context words.
TOPICS = {
    ("salary", "wage"): "monthly gross employer payslip earned net",
    ("celery", "salad"): "green fresh bowl lunch crisp leaves",
    ("wagon", "car"): "engine wheels driven garage mileage used",
}


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(1)
    topics = [(synonyms, context.split()) for synonyms, context in TOPICS.items()] * 100
    return [
        " ".join([rng.choice(synonyms), "of", "the", *rng.sample(context, 3)])
        for synonyms, context in topics
    ]


def create_texts_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "id long, text string")


def test_word_vectors_match_exact_svd(spark, sentences):
    config = WordVectorConfig(window=4, rank=3, iterations=8)
    words, _, vectors = zip(
        *collect_sorted_rows(
            WordVectors.fit(create_texts_df(spark, sentences), "text", config).words()
        )
    )
    pairs = (
        itertools.product(enumerate(sentence.split()), repeat=2)
        for sentence in sentences
    )
    cooccurrences = Counter(
        (a, b) for (i, a), (j, b) in itertools.chain(*pairs) if abs(i - j) <= 4
    )
    matrix = [
        [
            cooccurrences[a, b]
            / ((cooccurrences[a, a] + 10) * (cooccurrences[b, b] + 10)) ** 0.5
            for a in words
        ]
        for b in words
    ]
    u, singular_values, _ = np.linalg.svd(matrix)
    expected = (
        u[:, :3]
        * singular_values[:3]
        / np.linalg.norm(u[:, :3] * singular_values[:3], axis=1, keepdims=True)
    )
    np.testing.assert_allclose(
        np.inner(vectors, vectors), expected @ expected.T, atol=0.05
    )


def test_catalog_embeddings_reflect_word_cooccurrence_and_text_content(
    spark, large_data_dir
):
    writes = pd.read_parquet(f"{large_data_dir}/catalog_writes.parquet").query(
        "index_kind == 'descriptive'"
    )
    texts = (
        writes.column_name.fillna("") + " " + writes.description.fillna("")
    ).set_axis(writes.write_id.astype(str))
    result_pdf = (
        queries.learn_text_model_job(spark, large_data_dir)
        .toPandas()
        .set_index(["kind", "item"])
        .sort_index()
    )
    words = result_pdf.loc["word"]
    embeddings = result_pdf.loc["text"]
    token_sets = (
        texts.map(lambda text: set(re.findall(r"[^\W_]+", text.lower())) or None)
        .dropna()
        .sort_index()
    )
    doc_term_matrix = np.array(
        [[word in tokens for word in words.index] for tokens in token_sets], float
    )
    assert set(words.index) == set().union(*token_sets) and list(
        embeddings.index
    ) == list(token_sets.index)
    assert (words.n == doc_term_matrix.sum(axis=0)).all() and (
        embeddings.n == doc_term_matrix.sum(axis=1)
    ).all()
    assert embeddings.vector.map(tuple).groupby(texts).nunique().max() == 1

    frequent_terms = doc_term_matrix[:, words.n >= 20]
    jaccard = (
        frequent_terms.T
        @ frequent_terms
        / (len(frequent_terms) - (1 - frequent_terms).T @ (1 - frequent_terms))
    )
    cosines = np.inner(*[np.stack(words.vector[words.n >= 20])] * 2)
    max_unrelated_cosine = np.where(jaccard < 0.1, cosines, -1).max(
        axis=1, keepdims=True
    )
    assert (cosines > max_unrelated_cosine)[
        (jaccard > 0.5) & ~np.eye(len(jaccard), dtype=bool)
    ].mean() >= 0.9
    text_word_similarity = np.inner(np.stack(embeddings.vector), np.stack(words.vector))
    assert (
        np.average(text_word_similarity, 1, doc_term_matrix)
        > np.average(text_word_similarity, 1, 1 - doc_term_matrix)
    ).mean() >= 0.95
