"""Tests for embedding, building, storing and using the column catalogs."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.catalog_fields import EMBEDDING_DIM, is_valid_embedding
from tablewright.plans import catalogs
from tablewright.queries import catalog as queries
from tablewright.queries.catalog_sql import UPSERT_CATALOG
from tablewright.runtime import create_small_df
from tablewright.sources.lender import read_table
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Build both catalogs from sample files and return the data dictionary, input and catalog paths."""
    root = tmp_path_factory.mktemp("catalog")
    (root / "in").mkdir()
    (root / "in" / "loans.v2.csv").write_text(
        "Target,AMT_LOAN,AMT_LOANS\n0,1,5\n0,2,\n0,3,5\n1,100,6\n1,NA,7\n"
    )
    (root / "in" / "broken.csv").write_text("")
    (root / "dictionary.csv").write_text(
        "Table,Row,Description,Special,Owner\n"
        "loans.v2.csv,AMT_LOAN,Old text,,a\nloans.v2.csv,AMT_LOAN,Sum lent,rounded,b\nloans.v2.csv,Target,,,c\n"
        "loans.v2.csv,A/B,Gone,,d\nbroken.csv,X,,,e\nabsent.csv,X,,,f\nloans.v2.csv,,,,g\n"
    )
    paths = [str(root / name) for name in ("dictionary.csv", "in", "catalog")]
    catalogs.build_descriptive_catalog(spark, *paths)
    catalogs.build_statistical_catalog(spark, *paths)
    return paths


def test_is_valid_embedding(spark):
    padding = [0.0] * (EMBEDDING_DIM - 1)
    valid = [[1.0, *padding], [-1e-30, *padding], [-2.0] * EMBEDDING_DIM]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, *padding],
        [-0.0] * EMBEDDING_DIM,
        [1.0, 1.0, *padding],
    ]
    invalid += [
        [bad_value, 1.0, *padding[1:]] for bad_value in (None, np.nan, np.inf, -np.inf)
    ]
    df = create_small_df(spark, zip(valid + invalid), "embedding array<float>")
    assert [row[0] for row in df.select(is_valid_embedding()).collect()] == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_similar_descriptions_have_higher_cosine_similarity(spark, data_dir):
    embeddings_pdf = (
        queries.embed_text(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/catalog_writes.parquet"))
    )
    vectors = dict(zip(embeddings_pdf.description, embeddings_pdf.vector))
    assert all(
        np.array_equal(row.vector, vectors[row.description])
        for row in embeddings_pdf.itertuples()
    )
    cosines = {True: [], False: []}
    for a, b in itertools.combinations(vectors, 2):
        words_a = set(a.split(" "))
        words_b = set(b.split(" "))
        cosines[2 * len(words_a & words_b) > len(words_a | words_b)].append(
            np.dot(vectors[a], vectors[b])
        )
    assert np.mean(cosines[True]) > np.mean(cosines[False]) + 0.2


def test_upsert_is_idempotent_and_independent_of_batching(
    spark, tiny_data_dir, tmp_path
):
    writes_df = read_table(spark, tiny_data_dir, "catalog_writes")
    expected = run_sql(UPSERT_CATALOG, tiny_data_dir)
    for num_batches in (4, 1):
        assert_tables_equal(
            catalogs.upsert_catalog(writes_df, str(tmp_path), num_batches).select(
                expected.column_names
            ),
            expected,
        )


def test_stale_profiles_are_flagged_once(spark, tmp_path):
    df = create_small_df(spark, [(1, "x"), (2, "y"), (3, None)], "a int, b string")
    catalogs.refresh_profiles(df.where("a < 3"), str(tmp_path))
    for is_stale in (True, False):
        report_df = catalogs.refresh_profiles(df, str(tmp_path))
        assert collect_sorted_rows(
            report_df.select("column_name", "nulls_stale", "changed")
        ) == [
            ("a", False, False),
            ("b", is_stale, is_stale),
        ]
