"""Tests that quantized embedding search does not depend on how records are partitioned into tiles."""

import numpy as np
import pandas as pd

from tablewright.operators.code_search import CodeSearchConfig, search_codes, with_codes
from tablewright.operators.quantizer import Quantizer, l2_normalize
from tests.support import collect_sorted_rows
from tests.test_catalog_index import (
    assert_close_to_exact_search,
    cosine_similarities,
    make_lookups_df,
    make_writes_df,
)


def test_search_results_are_independent_of_tile_size(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(10, 768))[rng.integers(10, size=440)] + rng.normal(
        size=(440, 768)
    )
    vectors[::3] = vectors[0]
    records_df = make_writes_df(
        spark, [(n, f"r{n:03}", 1, vector) for n, vector in enumerate(vectors[:400])]
    )
    lookups_df = make_lookups_df(spark, vectors[400:])
    quantizer = Quantizer.fit(l2_normalize(vectors[:400]), 400)
    default_tiles_df, small_tiles_df = (
        search_codes(
            lookups_df, with_codes(records_df, quantizer), records_df, quantizer, config
        )
        for config in (
            CodeSearchConfig(),
            CodeSearchConfig(tile_codes=50, tile_records=70, tile_lookups=10),
        )
    )
    results = collect_sorted_rows(default_tiles_df)
    assert results == collect_sorted_rows(small_tiles_df) and [
        row[3] for row in results if row[0] == 2
    ] == [0, 3, 6, 9, 12]
    assert_close_to_exact_search(
        pd.DataFrame(results, columns=default_tiles_df.columns),
        pd.DataFrame(cosine_similarities(vectors[400:], vectors[:400])),
    )
