"""Tests for benchmark decontamination. The benchmark items and documents built here are synthetic."""

import random

import pytest

from tablewright.llm import queries, queries_sql
from tablewright.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tablewright.runtime import create_small_df
from tests.llm.brute_force import contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
)
from tests.support import assert_tables_equal, get_physical_plan, run_sql


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def test_contamination_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_dense_overlapping_hits_of_all_lengths_match_brute_force(spark, block_bytes):
    rng = random.Random(4)

    def make_small_vocab_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(n, make_small_vocab_text(rng.randint(4, 14))) for n in range(40)]
    items += [
        items[0],
        (1, items[2][1]),
        (None, "no id"),
        (41, "Lone"),
        (42, "two words"),
        (43, "?!"),
        (44, None),
    ]
    texts = {n: make_small_vocab_text(rng.randint(0, 400)) for n in range(60)}
    texts |= {
        60: "no ID: lone... two",
        61: "words alone",
        62: None,
        63: "",
        64: f"{make_random_text(1, 50_000)} {items[5][1]}",
    }
    result_df = find_contamination(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    hits = {
        row.doc_id: (row.n_words, row.hit_words, row.item_ids)
        for row in result_df.collect()
    }
    assert hits == contamination(texts, items)
    assert_extra_columns_preserved(result_df, "n_words", "hit_words", "item_ids")


def test_filters_edge_case_rows_independently_without_shuffle(spark):
    item_text = make_random_text(1, 30)
    nine_words, ten_words = (
        " ".join(item_text.split()[3 : 3 + num_words]) for num_words in (9, 10)
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, ten_words),
            (1, ten_words),
            (1, nine_words),
            (None, ten_words),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item_text)]))
    assert clean_df.dtypes == docs_df.dtypes and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert [row[:2] for row in clean_df.collect()] == [
        (1, nine_words),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 7
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, item_text)])
        ).count()
        == 0
    )
