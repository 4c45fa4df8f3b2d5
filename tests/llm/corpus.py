"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.runtime import create_small_df

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "doc text_hash row leading spans removed kept_bytes score attention n_words hit_words item_ids shard position "
    "virtual_slot number sketch fingerprint token_ids n_tokens node start"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding all `COLLIDING_COLUMNS` and a column with a dotted name."""
    extra_columns = dict.fromkeys([*COLLIDING_COLUMNS, "a.b"], lit("mine"))
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .coalesce(3)
        .withColumns(extra_columns)
    )


def load_document_texts(data_dir: str) -> dict[int, str | None]:
    """Load the text of each stored document, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_extra_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and the extra columns of `make_documents_df` are still strings.

    Columns listed in ``overwritten`` are exempt from the type check.
    """
    dtypes = dict(df.dtypes)
    assert len(dtypes) == len(df.columns)
    assert all(
        dtypes[name] == "string"
        for name in [*COLLIDING_COLUMNS, "a.b"]
        if name not in overwritten
    )
