"""Helpers that write landing data to files, with reference implementations of CSV parsing and catalog search."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import numpy as np
import pandas as pd

from tablewright.functions.missing import MISSING_MARKERS


def write_landing_files(data_dir: str, output_dir: Path) -> Path:
    """Write each landing file to ``output_dir``: the header, followed by its lines in ``line_id`` order."""
    output_dir.mkdir()
    lines = pd.read_parquet(f"{data_dir}/landing_lines.parquet").sort_values("line_id")
    for name, header in pd.read_parquet(f"{data_dir}/landing_files.parquet").itertuples(
        index=False
    ):
        (output_dir / name).write_text(
            "\n".join(
                [header or "", *lines.line_text[lines.file_name == name].dropna()]
            )
        )
    return output_dir


def read_table(*paths: Path) -> pd.DataFrame:
    """Read well-formed CSV part files into one DataFrame, inferring float, boolean and string columns."""
    parsed_files = [
        list(filter(None, csv.reader(path.read_text().split("\n")))) for path in paths
    ]
    header = parsed_files[0][0]
    rows = [row for file_rows in parsed_files for row in file_rows[1:]]
    raw_df = pd.DataFrame(
        [row + [""] * (len(header) - len(row)) for row in rows],
        columns=header,
        dtype=object,
    )

    def cast_to_inferred_type(column: pd.Series) -> pd.Series:
        column = column.where(~column.isin(MISSING_MARKERS), None)
        if rows and all(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell)
            for cell in column.dropna()
        ):
            return column.astype(float)
        if rows and column.dropna().str.lower().isin(["true", "false"]).all():
            return (
                column.str.lower().map({"true": True, "false": False}).astype("boolean")
            )
        return column

    return pd.DataFrame({name: cast_to_inferred_type(raw_df[name]) for name in header})


class Catalog:
    """In-memory catalog of the latest valid records for the landing files, plus the stored column name embeddings."""

    def __init__(self, data_dir: str):
        writes = pd.read_parquet(f"{data_dir}/landing_catalog.parquet")
        name_embeddings = pd.read_parquet(f"{data_dir}/name_embeddings.parquet")
        sorted_writes = writes[writes.embedding.map(_is_valid_embedding)].sort_values(
            ["written_at", "write_id"]
        )
        self.records = sorted_writes.drop_duplicates(
            ["index_kind", "record_id"], keep="last"
        )
        self._vectors = {
            row.column_name: row.embedding
            for row in name_embeddings.itertuples()
            if _is_valid_embedding(row.embedding)
        }

    def search(self, file_name: str, column: str) -> pd.DataFrame:
        """Return the file's top five records per index kind, by descending cosine similarity to the column name."""
        candidates = self.records[
            (self.records.table_name == file_name) & (column in self._vectors)
        ]
        costs = [
            -round(_l2_normalize(vector) @ _l2_normalize(self._vectors[column]), 12)
            for vector in candidates.embedding
        ]
        return (
            candidates.assign(cost=costs)
            .sort_values(["cost", "index_kind", "record_id"])
            .groupby("index_kind")
            .head(5)
        )


def _is_valid_embedding(vector: np.ndarray | None) -> bool:
    return (
        vector is not None
        and len(vector) == 768
        and bool(np.isfinite(vector).all() and vector.any())
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector.astype(float) / np.linalg.norm(vector.astype(float))
