"""Utilities for merging byte spans and removing them from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tablewright.llm.documents import DOC_KEY


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into one sorted ``spans`` array per document.

    ``extra_aggs`` are aggregated over the rows of each merged span and added to it as extra fields.
    """
    window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = when(col("start") <= prev_max_end, 0).otherwise(1)
    merged = (
        spans.withColumn("opens", starts_new_span)
        .withColumn("run", F.sum("opens").over(window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            struct(
                F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
            ).alias("span")
        )
    )
    return merged.groupBy(*DOC_KEY).agg(sort_array(collect_list("span")).alias("spans"))


def total_span_bytes(spans: Column | str) -> Column:
    """Return the total byte length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text's UTF-8 bytes with the given sorted spans removed."""
    return _remove_spans(coalesce(text, lit("")), spans, b"".join, "binary")


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted spans from the text, dropping any character split by a span boundary. Null stays null."""
    return _remove_spans(
        text,
        spans,
        lambda parts: "".join(part.decode(errors="ignore") for part in parts),
        "string",
    )


def _remove_spans(
    text: Column,
    spans: Column,
    join_parts: Callable[[Iterator[bytes]], bytes | str],
    return_type: str,
) -> Column:
    def cut_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                join_parts(_iter_gaps(data, row_spans)) if row_spans else None
                for data, row_spans in pairs
            ],
            pa.type_for_alias(return_type),
        )

    # Pass null for texts without spans to avoid serializing them to the Python worker.
    udf_input = when(spans.isNotNull(), text.cast("binary"))
    return coalesce(
        arrow_udf(cut_spans, return_type)(udf_input, spans), text.cast(return_type)
    )


def _iter_gaps(data: bytes, spans: list[dict[str, int]]) -> Iterator[bytes]:
    start = 0
    for span in spans:
        yield data[start : span["start"]]
        start = span["end"]
    yield data[start:]
