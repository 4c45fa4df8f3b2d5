"""Packs documents into training sequences with the sum-of-squares bin packing algorithm of Csirik et al. (2006).

Let N(g) be the number of open sequences with g free token slots. Each piece is assigned to the open or new sequence
that minimises the sum of N(g) squared. This keeps gaps of every size available, so most later pieces fill one
exactly. Gaps left at the end are wasted, so the pieces in sequences that are still open are repacked in a second
pass, which uses the same rule but opens a new sequence only when a piece fits in no existing one.

The algorithm is sequential. To parallelise it, pieces are sorted by length and distributed round-robin into groups of
bounded size, which all get the same length distribution and are packed independently. Only lengths are shuffled to
the groups, not token ids.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from tablewright.functions.sql import ident
from tablewright.llm.arrays import (
    counts_to_offsets,
    get_byte_offsets,
    to_binary_array,
    concat_bytes,
    to_list_array,
    owners,
    concat_ranges,
    iter_text_chunks,
)
from tablewright.llm.documents import temp_column_name
from tablewright.llm.token_ids import TOKEN_ID_DTYPE, WordEncoder
from tablewright.operators.joins import with_join_hint
from tablewright.operators.ordering import with_row_number
from tablewright.roles import InputError
from tablewright.runtime import materialize_as_parquet, get_compute_partition_count

CAPACITY, END_ID = 2048, 0
PIECES_PER_GROUP = 2**16

_CHUNK_BYTES = 2**22
_PLACEMENT_BYTES = 56


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Build training sequences by chaining `split_into_pieces`, `place_pieces` and `assemble_sequences`."""
    return assemble_sequences(
        place_pieces(split_into_pieces(docs, tokenizer, capacity, end_id), capacity)
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that exceed ``capacity``.

    ``tokenizer`` is the definition returned by `load_tokenizer`. Each output row has ``doc_id``, the ``piece`` index,
    its ``start`` offset in the document's token ids, its ``length`` and its ``ids`` as little-endian 32-bit integers.
    Every piece except a document's first is full. A null or empty text yields only the end id. Every input row is
    treated as a document, including duplicates and rows with a null id. Other columns are dropped.
    """
    if capacity < 1:
        raise InputError("A sequence must hold at least one token.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(tokenizer_broadcast.value, end_id)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, token_counts = encoder.encode(texts)
                piece_counts = -(-token_counts // capacity)
                doc_indices = owners(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.where(
                    piece_indices > 0,
                    capacity,
                    (token_counts[doc_indices] - 1) % capacity + 1,
                )
                offsets = counts_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": offsets[:-1]
                        - counts_to_offsets(token_counts)[doc_indices],
                        "length": lengths,
                        "ids": to_binary_array(
                            ids, TOKEN_ID_DTYPE.itemsize * offsets
                        ).cast(pa.binary()),
                    }
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_and_split, schema)


def place_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. Longer pieces are placed first, with ties broken by the
    ``order`` columns, so the result does not depend on input partitioning or row order. When two gaps score equally,
    the tighter fit is chosen. Duplicate rows are placed separately.
    """
    row_id_col = temp_column_name()
    tiebreak_cols = [f"tie{i}" for i in range(len(order))]
    staged_df = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    total_count, valid_count = staged_df.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise InputError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}."
        )
    num_groups = max(math.ceil(total_count / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        local_ids, offsets = pack_sum_of_squares(
            capacity - group["spare"].to_numpy(), capacity
        )
        sequence_ids = local_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {
                row_id_col: group[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    sort_keys_df = staged_df.select(
        capacity - col("length"), *map(ident, order), row_id_col
    ).toDF("spare", *tiebreak_cols, row_id_col)
    numbered_df = with_row_number(sort_keys_df, sort_keys_df.columns, "number")
    bucketed_df = numbered_df.select(
        row_id_col,
        "spare",
        "number",
        (col("number") % num_groups).cast("int").alias("group"),
    )
    bucketed_df = bucketed_df.repartitionById(
        min(num_groups, get_compute_partition_count(pieces.sparkSession)), "group"
    )
    placements_df = materialize_as_parquet(
        bucketed_df.groupBy("group").applyInArrow(
            pack_group, f"{row_id_col} long, sequence_id long, offset long"
        )
    )
    return staged_df.join(
        with_join_hint(placements_df, total_count * _PLACEMENT_BYTES), row_id_col
    ).drop(row_id_col)


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and their source ``pieces``, for attention masking."""

    def unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
        return to_list_array(
            concat_bytes(packed_ids).view(TOKEN_ID_DTYPE).astype(np.int32),
            get_byte_offsets(packed_ids) // TOKEN_ID_DTYPE.itemsize,
        )

    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "start", "length", "ids"))
    )
    packed_ids = expr("aggregate(parts.ids, X'', (whole, ids) -> whole || ids)")
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            arrow_udf(unpack_token_ids, "array<int>")(packed_ids).alias("token_ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one group and return each piece's sequence id (consecutive from 0) and offset."""
    sequence_ids = assign_sequences(lengths, capacity, keep_stock=True)
    repack_indices = np.flatnonzero(
        np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
    )
    sequence_ids[repack_indices] = len(lengths) + assign_sequences(
        lengths[repack_indices], capacity, keep_stock=False
    )
    sequence_ids = np.unique(sequence_ids, return_inverse=True)[1]
    order = np.argsort(sequence_ids, kind="stable")
    offsets = np.empty(len(lengths), np.int64)
    prefix_sums = counts_to_offsets(lengths[order])
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return sequence_ids, offsets


def assign_sequences(
    lengths: np.ndarray, capacity: int, keep_stock: bool
) -> np.ndarray:
    """Assign each piece to a sequence by the sum-of-squares rule. A sequence's id is the index of its first piece."""
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = [[] for _ in range(capacity)]
    sequence_ids = np.arange(len(lengths))
    for piece_index, length in enumerate(lengths.tolist()):
        gap = capacity - length
        candidate_gaps = gap_counts[length:].nonzero()[0]
        if len(candidate_gaps):
            # The old gap's count drops by one and, unless the sequence is now full, the new gap's count rises by one.
            cost_deltas = (
                2 * (gap_counts[candidate_gaps] - gap_counts[candidate_gaps + length])
                + 1
                + (candidate_gaps > 0)
            )
            best = cost_deltas.argmin()
            if not keep_stock or cost_deltas[best] <= 2 * gap_counts[gap] + 1:
                gap = int(candidate_gaps[best])
                sequence_ids[piece_index] = sequences_by_gap[gap + length].pop()
                gap_counts[gap + length] -= 1
        if gap:
            sequences_by_gap[gap].append(sequence_ids[piece_index])
            gap_counts[gap] += 1
    return sequence_ids
