"""SentencePiece encoding and decoding.

Encoding finds the shortest path through the text composed with the model's weighted finite-state transducer.

Weights use the tropical semiring: they are summed along a path, and the lowest total is chosen. In a unigram model,
a piece's weight is its negative log probability. BPE scores are merge ranks, so their sum is meaningless. However,
a sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE encoding of its own text
(Berglund and van der Merwe, 2023), so BPE transitions have weight 0 or infinity. In both cases the ids match those
from the SentencePiece library.
"""

from __future__ import annotations

import array
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, struct

from tablewright.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    concat_bytes,
    to_list_array,
    slice_by_weight,
    iter_text_chunks,
)
from tablewright.llm.piece_model import (
    NUM_CODE_POINTS,
    SPACE_MARK,
    PieceModel,
    compile_model,
    pair_table_index,
)
from tablewright.sources.files import read_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 2**20
_LATTICE_CHARACTERS = 2**17
_LONG_STRETCH = 512
_WALKED_CHARACTERS = 2**14
_FORESEEN_CHARACTERS = 2**11
_DECODE_BATCH_IDS = 2**20
_PAIR_CACHE_SIZE = 1_048_573


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load and compile a model file. Defaults to `DEFAULT_MODEL` in the local directory set by ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return compile_model(read_bytes(spark, path))


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, without a shuffle.

    No BOS or EOS token is added, control pieces in a text are treated as plain text, and a null or empty text has no
    ids. With ``verify``, a ``round_trip`` column indicates whether the ids decode back to the text. Rows are emitted
    in small batches because the ids take more space than the text. A long run with no split point, such as a megabyte
    of dashes, takes a few seconds.
    """

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TransducerComposition(model)
        for batch in batches:
            for rows, chunk in iter_text_chunks(
                batch["row"].field("text"), _CHUNK_BYTES
            ):
                texts = [text.decode(errors="replace") for text in chunk]
                ids = encoder.encode(texts)
                round_trip_ok = (
                    pc.equal(_decode_ids(ids, model), texts)
                    if verify
                    else pa.nulls(len(texts), pa.bool_())
                )
                yield pa.record_batch(
                    {"row": batch["row"][rows], "ids": ids, "same": round_trip_ok}
                )

    struct_df = docs.select(struct("*").alias("row"))
    schema = struct_df.selectExpr(
        "row", "CAST(NULL AS ARRAY<INT>) AS ids", "boolean(NULL) AS same"
    ).schema.toNullable()
    row = (
        col("row")
        .withField("token_ids", col("ids"))
        .withField("n_tokens", size("ids").cast("long"))
    )
    row = row.withField("round_trip", col("same")) if verify else row
    return (
        struct_df.mapInArrow(encode_pieces, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control pieces produce no output, null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8
    decodes to U+FFFD. With byte fallback, decoding restores the normalised text, with U+2581 as a space.
    """

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), _decode_ids(id_lists, model), None)

    return arrow_udf(decode_pieces, "string")(token_ids)


def _decode_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    prefix = " " if model.adds_space or model.squeezes_spaces else ""
    for rows in slice_by_weight(counts, _DECODE_BATCH_IDS):
        ids = id_lists[rows].flatten().fill_null(model.unknown).to_numpy()
        pieces = model.surfaces.take(
            np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
        )
        joined = pc.binary_join(
            to_list_array(pieces, counts_to_offsets(counts[rows])), b""
        ).to_pylist()
        texts.append(
            pa.array(
                [data.decode(errors="replace").removeprefix(prefix) for data in joined],
                pa.string(),
            )
        )
    return pa.concat_arrays(texts)


def _normalise_texts(texts: list[str], model: PieceModel) -> Iterator[str]:
    for original, text in zip(
        texts, model.character_map.rewrite(texts) if model.character_map else texts
    ):
        prefix = " " if original and model.adds_space else ""
        if model.squeezes_spaces:
            yield (prefix + re.sub(" +", " ", text).lstrip(" ")).replace(
                SPACE_MARK, " "
            ).rstrip(" ")
        else:
            yield (prefix + text).replace(SPACE_MARK, " ")


def _find_unknown_continuations(
    code_points: np.ndarray, text_offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Find positions between two unknown characters of the same text. Without byte fallback, such a run gets one id."""
    is_unknown = model.arcs[code_points.astype(np.int64)] < 0
    return np.setdiff1d(
        np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, text_offsets
    )


class _TransducerComposition:
    """Composes a batch of text segments with the transducer, advancing every segment by one character per step."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._known_pairs = np.full(_PAIR_CACHE_SIZE, -1)
        self._costs = model.costs.tolist()
        self._walked_steps = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        model = self._model
        normalised = list(_normalise_texts(texts, model))
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.int32)
        text_offsets = counts_to_offsets([len(text) for text in normalised])
        # Every path has a boundary between characters that no piece spans, so each distinct segment is encoded once.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~model.joined[
            pair_table_index(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        if model.byte_ids is None:
            is_boundary[
                _find_unknown_continuations(code_points, text_offsets, model)
            ] = False
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(
            code_points, code_points.itemsize * boundaries
        ).dictionary_encode()
        ids = self._solve(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _solve(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-32 segment."""
        lengths = pc.binary_length(segments).to_numpy() // 4
        short_rows = np.flatnonzero(lengths <= _LONG_STRETCH)
        long_rows = np.flatnonzero(lengths > _LONG_STRETCH)
        results = []
        for rows in (
            short_rows[batch]
            for batch in slice_by_weight(lengths[short_rows], _LATTICE_CHARACTERS)
        ):
            code_points = concat_bytes(segments.take(rows)).view(np.int32)
            offsets = counts_to_offsets(lengths[rows])
            results.append(
                self._spell(
                    *self._shortest_paths(self._lattice(code_points, offsets), offsets),
                    code_points,
                    offsets,
                )
            )
        for row in long_rows:
            code_points = np.frombuffer(segments[row].as_buffer(), np.int32)
            results.append(
                self._spell(
                    *self._walk(code_points),
                    code_points,
                    np.array([0, len(code_points)]),
                )
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([short_rows, long_rows]))
        )

    def _walk(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a scalar version of `_shortest_paths` on one long segment, whose steps are too small to vectorise.

        The lattice is built one chunk at a time. Entry ``i`` holds the best path through the first ``i`` characters.
        """
        costs = self._costs
        transition_weights = self._walked_steps
        max_piece_length = self._model.longest
        is_bpe = bool(self._model.merges)
        distance = array.array("d", [0])
        last_piece = array.array("i", [0])
        last_length = array.array("i", [0])
        for chunk_start in range(0, len(code_points), _WALKED_CHARACTERS):
            overlap = min(chunk_start, 2 * max_piece_length)
            chunk = code_points[
                chunk_start - overlap : chunk_start + _WALKED_CHARACTERS
            ]
            lattice = self._lattice(chunk, np.array([0, len(chunk)]))
            lookbacks = (
                max_piece_length - (lattice[overlap:, ::-1] >= 0).argmax(axis=1)
            ).tolist()
            for row, (candidates, lookback) in enumerate(
                zip(lattice[overlap:].tolist(), lookbacks), start=overlap
            ):
                end, best = len(distance), (math.inf, 0, 0)
                for start in range(end - lookback, end):
                    if (piece := candidates[end - start - 1]) < 0:
                        continue
                    weight = distance[start] + costs[piece]
                    if is_bpe and start:
                        if (
                            pair := last_piece[start] * len(costs) + piece
                        ) not in transition_weights:
                            self._foresee(
                                lattice[
                                    max(row - max_piece_length, 0) : row
                                    + _FORESEEN_CHARACTERS
                                ]
                            )
                        weight += transition_weights[pair]
                    if weight < best[0]:
                        best = weight, piece, end - start
                        if is_bpe:
                            break
                for column, value in zip((distance, last_piece, last_length), best):
                    column.append(value)
        ends = array.array("q", [len(code_points)])
        while ends[-1]:
            ends.append(ends[-1] - last_length[ends[-1]])
        ends = np.array(ends)[-2::-1]
        return ends - 1, np.array(last_piece, np.int32)[ends]

    def _foresee(self, lattice: np.ndarray) -> None:
        """Precompute and cache the weights of all transitions that `_walk` could take in this lattice slice."""
        ends, lengths = np.nonzero(
            (lattice >= 0)
            & (np.arange(lattice.shape[1]) < np.arange(len(lattice))[:, None])
        )
        prev_pieces = lattice[ends - lengths - 1].astype(np.int64)
        pairs = np.unique(
            (prev_pieces * len(self._costs) + lattice[ends, lengths][:, None])[
                prev_pieces >= 0
            ]
        )
        if len(self._walked_steps) > _PAIR_CACHE_SIZE // 2:
            self._walked_steps.clear()
        self._walked_steps.update(
            zip(
                pairs.tolist(),
                self._step_weights(*np.divmod(pairs, len(self._costs))).tolist(),
            )
        )

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a lattice where ``[i, n]`` is the piece of length ``n + 1`` ending at character ``i``, or -1."""
        model = self._model
        lattice = np.full((len(code_points), model.longest), -1, np.int32)
        has_next = np.ones(len(code_points), bool)
        has_next[offsets[1:] - 1] = False
        positions = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        for length in range(model.longest):
            states = model.arcs[states * NUM_CODE_POINTS + code_points[positions]]
            positions = positions[states >= 0]
            states = states[states >= 0]
            lattice[positions, length] = model.emits[states]
            positions, states = (
                positions[has_next[positions]] + 1,
                states[has_next[positions]],
            )
        lattice[lattice[:, 0] < 0, 0] = model.unknown
        return lattice

    def _shortest_paths(
        self, lattice: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last character position and id of every piece on each segment's shortest (Viterbi) path.

        Keeping one path per character is enough: unigram weights are independent of context, and in BPE only one path
        has a finite weight.
        """
        distance, (last_piece, last_length) = np.full(len(lattice), np.inf), np.zeros(
            (2, len(lattice)), np.int64
        )
        positions = offsets[:-1]
        segment_ends = offsets[1:]
        step = 0
        while len(positions):
            candidates = lattice[positions, : step + 1]
            rows, lengths = np.nonzero(candidates >= 0)
            ends = positions[rows]
            pieces = candidates[rows, lengths]
            weights = self._model.costs[pieces]
            non_initial = np.flatnonzero(lengths < step)
            prev_ends = (ends - lengths - 1)[non_initial]
            weights[non_initial] += distance[prev_ends] + self._step_weights(
                last_piece[prev_ends], pieces[non_initial]
            )
            np.minimum.at(distance, ends, weights)
            best = np.flatnonzero(weights == distance[ends])
            last_piece[ends[best]], last_length[ends[best]] = (
                pieces[best],
                lengths[best] + 1,
            )
            is_active = positions + 1 < segment_ends
            positions = positions[is_active] + 1
            segment_ends = segment_ends[is_active]
            step = step + 1

        on_path = np.zeros(len(lattice), bool)
        positions = offsets[1:] - 1
        segment_starts = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - last_length[positions]
            positions, segment_starts = (
                positions[positions >= segment_starts],
                segment_starts[positions >= segment_starts],
            )
        return np.flatnonzero(on_path), last_piece[on_path].astype(np.int32)

    def _step_weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | float:
        """Return the transition weight for each pair of adjacent pieces, computed lazily and cached."""
        if self._model.merges is None:
            return 0.0
        pairs = left * len(self._model.costs) + right
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._known_pairs[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            distinct, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            allowed = self._model.merges.allows(
                *np.divmod(distinct, len(self._model.costs))
            )
            entries[cache_misses] = self._known_pairs[slots[cache_misses]] = (
                distinct << 1 | allowed
            )[inverse]
        return np.where(entries & 1, 0.0, np.inf)

    def _spell(
        self,
        ends: np.ndarray,
        ids: np.ndarray,
        code_points: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.ListArray:
        """Group ids by segment. Unknown characters use byte fallback if available, otherwise one id per run."""
        model = self._model
        piece_offsets = np.searchsorted(ends, offsets)
        is_unknown = ids == model.unknown
        counts = np.ones(len(ids), np.int64)
        if model.byte_ids is None:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            counts[piece_offsets[:-1]] = 1
            return to_list_array(
                np.repeat(ids, counts), counts_to_offsets(counts)[piece_offsets]
            )
        unknown_chars = code_points[ends[is_unknown]]
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, counts)
        utf8_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_list_array(ids, counts_to_offsets(counts)[piece_offsets])
