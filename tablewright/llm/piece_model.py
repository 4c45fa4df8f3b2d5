"""Compiles a SentencePiece model file into the tables of a weighted finite-state transducer."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright.llm.arrays import counts_to_offsets
from tablewright.llm.character_map import CharacterMap
from tablewright.roles import InputError

SPACE_MARK = "▁"
NUM_CODE_POINTS = 0x110000

_PAIR_TABLE_SIZE = 2**20
# Log-probability penalty for an unknown character in a unigram model, relative to the model's rarest piece.
_UNKNOWN_PENALTY = 10.0


def pair_table_index(
    left: np.ndarray | int, right: np.ndarray | int
) -> np.ndarray | int:
    """Hash pairs of adjacent code points to their indices in `PieceModel.joined`."""
    return (left * 1021 + right) % _PAIR_TABLE_SIZE


class Table:
    """A vectorised lookup table from integer keys to numbers, with a default for missing keys."""

    def __init__(self, entries: dict[int, float], default: float):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


@dataclass(frozen=True)
class MergeOrder:
    """The sequence of BPE merges that builds each piece, which determines which pieces may be adjacent.

    The steps of piece ``p`` start at ``first_step[p]``. Each step records the leftmost and rightmost pieces and the
    cost of the next merge, which is infinite for the last step.
    """

    pair_costs: Table
    first_step: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    step_costs: np.ndarray

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check for each pair that BPE (cheapest, then leftmost merge first) never merges across its boundary."""
        allowed = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        left_steps = self.first_step[left]
        right_steps = self.first_step[right]
        while len(pair_indices):
            left_costs = self.step_costs[left_steps]
            right_costs = self.step_costs[right_steps]
            boundary_costs = self.pair_costs[
                self.rightmost[left_steps] << 32 | self.leftmost[right_steps]
            ]
            is_separate = (boundary_costs >= left_costs) | (
                boundary_costs > right_costs
            )
            is_finished = np.isinf(np.minimum(left_costs, right_costs))
            allowed[pair_indices] = is_separate & is_finished
            is_active = is_separate & ~is_finished
            pair_indices = pair_indices[is_active]
            left_steps = (left_steps + (left_costs <= right_costs))[is_active]
            right_steps = (right_steps + (left_costs > right_costs))[is_active]
        return allowed


@dataclass(frozen=True)
class PieceModel:
    """A compiled model: a cascade of three transducers, plus the text that each id decodes to.

    The normaliser may rewrite characters, collapse repeated spaces and add a leading space. The lexicon is a trie over
    code points: ``arcs`` holds the transitions from root state 0, ``emits`` the piece each state outputs, and ``costs``
    each piece's weight. ``joined`` marks the adjacent character pairs that occur within some piece. The byte fallback
    encodes out-of-vocabulary characters with ``byte_ids``, if the model has them.
    """

    character_map: CharacterMap | None
    adds_space: bool
    squeezes_spaces: bool
    arcs: Table
    emits: np.ndarray
    costs: np.ndarray
    longest: int
    joined: np.ndarray
    merges: MergeOrder | None
    unknown: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array


def compile_model(serialized: bytes) -> PieceModel:
    """Compile a BPE or unigram model. One that has user-defined pieces or rules for decoding is refused."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    _validate_model(model)
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
    vocab = {
        texts[piece_id]: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.NORMAL
    }
    unknown_id = next(
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.UNKNOWN
    )
    byte_to_id = {
        int(texts[piece_id][1:-1], 16): piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.BYTE
    }
    surfaces = {piece_id: text.encode() for text, piece_id in vocab.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_to_id.items()}
    surfaces[unknown_id] = model.trainer_spec.unk_surface.encode()

    costs = -np.array([piece.score for piece in model.pieces])
    merges = None
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        merges, costs = _build_merge_order(texts, vocab, costs.tolist())
    else:
        costs[unknown_id] = costs[list(vocab.values())].max() + _UNKNOWN_PENALTY
    joined = np.zeros(_PAIR_TABLE_SIZE, bool)
    joined[
        [
            pair_table_index(*pair)
            for text in vocab
            for pair in itertools.pairwise(map(ord, text))
        ]
    ] = True
    arcs, emits = _build_trie(vocab)
    charsmap = model.normalizer_spec.precompiled_charsmap
    return PieceModel(
        character_map=CharacterMap.parse(charsmap) if charsmap else None,
        adds_space=model.normalizer_spec.add_dummy_prefix,
        squeezes_spaces=model.normalizer_spec.remove_extra_whitespaces,
        arcs=arcs,
        emits=emits,
        costs=costs,
        longest=max(map(len, vocab)),
        joined=joined,
        merges=merges,
        unknown=unknown_id,
        byte_ids=(
            np.array([byte_to_id[byte] for byte in range(256)], np.int32)
            if byte_to_id
            else None
        ),
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(texts))], pa.binary()
        ),
    )


def _validate_model(model: ModelProto) -> None:
    piece_types = ModelProto.SentencePiece
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == piece_types.NORMAL
    }
    checks = {
        "is neither BPE nor unigram": model.trainer_spec.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "has no pieces, or lacks one for a character that they hold": not normal_pieces
        or set("".join(normal_pieces)) - normal_pieces,
        "rewrites decoded text": model.denormalizer_spec.precompiled_charsmap,
        "marks the ends of words": model.trainer_spec.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    for reason, failed in checks.items():
        if failed:
            raise InputError(
                f"The SentencePiece model cannot be compiled: it {reason}."
            )


def _build_trie(vocab: dict[str, int]) -> tuple[Table, np.ndarray]:
    arcs, final_states = {}, []
    for text in vocab:
        state = 0
        for character in text:
            state = arcs.setdefault(
                state * NUM_CODE_POINTS + ord(character), len(arcs) + 1
            )
        final_states.append(state)
    emits = np.full(len(arcs) + 1, -1, np.int32)
    emits[final_states] = list(vocab.values())
    return Table(arcs, -1), emits


def _build_merge_order(
    texts: list[str], vocab: dict[str, int], merge_costs: list[float]
) -> tuple[MergeOrder, np.ndarray]:
    """Compute each piece's merge sequence and path cost: 0, or infinity if merging never produces the piece."""
    cost_by_text = {text: merge_costs[piece_id] for text, piece_id in vocab.items()}
    steps, step_counts, path_costs = [], [], []
    for piece_id, text in enumerate(texts):
        piece_steps, symbols = [], list(text) if vocab.get(text) == piece_id else []
        while len(symbols) > 1:
            candidate_costs = [
                cost_by_text.get(left + right, math.inf)
                for left, right in itertools.pairwise(symbols)
            ]
            if (min_cost := min(candidate_costs)) == math.inf:
                break
            piece_steps.append((vocab[symbols[0]], vocab[symbols[-1]], min_cost))
            merge_index = candidate_costs.index(min_cost)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        steps += [*piece_steps, (piece_id, piece_id, math.inf)]
        step_counts.append(len(piece_steps) + 1)
        path_costs.append(math.inf if len(symbols) > 1 else 0.0)
    pair_costs = {
        vocab[text[:split_index]] << 32 | vocab[text[split_index:]]: cost
        for text, cost in cost_by_text.items()
        for split_index in range(1, len(text))
        if text[:split_index] in vocab and text[split_index:] in vocab
    }
    return MergeOrder(
        Table(pair_costs, math.inf),
        counts_to_offsets(step_counts),
        *map(np.array, zip(*steps)),
    ), np.array(path_costs)
