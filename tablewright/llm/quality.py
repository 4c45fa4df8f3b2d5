"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages. Labels are document-level; the model learns which passages to attend to.
Features come from the text only. Well-written text can still be toxic, so a second model with the same
architecture, using cue-word features instead of style features, can veto a document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import (
    apply_to_texts,
    counts_to_offsets,
    to_binary_array,
    concat_bytes,
    to_list_array,
    owners,
    concat_ranges,
)
from tablewright.llm.attention import AttentionNetwork, Bags, ForwardPass
from tablewright.llm.cues import find_cue_offsets, find_cue_words
from tablewright.llm.documents import with_struct_fields
from tablewright.llm.words import WordBatch
from tablewright.runtime import materialize
from tablewright.sources.files import read_json, write_json

PASSAGE_WORDS = 64
MAX_DOCUMENTS = 6_000
MAX_PASSAGES = 100_000
QUALITY_THRESHOLD = 0.3
VETO_THRESHOLD = 0.5

# Byte classes that are counted separately. The remaining control characters form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_TO_CLASS = bytes(
    next((n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class), 0)
    for byte in range(256)
)
_WORD_LENGTHS, _WORD_BINS = 16, 128


@dataclass(frozen=True)
class QualityModel:
    """A trained network, its passage length in words and, for a cue-based model, the cue word hashes."""

    network: AttentionNetwork
    passage_words: int
    cues: tuple[int, ...] | None = None

    def read(self, texts: list[bytes]) -> tuple[Bags, ForwardPass]:
        """Encode the texts as bags of passages and return the bags with the network's forward pass."""
        bags = encode_passages(texts, self.passage_words, self.cues)
        return bags, self.network.forward(bags)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        weights = {
            name: values.tolist() for name, values in self.network._asdict().items()
        }
        write_json(
            spark,
            path,
            {
                "passage_words": self.passage_words,
                "cues": self.cues,
                "weights": weights,
            },
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        saved = read_json(spark, path)
        weights = {name: np.array(values) for name, values in saved["weights"].items()}
        cues = saved.get("cues")
        return QualityModel(
            AttentionNetwork(**weights),
            saved["passage_words"],
            None if cues is None else tuple(cues),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    by_cues: bool = False,
    passage_words: int = PASSAGE_WORDS,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    seed: int = 42,
) -> QualityModel:
    """Train a model on a bounded sample of the documents whose ``doc_id`` is labelled 0 or 1.

    Samples the first ``max_documents`` ordered by id hash. Documents are never truncated; any that would push the
    sample past ``max_passages`` are skipped. Duplicate rows count once. Null ids, other label values and ids with
    conflicting labels are excluded. If either class is missing, the model predicts the smoothed positive rate for
    every text, or 0.5 for an empty sample. With ``by_cues``, features are based on the words associated with label 1
    in the sample; if there are none, all texts get the same score.
    """
    binary_labels = labels.select(
        "doc_id", col(label).cast("double").alias("label")
    ).where("label IN (0, 1)")
    consistent_labels = (
        binary_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id", lit(seed))).limit(max_documents)
    )

    def serialize_bags(texts: list[bytes]) -> pa.Array:
        vectors, counts = encode_passages(texts, passage_words, cues)
        return to_binary_array(
            vectors.tobytes(), counts_to_offsets(counts) * vectors[0].nbytes
        ).cast(pa.binary())

    labelled = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sampled_docs = labelled.distinct().withColumn(
        "draw", xxhash64("doc_id", "text", lit(seed))
    )
    cues = None
    if by_cues:
        sampled_docs = materialize(sampled_docs)
        cues = find_cue_words(sampled_docs)
    bag = apply_to_texts(serialize_bags, "text", "binary")
    sample = materialize(sampled_docs.select("draw", "label", bag.alias("bag")))

    template_vector = encode_passages([b""], passage_words, cues).passages[0]
    remaining_bytes = max_passages * template_vector.nbytes
    skipped_keys = []
    for sample_key, bag_bytes in sorted(sample.select("draw", length("bag")).collect()):
        if bag_bytes <= remaining_bytes:
            remaining_bytes -= bag_bytes
        else:
            skipped_keys.append(sample_key)
    rows = sample.where(~col("draw").isin(skipped_keys)).toArrow().sort_by("draw")
    bags = rows["bag"].combine_chunks()
    counts = pc.binary_length(bags).to_numpy() // template_vector.nbytes
    training_bags = Bags(
        concat_bytes(bags)
        .view(template_vector.dtype)
        .reshape(-1, len(template_vector)),
        counts,
    )
    return QualityModel(
        AttentionNetwork.fit(training_bags, rows["label"].to_numpy(), seed),
        passage_words,
        cues,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, veto: QualityModel | None = None
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (per-passage weights) without a shuffle.

    Long texts are never truncated. A text with no words is scored as a single empty passage.
    If a ``veto`` model is given, its score is added as ``veto_score`` in the same pass.
    """

    def score_texts(texts: list[bytes]) -> pa.Array:
        bags, output = model.read(texts)
        # Round for determinism: the lowest bits depend on a text's position in the matrix multiplication.
        columns = {
            "score": output.scores.round(9),
            "attention": to_list_array(
                output.attention, counts_to_offsets(bags.counts)
            ),
        }
        if veto:
            columns["veto_score"] = veto.read(texts)[1].scores.round(9)
        return pa.record_batch(columns).to_struct_array()

    schema = "score double, attention array<double>" + (
        ", veto_score double" if veto else ""
    )
    return with_struct_fields(docs, apply_to_texts(score_texts, "text", schema))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    veto: QualityModel | None = None,
) -> DataFrame:
    """Keep rows that score at least ``threshold``, excluding those whose ``veto`` score exceeds `VETO_THRESHOLD`."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model, veto)
    is_vetoed = col("veto_score") > VETO_THRESHOLD if veto else lit(False)
    return scored.where((col("score") >= threshold) & ~is_vetoed).select("row.*")


def encode_passages(
    texts: list[bytes], passage_words: int, cues: tuple[int, ...] | None
) -> Bags:
    """Encode each passage with cue-word features, or with style features if ``cues`` is None."""
    return (
        build_style_vectors(texts, passage_words)
        if cues is None
        else build_cue_vectors(texts, passage_words, cues)
    )


def build_cue_vectors(
    texts: list[bytes], passage_words: int, cues: tuple[int, ...]
) -> Bags:
    """Build two features per passage: whether it contains a cue word, and ``log1p`` of its cue word count.

    Passages without cues have identical vectors. Only the first one in each text is kept, so that a large number of
    them cannot outweigh a single informative passage.
    """
    counts, _, byte_starts = _split_passages(WordBatch(texts), passage_words)
    passage_indices = (
        np.searchsorted(byte_starts, find_cue_offsets(texts, cues), side="right") - 1
    )
    cue_counts = np.bincount(passage_indices, minlength=len(byte_starts))
    vectors = np.column_stack([cue_counts > 0, np.log1p(cue_counts)]).astype(np.float32)
    text_indices = owners(counts)
    keep_mask = cue_counts > 0
    no_cue_indices = np.flatnonzero(cue_counts == 0)
    keep_mask[
        no_cue_indices[np.unique(text_indices[no_cue_indices], return_index=True)[1]]
    ] = True
    return Bags(vectors[keep_mask], np.bincount(text_indices[keep_mask]))


def build_style_vectors(texts: list[bytes], passage_words: int) -> Bags:
    """Split each text into evenly sized passages of at most ``passage_words`` words and build their style features.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed words, consecutive
    repeated words and distinct words. The last feature is based on the passage length relative to ``passage_words``.
    """
    words = WordBatch(texts)
    counts, word_starts, byte_starts = _split_passages(words, passage_words)
    num_passages = len(word_starts)
    word_counts = np.diff(word_starts, append=words.bounds[-1])
    byte_counts = np.diff(byte_starts, append=words.text_starts[-1])

    def compute_frequencies(
        values: np.ndarray, lengths: np.ndarray, bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(num_passages) * bins, lengths)
        flat_indices += values
        return (
            np.bincount(flat_indices, minlength=num_passages * bins).reshape(
                num_passages, bins
            )
            / np.maximum(lengths, 1)[:, None]
        )

    hashes = words.hashes().view(np.int64)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[word_starts] = False
    byte_classes = np.frombuffer(words.raw.translate(_BYTE_TO_CLASS), np.uint8)[
        1 : words.text_starts[-1]
    ]
    word_frequencies = compute_frequencies(
        hashes & (_WORD_BINS - 1), word_counts, _WORD_BINS
    )
    features = [
        compute_frequencies(byte_classes, byte_counts, len(_BYTE_CLASSES) + 1),
        compute_frequencies(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, word_counts, _WORD_LENGTHS
        ),
        word_frequencies,
        compute_frequencies(is_repeat[:-1], word_counts, 2)[:, 1],
        np.count_nonzero(word_frequencies, axis=1) / np.maximum(word_counts, 1),
        word_counts / passage_words,
    ]
    return Bags(np.sqrt(np.column_stack(features), dtype=np.float32), counts)


def _split_passages(
    words: WordBatch, passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage count per text, and the starting word index and byte offset of each passage."""
    counts = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = owners(counts)
    positions = concat_ranges(0, counts)
    word_starts = (
        words.bounds[text_indices]
        + positions * words.counts[text_indices] // counts[text_indices]
    )
    return (
        counts,
        word_starts,
        np.where(
            positions == 0,
            words.text_starts[text_indices],
            np.append(words.starts, 0)[word_starts],
        ),
    )
