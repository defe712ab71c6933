"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A small network encodes each passage of a document. Gated attention weights the passages, and a logistic layer
scores their weighted mean. All three are trained jointly on document-level labels, so the model learns which
passages determine the label and a low-quality passage is not averaged out by the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from starloom.llm.frames import flatten_document
from starloom.llm.scanning import (
    Chunk,
    Scanner,
    iter_chunks,
    group_by_text,
    find_true_runs,
)
from starloom.llm.training import (
    Parameters,
    SampleLimit,
    minimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)

SAMPLE_LIMIT = SampleLimit(documents=2_000, characters=5_000_000)

# Bin counts for the per-passage histograms of characters, word lengths and word hashes.
_ASCII = 128
_OTHER_CHARACTER_BINS = 16
_LENGTH_BINS = 16
_WORD_BINS = 32
_NUM_FEATURES = _ASCII + _OTHER_CHARACTER_BINS + _LENGTH_BINS + _WORD_BINS + 4

_BATCH_DOCUMENTS = 64
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The network's ``parameters`` and the passage length, in words, used during training."""

    parameters: Parameters
    passage_words: int

    def assess(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` and ``passages``, each with ``start``, ``end`` and ``attention``."""

        @arrow_udf(
            "score double, passages array<struct<start: long, end: long, attention: double>>"
        )
        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = Scanner()
            return (self._assess(texts, scanner) for texts in batches)

        return assess(text)

    def _assess(self, texts: pa.Array, scanner: Scanner) -> pa.Array:
        chunk_results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),) * 2]
        for chunk in iter_chunks(texts):
            *locations, features = _split_passages(chunk, scanner, self.passage_words)
            chunk_results.append(
                (*locations, *_forward_pass(self.parameters, features)[-2:])
            )
        row_indices, starts, ends, attention_logits, passage_logits = map(
            np.concatenate, zip(*chunk_results)
        )
        attention, pooled_logits = _attention_pool(
            attention_logits, passage_logits, row_indices, len(texts)
        )
        passages = pa.StructArray.from_arrays(
            [starts, ends, attention], ["start", "end", "attention"]
        )
        scores = sigmoid(pooled_logits + self.parameters["bias"])
        return pa.StructArray.from_arrays(
            [scores, group_by_text(passages, row_indices, len(texts))],
            ["score", "passages"],
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SAMPLE_LIMIT,
    passage_words: int = 48,
    width: int = 32,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), sampling at most ``sample_limit`` per class.

    Passages are featurized in Spark, so only numeric data is collected. With no examples, every score is 0.5.
    """
    schema = "example int, label int, weight double, features array<float>"
    examples = (
        sample_labelled_documents(docs, labels, sample_limit)
        .mapInArrow(partial(_featurize_batches, passage_words), schema)
        .toArrow()
    )
    rng = np.random.default_rng(seed)
    parameters = initial_parameters(rng, _NUM_FEATURES, width)
    if not len(examples):
        return QualityModel(parameters, passage_words)
    sorted_indices = np.argsort(examples["example"].to_numpy())
    targets = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    bags = [
        passages.values.to_numpy().reshape(-1, _NUM_FEATURES)
        for passages in examples["features"]
    ]

    def compute_batch_gradients(current_parameters: Parameters) -> Parameters:
        batch_indices = rng.choice(sorted_indices, _BATCH_DOCUMENTS)
        _, gradients = loss_and_gradients(
            current_parameters,
            [bags[index] for index in batch_indices],
            targets[batch_indices],
            weights[batch_indices],
        )
        return {
            **gradients,
            "encoder": gradients["encoder"]
            + _WEIGHT_DECAY * current_parameters["encoder"],
        }

    return QualityModel(
        minimize_with_adam(parameters, compute_batch_gradients, steps, rate=0.01),
        passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and its ``passages`` with their attention weights.

    Spans are end-exclusive and in code points, and a text's attention weights sum to 1. A null or blank text has
    no passages and is scored from the model's bias alone. Rows are scored independently, so duplicates and null ids
    are preserved, and empty input returns no rows.
    """
    scored_docs = docs.select(
        struct("*").alias("document"), model.assess(col("text")).alias("verdict")
    )
    return flatten_document(
        scored_docs.select("document", "verdict.*"), "score", "passages"
    )


def initial_parameters(
    rng: np.random.Generator, num_features: int, width: int
) -> Parameters:
    """Initialize the hidden layers randomly and the classifier to zero, so every initial score is 0.5."""
    shapes = {
        "encoder": (num_features, width),
        "content": (width, width),
        "gate": (width, width),
        "attention": (width,),
    }
    layers = {name: rng.normal(0, width**-0.5, shape) for name, shape in shapes.items()}
    return {
        **layers,
        "offset": np.zeros(width),
        "classifier": np.zeros(width),
        "bias": np.float64(0),
    }


def loss_and_gradients(
    parameters: Parameters,
    bags: list[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, Parameters]:
    """Return the weighted mean cross-entropy and its gradients. Each bag is a document with one row per passage."""
    features = np.vstack(bags).astype(np.float64)
    row_indices = np.repeat(np.arange(len(bags)), list(map(len, bags)))
    encoded, content, gate, attention_logits, passage_logits = _forward_pass(
        parameters, features
    )
    attention, pooled_logits = _attention_pool(
        attention_logits, passage_logits, row_indices, len(bags)
    )
    logits = pooled_logits + parameters["bias"]
    normalized_weights = weights / weights.sum()

    grad_logits = normalized_weights * (sigmoid(logits) - labels)
    grad_passage_logits = grad_logits[row_indices] * attention
    grad_attention_logits = grad_passage_logits * (
        passage_logits - pooled_logits[row_indices]
    )
    grad_gated = np.outer(grad_attention_logits, parameters["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_encoded = (1 - encoded**2) * (
        np.outer(grad_passage_logits, parameters["classifier"]) + grad_via_attention
    )
    return normalized_weights @ (np.logaddexp(0, logits) - labels * logits), {
        "encoder": features.T @ grad_encoded,
        "offset": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (content * gate).T @ grad_attention_logits,
        "classifier": encoded.T @ grad_passage_logits,
        "bias": grad_logits.sum(),
    }


def _forward_pass(
    parameters: Parameters, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each passage's encoding, content and gate activations, attention logit and classifier logit."""
    encoded = np.tanh(features @ parameters["encoder"] + parameters["offset"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    return (
        encoded,
        content,
        gate,
        content * gate @ parameters["attention"],
        encoded @ parameters["classifier"],
    )


def _attention_pool(
    attention_logits: np.ndarray,
    passage_logits: np.ndarray,
    row_indices: np.ndarray,
    num_docs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weights (a softmax within each document) and each document's pooled logit.

    The classifier is linear, so pooling the logits is equivalent to classifying the pooled encoding.
    """
    max_logits = np.full(num_docs, -np.inf)
    np.maximum.at(max_logits, row_indices, attention_logits)
    attention = np.exp(attention_logits - max_logits[row_indices])
    attention /= np.bincount(row_indices, attention, num_docs)[row_indices]
    return attention, np.bincount(row_indices, attention * passage_logits, num_docs)


def _featurize_batches(
    passage_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for batch in batches:
        chunk_results = [(np.empty(0, np.int64), np.empty(0, np.float32))]
        for chunk in iter_chunks(batch["text"]):
            row_indices, _, _, features = _split_passages(chunk, scanner, passage_words)
            chunk_results.append((row_indices, features.ravel().astype(np.float32)))
        row_indices, features = map(np.concatenate, zip(*chunk_results))
        offsets = (
            np.searchsorted(row_indices, np.arange(len(batch) + 1)) * _NUM_FEATURES
        )
        yield batch.drop_columns("text").append_column(
            "features", pa.ListArray.from_arrays(offsets, features)
        )


def _split_passages(
    chunk: Chunk, scanner: Scanner, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Split each piece into evenly sized passages of at most ``passage_words`` words.

    Returns the passages' source row indices, start offsets, end offsets and features.
    """
    starts, ends = find_true_runs(~scanner.is_space[chunk.codes])
    piece_ids = chunk.pieces_at(starts)
    words_per_piece = np.bincount(piece_ids, minlength=len(chunk.starts))
    passages_per_piece = -(-words_per_piece // passage_words)
    word_positions = (
        np.arange(len(starts))
        - (np.cumsum(words_per_piece) - words_per_piece)[piece_ids]
    )
    passage_offsets = np.cumsum(passages_per_piece) - passages_per_piece
    passage_ids = (
        passage_offsets[piece_ids]
        + word_positions * passages_per_piece[piece_ids] // words_per_piece[piece_ids]
    )
    first_words = np.flatnonzero(np.diff(passage_ids, prepend=-1))
    last_words = np.flatnonzero(np.diff(passage_ids, append=-1))
    offset_shifts = (chunk.offsets - chunk.starts)[piece_ids[first_words]]
    spans = starts[first_words] + offset_shifts, ends[last_words] + offset_shifts
    return (
        chunk.rows[piece_ids[first_words]],
        *spans,
        _compute_passage_features(
            chunk, scanner, starts, ends, passage_ids, passage_words
        ),
    )


def _compute_passage_features(
    chunk: Chunk,
    scanner: Scanner,
    starts: np.ndarray,
    ends: np.ndarray,
    passage_ids: np.ndarray,
    passage_words: int,
) -> np.ndarray:
    """Compute each passage's normalized counts, square-root scaled so common features do not dominate rare ones."""
    word_counts = np.bincount(passage_ids)

    def build_histogram(
        group_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            group_ids * num_bins + bins, minlength=len(word_counts) * num_bins
        ).reshape(-1, num_bins)

    code_points = chunk.codes[~scanner.is_space[chunk.codes]]
    char_bins = np.minimum(
        code_points, _ASCII + (code_points & _OTHER_CHARACTER_BINS - 1)
    )
    char_counts = build_histogram(
        np.repeat(passage_ids, ends - starts), char_bins, _ASCII + _OTHER_CHARACTER_BINS
    )
    word_hashes = (
        scanner.span_hashes(scanner.running_hashes(chunk), starts, ends) >> 32
    ).view(np.int64)
    passage_word_keys = passage_ids << 32 | word_hashes
    word_features = [
        build_histogram(
            passage_ids, np.minimum(ends - starts, _LENGTH_BINS) - 1, _LENGTH_BINS
        ),
        build_histogram(passage_ids, word_hashes % _WORD_BINS, _WORD_BINS),
        np.bincount(passage_ids, np.diff(passage_word_keys, prepend=-1) == 0),
        np.bincount(passage_ids, np.diff(np.sort(passage_word_keys), prepend=-1) == 0),
        np.bincount(passage_ids, chunk.codes[ends] == ord("\n")),
    ]
    frequencies = [
        char_counts / char_counts.sum(axis=1, keepdims=True),
        np.column_stack(word_features) / word_counts[:, None],
    ]
    return np.sqrt(np.column_stack([*frequencies, word_counts / passage_words]))
