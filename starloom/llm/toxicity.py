"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its unigrams, word prefixes and bigrams. The document score is the
noisy-or of the sentence scores: one minus the probability that no sentence is toxic. Training uses only document
labels. Because one toxic sentence explains a toxic document, the model learns to identify those sentences.
A small leak term absorbs toxic labels that no sentence explains, so that long clean texts are not penalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, struct

from starloom.llm.frames import flatten_document
from starloom.llm.scanning import (
    Chunk,
    Scanner,
    iter_chunks,
    mix_hashes,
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
from starloom.operators.frames import aggregate

SAMPLE_LIMIT = SampleLimit(documents=4_000, characters=16_000_000)

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?\n。！？"]
_FILTER_BITS = 18
_COUNTING_TASKS = 16

# Maximum sentences counted per feature and document, so that repetition counts but no single document dominates.
_VOTES = 4

# Minimum toxic-to-clean frequency ratio and G statistic for a feature to enter the vocabulary.
_MIN_LIFT = 2
_MIN_G_STATISTIC = 6.6


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model: sorted vocabulary hashes (``cues``), their ``weights``, and the sentence bias and leak logits."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, text: Column, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its ``offending`` sentences (``start``, ``end``, ``score``)."""

        @arrow_udf(
            "score double, offending array<struct<start: long, end: long, score: double>>"
        )
        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = Scanner()
            vocab_index = _VocabularyIndex(self.cues)
            return (
                self._assess(texts, scanner, vocab_index, sentence_threshold)
                for texts in batches
            )

        return assess(text)

    def _assess(
        self,
        texts: pa.Array,
        scanner: Scanner,
        vocab_index: _VocabularyIndex,
        threshold: float,
    ) -> pa.Array:
        log_prob_clean = np.full(len(texts), -np.logaddexp(0, self.leak))
        toxic_spans = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        for chunk in iter_chunks(texts):
            sentences = _SentenceFeatures.of(chunk, scanner)
            sentence_ids, vocab_ids = vocab_index.find(sentences)
            logits = self.bias + np.bincount(
                sentence_ids, self.weights[vocab_ids], len(sentences.rows)
            )
            np.subtract.at(log_prob_clean, sentences.rows, np.logaddexp(0, logits))
            scores = sigmoid(logits)
            columns = (sentences.rows, sentences.starts, sentences.ends, scores)
            toxic_spans.append(tuple(column[scores >= threshold] for column in columns))
        rows, *spans = map(np.concatenate, zip(*toxic_spans))
        spans_by_text = group_by_text(
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
            rows,
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [np.abs(np.expm1(log_prob_clean)), spans_by_text], ["score", "offending"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SAMPLE_LIMIT,
    max_features: int = 4096,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``label``) on a sample capped at ``limit`` per class.

    Spark counts the sample's features and selects the ``max_features`` most discriminative; only their occurrences
    are collected to the driver. With no toxic examples, the model classifies everything as clean.
    """
    sample = sample_labelled_documents(docs, labels, limit)
    examples = sample.select("example", "label", "weight").toArrow().sort_by("example")
    is_toxic = examples["label"].to_numpy() == 1
    sample_weights = examples["weight"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf, -np.inf)
    cues, g_statistics = _select_vocabulary(
        sample, _VOTES * is_toxic.sum(), _VOTES * (~is_toxic).sum(), max_features
    )
    schema = "example int, sentences long, holders array<int>, cues array<int>"
    bags = _SentenceBags.of(
        sample.mapInArrow(partial(_locate_vocabulary_features, cues), schema)
        .toArrow()
        .sort_by("example")
    )
    initial_params = {
        "weights": np.zeros(len(cues)),
        "bias": np.float64(-8),
        "leak": np.float64(-4),
    }
    # Adaptive lasso: penalise features with weak evidence more heavily, to favour those that explain many documents.
    l1_penalties = 10 * is_toxic.sum() / g_statistics**3
    gradient_fn = partial(
        bags.gradients, is_toxic, sample_weights / sample_weights.min(), l1_penalties
    )
    fitted = minimize_with_adam(
        initial_params, gradient_fn, steps, rate=0.3, non_negative=("weights",)
    )
    nonzero = fitted["weights"] > 0
    return ToxicityModel(
        cues[nonzero],
        fitted["weights"][nonzero],
        float(fitted["bias"]),
        float(fitted["leak"]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add each document's toxicity ``score`` from 0 to 1 and its ``offending`` sentences.

    A sentence ends at ``.``, ``!``, ``?`` or a line break. Its span, in code points with the end exclusive, runs from
    its first word to its last. A null or wordless text has no sentences, so its score is the leak probability. Rows
    are scored independently, so duplicates and null ids are preserved, and empty input returns no rows.
    """
    prediction = model.assess(col("text"), sentence_threshold)
    scored = docs.select(struct("*").alias("document"), prediction.alias("verdict"))
    return flatten_document(
        scored.select("document", "verdict.*"), "score", "offending"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.assess(col("text"))["score"] < threshold)


@dataclass(frozen=True)
class _SentenceFeatures:
    """The source row and span of each sentence, and the hash and sentence index of each feature occurrence."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, scanner: Scanner) -> _SentenceFeatures:
        starts, ends = find_true_runs(scanner.is_alphanumeric[chunk.codes])
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[0] = is_boundary[
            np.searchsorted(
                starts, np.flatnonzero(np.isin(chunk.codes, _SENTENCE_TERMINATORS))
            )
        ] = True
        is_first_word = is_boundary[:-1]
        is_last_word = is_boundary[1:]
        sentence_ids = np.cumsum(is_boundary[:-1]) - 1
        running_hashes = scanner.running_hashes(chunk)
        unigrams = mix_hashes(scanner.span_hashes(running_hashes, starts, ends))
        bigram_starts = np.flatnonzero(~is_last_word)
        features = [
            (unigrams, sentence_ids),
            (
                mix_hashes(unigrams[bigram_starts] * 3 + unigrams[bigram_starts + 1]),
                sentence_ids[bigram_starts],
            ),
        ]
        for length in _STEM_LENGTHS:
            long_words = np.flatnonzero(ends - starts >= length)
            features.append(
                (
                    scanner.span_hashes(
                        running_hashes, starts[long_words], starts[long_words] + length
                    ),
                    sentence_ids[long_words],
                )
            )
        segment_ids = chunk.pieces_at(starts[is_first_word])
        offsets = (chunk.offsets - chunk.starts)[segment_ids]
        spans = starts[is_first_word] + offsets, ends[is_last_word] + offsets
        return cls(
            chunk.rows[segment_ids], *spans, *map(np.concatenate, zip(*features))
        )


class _VocabularyIndex:
    """Vocabulary lookup with a prefilter on the leading hash bits, which rules out nearly all features."""

    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[cues >> 64 - _FILTER_BITS] = True

    def find(self, sentences: _SentenceFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches as sorted, distinct (sentence index, vocabulary index) pairs."""
        candidates = np.flatnonzero(
            self._possible[(sentences.features >> 64 - _FILTER_BITS).view(np.int64)]
        )
        vocab_ids = np.searchsorted(self._cues[:-1], sentences.features[candidates])
        is_match = self._cues[vocab_ids] == sentences.features[candidates]
        pairs = np.unique(
            sentences.holders[candidates[is_match]] << 32 | vocab_ids[is_match]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def _select_vocabulary(
    sample: DataFrame, toxic_trials: int, clean_trials: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of the features most strongly associated with toxic documents.

    ``toxic_trials`` and ``clean_trials`` are the maximum counts that a feature can reach in each class.
    """

    def log_likelihood(successes: str, trials: int) -> str:
        outcomes = (f"({successes})", f"({trials} - ({successes}))")
        return " + ".join(
            f"IF({n} > 0, {n} * ln({n} / {max(trials, 1)}), 0)" for n in outcomes
        )

    counts = sample.repartition(_COUNTING_TASKS).mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    per_class_log_likelihood = f"{log_likelihood('toxic', toxic_trials)} + {log_likelihood('clean', clean_trials)}"
    vocabulary = (
        aggregate(counts, "feature", toxic="sum(toxic)", clean="sum(clean)")
        .filter(f"toxic * {clean_trials} >= {_MIN_LIFT} * clean * {toxic_trials}")
        .selectExpr(
            "feature",
            f"2 * ({per_class_log_likelihood} - ({log_likelihood('toxic + clean', toxic_trials + clean_trials)})) AS evidence",
        )
        .filter(f"evidence >= {_MIN_G_STATISTIC}")
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    hashes, indices = np.unique(
        vocabulary["feature"].to_numpy().view(np.uint64), return_index=True
    )
    return hashes, vocabulary["evidence"].to_numpy()[indices]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the sentences containing each feature by class, capped per text (or per chunk of a very long text)."""
    scanner = Scanner()
    for batch in batches:
        partial_counts = [
            (np.empty(0, np.uint64), np.empty(0, np.int8), np.empty(0, np.int8))
        ]
        for row, label in enumerate(batch["label"].to_pylist()):
            for chunk in iter_chunks(batch["text"][row : row + 1]):
                sentences = _SentenceFeatures.of(chunk, scanner)
                _, unique_indices = np.unique(
                    sentences.features + sentences.holders.view(np.uint64),
                    return_index=True,
                )
                features, counts = np.unique(
                    sentences.features[unique_indices], return_counts=True
                )
                capped_counts = np.minimum(counts, _VOTES).astype(np.int8)
                partial_counts.append(
                    (features, capped_counts * label, capped_counts * (1 - label))
                )
        features, *capped_counts = map(np.concatenate, zip(*partial_counts))
        features, inverse = np.unique(features, return_inverse=True)
        totals = [
            np.bincount(inverse, class_counts).astype(np.int64)
            for class_counts in capped_counts
        ]
        yield pa.record_batch(
            [features.view(np.int64), *totals], ["feature", "toxic", "clean"]
        )


def _locate_vocabulary_features(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's sentence count and the sentence and vocabulary indices of its matching features."""
    scanner = Scanner()
    vocab_index = _VocabularyIndex(cues)
    for batch in batches:
        sentence_counts = np.zeros(len(batch), np.int64)
        sentence_offset = 0
        matches = [(np.empty(0, np.int64),) * 3]
        for chunk in iter_chunks(batch["text"]):
            sentences = _SentenceFeatures.of(chunk, scanner)
            sentence_ids, vocab_ids = vocab_index.find(sentences)
            matches.append(
                (
                    sentences.rows[sentence_ids],
                    sentence_ids + sentence_offset,
                    vocab_ids,
                )
            )
            np.add.at(sentence_counts, sentences.rows, 1)
            sentence_offset += len(sentences.rows)
        rows, sentence_ids, vocab_ids = map(np.concatenate, zip(*matches))
        local_sentence_ids = (
            sentence_ids - (np.cumsum(sentence_counts) - sentence_counts)[rows]
        )
        list_columns = [
            group_by_text(values.astype(np.int32), rows, len(batch))
            for values in (local_sentence_ids, vocab_ids)
        ]
        yield pa.record_batch(
            [batch["example"], sentence_counts, *list_columns],
            ["example", "sentences", "holders", "cues"],
        )


@dataclass(frozen=True)
class _SentenceBags:
    """Training documents as bags of sentences. Sentences with no vocabulary match score alike and are only counted."""

    plain: np.ndarray
    owners: np.ndarray
    holders: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, matches: pa.Table) -> _SentenceBags:
        sentence_ids, vocab_ids = (
            matches[name].combine_chunks() for name in ("holders", "cues")
        )
        sentence_keys, sentence_ids = np.unique(
            sentence_ids.value_parent_indices().to_numpy() << 32
            | sentence_ids.flatten().to_numpy(),
            return_inverse=True,
        )
        unmatched_counts = matches["sentences"].to_numpy() - np.bincount(
            sentence_keys >> 32, minlength=len(matches)
        )
        return cls(
            unmatched_counts,
            sentence_keys >> 32,
            sentence_ids,
            vocab_ids.flatten().to_numpy(),
        )

    def gradients(
        self,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        l1_penalties: np.ndarray,
        params: Parameters,
    ) -> Parameters:
        """Compute the gradients of the weighted noisy-or negative log likelihood plus the L1 penalty."""
        bias = params["bias"]
        logits = bias + np.bincount(
            self.holders, params["weights"][self.cues], len(self.owners)
        )
        hazards = np.logaddexp(0, params["leak"]) + self.plain * np.logaddexp(0, bias)
        hazards += np.bincount(self.owners, np.logaddexp(0, logits), len(is_toxic))
        hazard_grads = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1
        )
        logit_grads = hazard_grads[self.owners] * sigmoid(logits)
        return {
            "weights": np.bincount(
                self.cues, logit_grads[self.holders], len(l1_penalties)
            )
            + l1_penalties,
            "bias": logit_grads.sum() + hazard_grads @ self.plain * sigmoid(bias),
            "leak": hazard_grads.sum() * sigmoid(params["leak"]),
        }
