"""Test the toxicity and quality classifiers on synthetic text with injected insults and spam."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import quality, toxicity
from starloom.llm.training import SampleLimit, sample_labelled_documents
from tests.llm.support import (
    documents,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted

INSULTS = ["you utter zorgle", "what a blarfing mess", "go away snorkwit"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (None, "😀"),
    (4, generate_text(4, 30)),
    (4, generate_text(4, 30)),
]


def create_labels_df(spark, labels):
    return create_partitioned_df(spark, enumerate(labels), "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    injected_sentences = [
        INSULTS[n % 3] if n % 4 == 0 else "you go away, what a mess" for n in range(240)
    ]
    texts = [
        f"{generate_text(n, 45)} {sentence}. {generate_text(n + 500, 90 * (n % 7))}"
        for n, sentence in enumerate(injected_sentences)
    ]
    noisy_labels = (int(n % 4 == 0 or n % 40 == 1) for n in range(240))
    return toxicity.fit_toxicity(
        documents(spark, texts), create_labels_df(spark, noisy_labels)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        f"{generate_text(n, 20 * (n % 9))} {'BUY!!! ' * 40 * (n % 4 == 0)}{generate_text(n + 500, 150)}"
        for n in range(200)
    ]
    return quality.fit_quality(
        documents(spark, texts),
        create_labels_df(spark, (int(n % 4 > 0) for n in range(200))),
        steps=300,
    )


def test_locates_toxic_sentences_from_document_labels(spark, toxicity_model):
    long_text = generate_text(1001, 45_000)
    texts = [
        f"😀 {generate_text(1000, 27)} {INSULTS[0]}! Fine.",
        f"{long_text}\n{INSULTS[2].upper()}",
        long_text,
    ]
    scored_rows = (
        toxicity.score_toxicity(documents(spark, texts), toxicity_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True, True, False]
    toxic_sentences = [
        [row.text[start:end] for start, end, _ in row.offending] for row in scored_rows
    ]
    assert toxic_sentences == [[INSULTS[0]], [INSULTS[2].upper()], []]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    low_confidence_model = toxicity.ToxicityModel(
        toxicity_model.cues, toxicity_model.weights / 20, bias=-2, leak=0
    )
    row = toxicity.score_toxicity(
        documents(spark, [f"Fine. {INSULTS[0]}...\n\nGood?"]), low_confidence_model, 0
    ).first()
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - 0.5 * math.prod(1 - sentence.score for sentence in row.offending)
    )


def test_drops_only_toxic_rows(spark, toxicity_model):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, [*EDGE_CASE_ROWS, (None, INSULTS[1])])
    )
    assert collect_sorted(
        toxicity.drop_toxic(docs_df, toxicity_model)
    ) == collect_sorted(docs_df.filter(f"NOT text <=> '{INSULTS[1]}'"))


def test_attention_locates_spam_in_long_document(spark, quality_model):
    texts = [
        generate_text(1000, 1500),
        f"{generate_text(1001, 1500)} {'BUY!!! ' * 40}{generate_text(1002, 100)}",
        generate_text(1003, 40_000),
    ]
    clean_doc, spam_doc, long_doc = (
        quality.score_quality(documents(spark, texts), quality_model)
        .orderBy("doc_id")
        .collect()
    )
    assert min(clean_doc.score, long_doc.score) > 0.7 > spam_doc.score
    start, end, _ = max(spam_doc.passages, key=lambda passage: passage.attention)
    assert "BUY!!!" in spam_doc.text[start:end]
    assert sum(passage.attention for passage in long_doc.passages) == pytest.approx(1)
    assert (
        " ".join(long_doc.text[start:end] for start, end, _ in long_doc.passages)
        == long_doc.text
    )


def test_attention_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {
        name: rng.normal(size=np.shape(value))
        for name, value in quality.initial_parameters(rng, 5, 3).items()
    }
    examples = (
        [rng.random((size, 5)) for size in (3, 0, 1, 4)],
        np.array([1, 0, 0, 1]),
        np.array([1.0, 2, 3, 4]),
    )
    _, gradients = quality.loss_and_gradients(params, *examples)
    for name, value in params.items():
        step = 1e-6 * rng.normal(size=np.shape(value))
        loss_plus, loss_minus = (
            quality.loss_and_gradients({**params, name: value + delta}, *examples)[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradients[name] * step), rel=1e-4
        )


@pytest.mark.parametrize(
    ("fit", "score", "untrained"),
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity, 0),
        (quality.fit_quality, quality.score_quality, 0.5),
    ],
)
def test_handles_edge_case_rows_and_missing_labels(spark, fit, score, untrained):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "'old' AS score")
    assert collect_sorted(
        score(docs_df, fit(docs_df, create_labels_df(spark, []))), "score"
    ) == [(untrained,)] * len(EDGE_CASE_ROWS)
    model = fit(docs_df, create_labels_df(spark, [1, 1, 0, None, 0]), steps=20)
    assert score(docs_df, model).filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )
    assert score(documents(spark, []), model).isEmpty()


def test_sample_respects_limit_and_weights_preserve_class_proportions(spark):
    docs_df = documents(
        spark, ["short" if n < 90 else "ten chars." for n in range(120)]
    )
    sample_df = sample_labelled_documents(
        docs_df,
        create_labels_df(spark, (int(n >= 90) for n in range(500))),
        SampleLimit(15, 100),
    )
    assert collect_sorted(sample_df.groupBy("label", "weight").count()) == [
        (0, 6, 15),
        (1, 3, 10),
    ]
    assert collect_sorted(sample_df, "example") == [(n,) for n in range(25)]
