"""Shared classifier training utilities: bounded sampling of labelled documents and gradient descent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, row_number

from starloom.operators.frames import aggregate, union_all
from starloom.storage.scratch import materialize

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the training sample. Scoring always covers every document in full."""

    documents: int
    characters: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample whole texts by id hash, returning a zero-based ``example`` index, ``label``, ``weight`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and those without a document, are ignored; an
    id with both counts as 1. Texts over a tenth of the character limit are excluded so they cannot dominate the
    sample. The weights restore the class proportions of the full labelled set.
    """
    valid_labels = aggregate(
        labels.filter("int(label) IN (0, 1)"), "doc_id", label="max(int(label))"
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id").selectExpr(
            "*", "xxhash64(doc_id) AS draw"
        )
    )
    sampled_labels = union_all(
        matched_labels.filter(f"label = {label}").orderBy("draw").limit(limit.documents)
        for label in (0, 1)
    )
    sampled_docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = materialize(
        aggregate(
            sampled_docs.filter(f"length(text) <= {limit.characters // 10}"),
            ["label", "draw"],
            text="min(text)",
        )
    )
    class_window = Window.partitionBy("label")
    examples = (
        texts.select(
            "label",
            "draw",
            F.sum(length("text"))
            .over(class_window.orderBy("draw"))
            .alias("characters"),
        )
        .filter(f"characters <= {limit.characters}")
        .join(
            broadcast(aggregate(matched_labels, "label", labelled="count(*)")), "label"
        )
        .select(
            "draw",
            (col("labelled") / count("*").over(class_window)).alias("weight"),
            (row_number().over(Window.orderBy("draw")) - 1).alias("example"),
        )
    )
    return texts.join(broadcast(materialize(examples)), "draw").select(
        "example", "label", "weight", "text"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize_with_adam(
    params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    non_negative: tuple[str, ...] = (),
) -> Parameters:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly towards zero."""
    params = dict(params)
    first_moments = dict.fromkeys(params, 0.0)
    second_moments = dict.fromkeys(params, 0.0)
    for step in range(1, steps + 1):
        for name, gradient in gradient_fn(params).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            updated = params[name] - rate * (1 - (step - 1) / steps) * direction
            params[name] = np.maximum(updated, 0) if name in non_negative else updated
    return params
