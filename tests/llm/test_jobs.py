"""Test the jobs and the pipeline end to end on the sample tables."""

from __future__ import annotations

import hashlib
import html
import math
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm import frames, jobs
from starloom.storage.scratch import materialize
from tests.llm.support import create_partitioned_df, with_conflicting_columns
from tests.llm.test_personal_data import RULES, find_reference_spans
from tests.llm.test_search import brute_force_top_k
from tests.llm.test_simhash import hamming_distance, plain_simhash
from tests.support import collect_sorted, settings


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def get_contaminated_ids(folder: str) -> set[int]:
    items = [item["text"].lower() for item in table(folder, "benchmark")]
    return {
        doc["doc_id"]
        for doc in table(folder, "documents")
        if any(item in doc["text"].lower() for item in items)
    }


def test_extracts_article_as_main_text(spark, sample_dir):
    def extract_article(page: dict) -> tuple:
        blocks = re.split(
            r"</?(?:h1|p|br|b)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted(jobs.extract_page_texts(spark, sample_dir)) == sorted(
        map(extract_article, table(sample_dir, "pages"))
    )


def test_pii_digests_match_reference(spark, sample_dir):
    def build_expected_row(doc: dict) -> tuple:
        spans = find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert collect_sorted(jobs.personal_data_spans(spark, sample_dir)) == sorted(
        map(build_expected_row, table(sample_dir, "documents"))
    )


def test_nearest_embeddings_match_brute_force(spark, sample_dir):
    vectors = table(sample_dir, "embeddings")
    corpus = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in vectors
    ]
    queries = [row for row in corpus if row[0] % 50 == 0]
    assert collect_sorted(
        jobs.nearest_embeddings(spark, sample_dir)
    ) == brute_force_top_k(queries, corpus, 5)


def test_fingerprints_are_hex_encoded(spark, sample_dir):
    expected = sorted(
        (doc["doc_id"], f"{plain_simhash(doc['text']):016x}")
        for doc in table(sample_dir, "documents")
    )
    assert (
        collect_sorted(
            jobs.near_duplicate_components(spark, sample_dir), "doc_id", "fingerprint"
        )
        == expected
    )


def test_flags_all_leaks_without_false_positives(spark, sample_dir):
    flagged_df = jobs.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert {row.doc_id for row in flagged_df.collect()} == get_contaminated_ids(
        sample_dir
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_accuracy_on_held_out_labels(spark, sample_dir, job, label):
    held_out_df = (
        job(spark, sample_dir)
        .filter("held_out")
        .join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    )
    error_rate, positive_rate = held_out_df.selectExpr(
        f"avg(int(predicted <> {label}))", f"avg({label})"
    ).first()
    assert error_rate < min(positive_rate, 1 - positive_rate) / 2


@pytest.mark.parametrize(
    "job", [jobs.benchmark_leaks, jobs.document_shards, jobs.near_duplicate_components]
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, sample_dir, monkeypatch, job
):
    expected = collect_sorted(job(spark, sample_dir))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(job(spark, sample_dir)) == expected


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in table(sample_dir, "labels")
    )
    assert (
        retention_counts[0, False] == 0
        and retention_counts[1, False] > 2 * retention_counts[1, True]
    )
    assert deduplicated < non_toxic
    assert all(
        hamming_distance(a, b) > 2
        for a, b in combinations(
            [plain_simhash(row.text) for row in stage_outputs[1]], 2
        )
    )
    assert set(decontaminated) == set(deduplicated) - get_contaminated_ids(sample_dir)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert sharded == mixed and all(row.shard for row in stage_outputs[-1])


@pytest.mark.parametrize(
    "texts", [[], [None, None, "", "one text", "one text", "another " * 50_000]]
)
def test_pipeline_handles_edge_case_rows(spark, sample_dir, texts):
    rows = [(None if n % 2 else 7, text, None) for n, text in enumerate(texts)]
    docs_df = input_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, "doc_id long, text string, source string")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
    assert docs_df.columns == [*input_df.columns, "shard"]
    assert docs_df.count() == len({text or "" for text in texts})
