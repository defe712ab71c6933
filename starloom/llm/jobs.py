"""Jobs that run each corpus operator with production settings on a full table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import (
    decontamination,
    mixing,
    personal_data,
    quality,
    search,
    sharding,
    simhash,
    toxicity,
)
from starloom.llm.style_tree import extract_main_text
from starloom.session import configure
from starloom.storage.scratch import generate_shared_path

SHARD_BYTES = 16 << 20
SOURCE_WEIGHTS = mixing.repeating_weights([5, 2, 1])
TOXIC_FROM, GOOD_FROM = 0.5, 0.7

# Holdout predicates: these documents' labels are excluded from training and used to evaluate each classifier.
HELD_OUT_FROM_TOXICITY = "crc32(string(doc_id)) % 5 = 0"
HELD_OUT_FROM_QUALITY = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Configure the session to handle skewed joins and read a corpus table."""
    configure(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII matches, plus all spans, including discovered ones."""

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    rule_spans_expr = (
        f"filter(spans, span -> span.kind <> '{personal_data.DISCOVERED}')"
    )
    return personal_data.with_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *map(count_spans_expr, personal_data.SEED_PATTERNS),
        f"sha2({format_spans_expr(rule_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words sampled per document, using source weights 5, 2, 1, 5, ... and at most three copies."""
    plan_df = mixing.plan_mix(
        read_table(spark, folder, "documents").select("doc_id", "source", "text"),
        SOURCE_WEIGHTS,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def document_shards(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write documents to the new folder ``target`` in shards of at most 16 MiB and return the shard assignments."""
    docs_df = read_table(spark, folder, "documents")
    sharded_df = sharding.write_shards(
        docs_df, target or generate_shared_path(spark, "shards"), SHARD_BYTES
    )
    return sharded_df.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 2)."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th vector, quantizing values in steps of 1/256."""
    vectors_df = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding",
    )
    return search.top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs_df`` using the labels in ``folder``, excluding the holdout set."""
    labels_df = read_table(spark, folder, "labels").filter(
        f"NOT ({HELD_OUT_FROM_TOXICITY})"
    )
    return toxicity.fit_toxicity(
        docs_df, labels_df.selectExpr("doc_id", "toxic AS label")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its offending sentences."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        docs_df, train_toxicity_model(spark, docs_df, folder)
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT_FROM_TOXICITY} AS held_out",
        "score",
        f"int(score >= {TOXIC_FROM}D) AS predicted",
        "array_join(transform(offending, sentence -> concat_ws(':', sentence.start, sentence.end)), ',') AS offending",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its highest passage attention weight."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    labels_df = read_table(spark, folder, "labels").filter(
        f"NOT ({HELD_OUT_FROM_QUALITY})"
    )
    model = quality.fit_quality(
        docs_df, labels_df.selectExpr("doc_id", "quality AS label")
    )
    return quality.score_quality(docs_df, model).selectExpr(
        "doc_id",
        f"{HELD_OUT_FROM_QUALITY} AS held_out",
        "score",
        f"int(score >= {GOOD_FROM}D) AS predicted",
        "size(passages) AS n_passages",
        "array_max(passages.attention) AS top_attention",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best-matching item."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs_df, read_table(spark, folder, "benchmark")
    ).drop("text")
