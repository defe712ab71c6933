"""Helpers for building small corpus DataFrames. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import create_literal_df

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "text_key",
    "size",
    "hash",
    "weight",
    "fingerprint",
    "repeats",
    "leaks",
    "words",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_partitioned_df(spark, enumerate(texts))


def create_partitioned_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_literal_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the :data:`CONFLICTING_COLUMNS`, each with its own name as a literal value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ki lo mu ne pa qui ro su te vo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))
