"""Finding personal data by bootstrapped contextual extraction. Built-in functions only.

Strict rules find the seeds: e-mail addresses, IP addresses, card numbers and phone numbers. The words around them
become patterns, such as "reach me at _". Patterns and identifier-shaped strings then score each other in turns,
as in Snowball (Agichtein and Gravano, 2000): a pattern is trusted if it mostly frames known identifiers, and a
string is trusted if trusted patterns frame it. That finds account numbers, handles and local phone numbers for
which there is no rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    null_safe_lookup,
    join_document_results,
    materialize_and_count,
    bloom_prefilter,
    tokenize_words,
    flatten_document,
)
from starloom.operators.frames import aggregate
from starloom.storage.scratch import materialize

# The patterns start only where a run of their characters does and never give characters back, so they take linear
# time and no stack on a run of any length.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED = "identifier"
KINDS = [*SEED_PATTERNS, DISCOVERED]

# What could be an identifier: groups of digits, a spelled-out address, or a word with a digit, "@" or "_" in it.
_CANDIDATE = "candidate"
_CANDIDATE_PATTERN = (
    r"(?<![\w@.%+/-])(?:"
    r"[+(]?\d++\)?(?:[\x20./-]\(?\d++\)?)++(?![\w@])"
    r"|[\w.-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]++)++"
    r"|(?=[A-Za-z.%+/-]*+[\d@_])[\w@+]++(?:[.%/-]++[\w@+]++)*+"
    r")"
)
_MIN_CANDIDATE_CHARS = 5
_CONTEXT_CHARS = 100

_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term))"""
_IS_VALID_MATCH = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))
    WHEN 'card' THEN IF(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    WHEN '{_CANDIDATE}' THEN length(value) >= {_MIN_CANDIDATE_CHARS}
    ELSE true END"""


@dataclass(frozen=True)
class BootstrapConfig:
    """How far trust spreads.

    A pattern needs ``min_support`` different known identifiers. Its confidence is the share of all its occurrences
    in the corpus that frame a candidate, times the share of known ones among those; a candidate that is not known
    yet may well be an identifier, so it counts only ``unknown_weight`` against it.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """One row per span: ``doc_id``, ``text_key``, ``kind``, ``start``, ``end``, ``value`` and ``confidence``.

    Places are in code points from 0, the end exclusive. Seeds are the leftmost matches of each kind that pass its
    check, have confidence 1 and may overlap those of another kind. A discovered ``identifier`` is reported wherever
    it occurs, unless it overlaps a seed. Null and empty texts have no spans, repeated rows count once, a null id is
    an id like others, and an empty table gives no rows.
    """
    mentions = materialize(_extract_mentions(docs))
    candidates = mentions.filter(f"kind = '{_CANDIDATE}'").selectExpr(
        "*", "xxhash64(lower(value)) AS instance"
    )
    seeds = (
        candidates.filter("on_seed")
        .selectExpr("instance", "1D AS confidence")
        .distinct()
    )
    known = _propagate_confidence(
        materialize(_build_pattern_graph(candidates, docs, bootstrap)), seeds, bootstrap
    )
    unseeded = candidates.filter("NOT on_seed").withColumn("kind", lit(DISCOVERED))
    discovered = null_safe_lookup(unseeded, known, "instance", "inner")
    columns = [*DOCUMENT_KEYS, "kind", "start", "end", "value", "confidence"]
    by_rule = mentions.filter(f"kind <> '{_CANDIDATE}'").withColumn(
        "confidence", lit(1.0)
    )
    return by_rule.select(*columns).unionByName(discovered.select(*columns))


def with_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add to each row the array ``spans`` of ``kind``, ``start``, ``end`` and ``confidence``, by kind and start."""
    span = "struct(kind, start, end, confidence)"
    ranked = f"struct(find_in_set(kind, '{','.join(KINDS)}') AS rank, {span} AS span)"
    found = aggregate(
        find_personal_data(docs, bootstrap),
        DOCUMENT_KEYS,
        spans=f"sort_array(collect_list({ranked})).span",
    )
    return flatten_document(
        join_document_results(docs, found).withColumn(
            "spans", expr("coalesce(spans, array())")
        ),
        "spans",
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """The seeds and the candidates with their places, the words around them, and whether they lie ``on_seed``."""
    matches = _extract_regex_matches(
        docs, {**SEED_PATTERNS, _CANDIDATE: _CANDIDATE_PATTERN}
    )
    distinct = aggregate(matches, matches.columns, repeats="count(*)").repartition(
        *DOCUMENT_KEYS
    )
    of_kind = Window.partitionBy(*DOCUMENT_KEYS, "kind").orderBy("place")
    placed = (
        distinct.withColumn(
            "end", F.sum(col("skipped") + length("value")).over(of_kind)
        )
        .selectExpr(
            "*",
            "end - length(value) AS start",
            "regexp_replace(value, '[^0-9]', '') AS digits",
        )
        .filter(_IS_VALID_MATCH)
    )
    document = Window.partitionBy(*DOCUMENT_KEYS)
    is_seed = col("kind") != _CANDIDATE
    seed_reaches = F.max(when(is_seed, col("end"))).over(
        document.orderBy("start")
    ) > col("start")
    seed_follows = F.min(when(is_seed, col("start"))).over(
        document.orderBy(desc("start"))
    ) < col("end")
    on_seed = coalesce(seed_reaches | seed_follows, lit(False))
    return placed.withColumn("on_seed", on_seed).drop("place", "skipped", "digits")


def _extract_regex_matches(docs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Each match with the length of the text ``skipped`` since the last of its kind, from which its place follows."""
    text = col("text")
    found = (
        regexp_extract_all(text, lit(pattern), 0).alias(kind)
        for kind, pattern in patterns.items()
    )
    of_kinds = []
    for kind, pattern in patterns.items():
        gaps = when(size(kind) > 0, split(text, pattern))
        of_kinds.append(
            struct(lit(kind).alias("kind"), col(kind).alias("value"), gaps.alias("gap"))
        )
    is_candidate = col("kind") == _CANDIDATE
    before = reverse(tokenize_words(right("gap", lit(_CONTEXT_CHARS))))
    after = tokenize_words(left("next_gap", lit(_CONTEXT_CHARS)))
    return (
        docs.filter(text.rlike(r"[\d@_]|at[\])]"))
        .select("doc_id", expr(TEXT_KEY), text, *found)
        .select(*DOCUMENT_KEYS, inline(array(*of_kinds)))
        .selectExpr("*", "slice(gap, 2, size(value)) AS next_gap")
        .selectExpr(
            *DOCUMENT_KEYS,
            "kind",
            "posexplode(arrays_zip(value, gap, next_gap)) AS (place, match)",
        )
        .select(*DOCUMENT_KEYS, "kind", "place", "match.*")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "skipped": length("gap"),
                "before": when(is_candidate, F.slice(before, 1, 2)),
                "after": when(is_candidate, F.slice(after, 1, 2)),
            }
        )
        .drop("gap", "next_gap")
    )


def _hash_phrase(*words: Column) -> Column:
    """A hash of words in reading order; null if one of them is missing."""
    return when(concat(*words).isNotNull(), xxhash64(*words))


def _build_pattern_graph(
    candidates: DataFrame, docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Edges between a ``pattern`` and an ``instance``, with the pattern's ``specificity``.

    A pattern is one or two words directly before or after a candidate. Those that could never be trusted are
    left out, so that the iterations read little.
    """
    before, after = (
        [get(side, place) for place in (0, 1)] for side in ("before", "after")
    )
    phrases = array(
        _hash_phrase(before[0]),
        _hash_phrase(*reversed(before)),
        _hash_phrase(after[0]),
        _hash_phrase(*after),
    )
    contexts = candidates.select(
        "instance", "repeats", posexplode(phrases).alias("shape", "phrase")
    )
    edges = materialize(
        aggregate(
            contexts.filter("phrase IS NOT NULL"),
            ["shape", "phrase", "instance"],
            framed="sum(repeats)",
        )
    )
    patterns = aggregate(
        edges, ["shape", "phrase"], framed="sum(framed)", instances="count(*)"
    )
    patterns = materialize(patterns.filter(f"instances >= {bootstrap.min_support}"))
    occurrences = aggregate(
        bloom_prefilter(_hash_corpus_ngrams(docs), patterns, "phrase"),
        "phrase",
        occurrences="count(*)",
    )
    specific = materialize(
        patterns.join(occurrences, "phrase")
        .selectExpr("shape", "phrase", "least(framed / occurrences, 1) AS specificity")
        .filter(f"specificity >= {bootstrap.min_confidence}D")
    )
    return null_safe_lookup(edges, specific, ["shape", "phrase"], "inner").selectExpr(
        "xxhash64(shape, phrase) AS pattern", "instance", "specificity"
    )


def _hash_corpus_ngrams(docs: DataFrame) -> DataFrame:
    """Every word and every pair of neighbouring words of the corpus, hashed."""
    return (
        docs.select(tokenize_words(col("text")).alias("word"))
        .selectExpr("word", "slice(word, 2, greatest(size(word), 0)) AS next")
        .selectExpr("inline(arrays_zip(word, next))")
        .selectExpr(
            "explode(array(xxhash64(word), IF(next IS NULL, NULL, xxhash64(word, next)))) AS phrase"
        )
    )


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Each trusted ``instance`` with its ``confidence``, which is that of its best pattern."""
    known, known_count = materialize_and_count(seeds)
    for _ in range(bootstrap.iterations):
        patterns = aggregate(
            null_safe_lookup(graph, known, "instance"),
            ["pattern", "specificity"],
            support="count(confidence)",
            trust="double(sum(CAST(confidence AS DECIMAL(10, 9))))",
            unknown="count_if(confidence IS NULL)",
        )
        # The added half keeps a pattern with few instances from looking certain.
        confidence = f"specificity * trust / (support + {bootstrap.unknown_weight}D * unknown + 0.5D) AS confidence"
        trusted = (
            patterns.filter(f"support >= {bootstrap.min_support}")
            .selectExpr("pattern", confidence)
            .filter(f"confidence >= {bootstrap.min_confidence}D")
        )
        framed = null_safe_lookup(graph, trusted, "pattern", "inner").select(
            "instance", "confidence"
        )
        count_before = known_count
        known, known_count = materialize_and_count(
            aggregate(
                known.unionByName(framed), "instance", confidence="max(confidence)"
            )
        )
        if known_count == count_before:
            break
    return known
