"""Finding benchmark items inside documents, with SimHash over item-sized windows. Built-in functions only.

1. Texts become shingles of plain words. A shingle weighs less the more items have it, so that an instruction
   which a whole benchmark repeats proves little.
2. Every window of an item's size is fingerprinted, unless its weights alone rule the similarity out. The weighted
   SimHash is taken over the benchmark's shingles: others cannot bring a window closer to any item, and would only
   add noise. Text that shares nothing with the benchmark therefore never leaves the scan.
3. Fingerprints are cut into blocks whose radii add up so that an item within ``radius`` bits is always found
   through one of them (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
4. Each candidate is verified by the exact weighted Jaccard similarity of all shingles of window and item.

No window is ever spelled out. Fingerprints and similarities are read off running totals, so the work for a leak
grows in step with the length of its item.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lag,
    least,
    lit,
    row_number,
    size,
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
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.operators.joins import lookup
from starloom.storage.scratch import materialize, materialize_with_metrics

BITS = 64

# The weight of a shingle that at most one item has. Whole weights keep every sum exact in any order.
FULL_WEIGHT = 1000

_DOCUMENT_WIDTH_KEYS = [*DOCUMENT_KEYS, "width"]
_FINGERPRINT_KEYS = ["print", "width", "size"]
_CANDIDATE_KEYS = [*DOCUMENT_KEYS, "item", "stretch"]

# Per bit, the weight of the shingles that have it set. The fingerprint has the bits with over half of all weight.
_BIT_WEIGHT_EXPRS = {
    f"votes_{bit}": f"weight * getbit(shingle, {bit})" for bit in range(BITS)
}
_SIMHASH = f"""aggregate(reverse(array({", ".join(_BIT_WEIGHT_EXPRS)})), 0L,
    (bits, votes) -> shiftleft(bits, 1) | int(2 * votes > known_weight))"""


@dataclass(frozen=True)
class MatchConfig:
    """When a window counts as a leak.

    At a similarity of 0.8, fingerprints differ in 7 bits on average and in over 15 about once in a thousand times;
    a verbatim leak differs in none. Fewer ``blocks`` mean a larger index and fewer candidates, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (
            2 <= self.blocks <= BITS
            and self.radius >= 0
            and self.shingle_words > 0
            and self.min_similarity > 0
        ):
            raise ValueError(
                "matching needs 2 to 64 blocks, a radius, a shingle length and a similarity above zero"
            )

    def block_values(self, fingerprint: str) -> str:
        """SQL for the array of a fingerprint's blocks."""
        values = (
            f"shiftrightunsigned({fingerprint}, {bits[0]}) & {(1 << len(bits)) - 1}L"
            for bits in self._bits()
        )
        return f"array({', '.join(values)})"

    def flips(self) -> list[list[int]]:
        """Per block, the differences that the index covers. To escape them all takes over ``radius`` bits."""
        return [
            [
                sum(1 << bit for bit in flipped)
                for count in range((self.radius + self.blocks - block) // self.blocks)
                for flipped in combinations(range(len(bits)), count)
            ]
            for block, bits in enumerate(self._bits())
        ]

    def _bits(self) -> list[range]:
        return [
            range(block * BITS // self.blocks, (block + 1) * BITS // self.blocks)
            for block in range(self.blocks)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that it holds, with its best window.

    The columns are ``doc_id``, ``text_key``, ``item_id``, ``similarity``, ``distance`` in bits and ``first_word``,
    counted from 0; of equally good windows the first is given. Case and punctuation do not count. A window ends
    early where its document does. An item shorter than a shingle must occur whole, and null or wordless texts
    match nothing. Repeated rows count once, null ids are ids like others, and an empty table gives no rows.
    """
    items, members, vocabulary, totals = _build_benchmark_index(benchmark, matching)
    shingles = _explode_shingles(
        docs.selectExpr("doc_id", TEXT_KEY, "text"),
        totals["widths"] or [matching.shingle_words],
    )
    screened = materialize(bloom_prefilter(shingles, vocabulary, "shingle").distinct())
    known = materialize(
        null_safe_lookup(screened, vocabulary, "shingle", "inner", totals["shingles"])
    )
    windows = materialize(
        _fingerprint_windows(
            _generate_candidate_windows(known, items, totals["items"], matching),
            known,
            matching,
        )
    )
    close = _match_within_hamming_radius(windows, items, totals["items"], matching)
    candidates = materialize(
        null_safe_lookup(windows, close, _FINGERPRINT_KEYS, "inner").selectExpr(
            "*", "position div size AS stretch"
        )
    )
    return _select_best_windows(
        _with_shared_weight(candidates, known, members), matching
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the number of ``leaked_items``, and the closest one's ``item_id`` and ``similarity``.

    The last two are null for a clean document. Of equally close items the one with the smallest id is named.
    """
    findings = aggregate(
        find_leaks(docs, benchmark, matching),
        DOCUMENT_KEYS,
        found="count(*)",
        item_id="min(struct(-similarity, item_id)).item_id",
        similarity="max(similarity)",
    )
    flagged = join_document_results(docs, *materialize_and_count(findings)).selectExpr(
        "*", "found IS NOT NULL AS contaminated", "coalesce(found, 0) AS leaked_items"
    )
    return flatten_document(
        flagged, "contaminated", "leaked_items", "item_id", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, unchanged."""
    leaking = (
        find_leaks(docs, benchmark, matching)
        .selectExpr(*DOCUMENT_KEYS, "true AS leaks")
        .distinct()
    )
    return flatten_document(
        join_document_results(docs, *materialize_and_count(leaking)).filter(
            "leaks IS NULL"
        )
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """In place of ``text``, a row per ``width`` and ``position`` with the ``shingle`` and how many are ``left``."""
    keys = [name for name in texts.columns if name != "text"]
    shifted = ", ".join(
        f"slice(words, {skip + 1}, IF({skip} < width, greatest(total, 0), 0))"
        for skip in range(max(widths))
    )
    return (
        texts.select(*keys, tokenize_words(col("text")).alias("words"))
        .selectExpr("*", f"explode(array({', '.join(map(str, widths))})) AS width")
        .selectExpr("*", "size(words) - width + 1 AS total")
        .selectExpr(
            *keys,
            "width",
            "total",
            f"posexplode(arrays_zip({shifted})) AS (position, run)",
        )
        .selectExpr(
            *keys,
            "width",
            "position",
            "total - position AS left",
            "xxhash64(run) AS shingle",
        )
    )


def _build_benchmark_index(
    benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    """The fingerprinted items, their ``copies`` of each shingle, its ``weight`` and item ``sizes``, and totals."""
    texts = benchmark.select("item_id", "text").distinct()
    own_width = least(size(tokenize_words(col("text"))), lit(matching.shingle_words))
    keyed = texts.select(
        "*", xxhash64("item_id", "text").alias("item"), own_width.alias("own_width")
    )
    shingles = _explode_shingles(
        keyed, list(range(1, matching.shingle_words + 1))
    ).filter("width = own_width")
    shingles = materialize(
        shingles.selectExpr(
            "item", "item_id", "width", "position + left AS size", "shingle"
        )
    )
    vocabulary = materialize(
        aggregate(
            shingles,
            "shingle",
            weight=f"ceil({FULL_WEIGHT} / (1 + ln(count(DISTINCT item))))",
            sizes="sort_array(collect_set(size))",
        )
    )
    votes = aggregate(
        null_safe_lookup(shingles, vocabulary.drop("sizes"), "shingle"),
        ["item", "item_id", "width", "size"],
        known_weight="sum(weight)",
        **{name: f"sum({vote})" for name, vote in _BIT_WEIGHT_EXPRS.items()},
    )
    items, totals = materialize_with_metrics(
        votes.selectExpr(
            "item",
            "item_id",
            "width",
            "size",
            *alias_exprs(item_print=_SIMHASH, item_weight="known_weight"),
        ),
        items="count(*)",
        shingles="coalesce(sum(size), 0)",
        widths="sort_array(collect_set(width))",
    )
    return (
        items,
        aggregate(shingles, ["item", "shingle"], copies="count(*)"),
        vocabulary,
        totals,
    )


def _assign_shingles_to_segments(known: DataFrame) -> DataFrame:
    """Each known shingle under every ``size`` of item that has it, and every ``stretch`` whose windows reach it.

    Stretch n of a text holds the starts from n times the size on, so two stretches reach a ``place``.
    """
    placed = known.selectExpr(
        *_DOCUMENT_WIDTH_KEYS,
        "shingle",
        "weight",
        "sizes",
        *alias_exprs(place="position", total="position + left"),
    )
    sized = placed.selectExpr("* EXCEPT (sizes)", "explode(sizes) AS size")
    return sized.selectExpr(
        "*", "explode(array(place div size - 1, place div size)) AS stretch"
    ).filter("stretch >= 0")


def _generate_candidate_windows(
    known: DataFrame, items: DataFrame, item_count: int, matching: MatchConfig
) -> DataFrame:
    """All windows of the stretches that have enough weight in reach to match the lightest item of their size."""
    lightest = aggregate(items, ["size", "width"], lightest="min(item_weight)")
    stretches = aggregate(
        _assign_shingles_to_segments(known),
        [*_DOCUMENT_WIDTH_KEYS, "total", "size", "stretch"],
        reached="sum(weight)",
    )
    return (
        null_safe_lookup(stretches, lightest, ["size", "width"], "inner", item_count)
        .filter(f"reached / lightest >= {matching.min_similarity}D")
        .selectExpr("*", "int(stretch * size) AS start")
        .selectExpr(
            "*", "explode(sequence(start, least(start + size, total) - 1)) AS position"
        )
        .selectExpr(
            *_DOCUMENT_WIDTH_KEYS, "size", "position", "total - position AS left"
        )
    )


def _fingerprint_windows(
    windows: DataFrame, known: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Fingerprint the windows, except those with too little known weight to reach the similarity with any item."""
    promising = materialize(
        _with_window_sums(windows, known, known_weight="weight", known_count="1")
        .selectExpr(
            "*",
            f"known_weight + {FULL_WEIGHT}L * (least(size, left) - known_count) AS window_weight",
        )
        .filter(f"known_weight / window_weight >= {matching.min_similarity}D")
        .drop("left", "known_count")
    )
    their_shingles = lookup(
        known,
        promising.select(*_DOCUMENT_WIDTH_KEYS).distinct(),
        _DOCUMENT_WIDTH_KEYS,
        "left_semi",
        match_nulls=True,
    )
    votes = _with_window_sums(promising, their_shingles, **_BIT_WEIGHT_EXPRS)
    return votes.selectExpr(
        *_DOCUMENT_WIDTH_KEYS,
        "position",
        "size",
        "window_weight",
        f"{_SIMHASH} AS print",
    )


def _with_window_sums(
    windows: DataFrame, known: DataFrame, /, **terms: str
) -> DataFrame:
    """Sum the named terms over each window's known shingles: the total before its end, less that before its start."""
    edges = windows.selectExpr(
        "*", "stack(2, position, -1, position + size, 1) AS (place, side)"
    )
    shingles = known.selectExpr(
        *_DOCUMENT_WIDTH_KEYS, "position AS place", *alias_exprs(**terms)
    )
    before = f"PARTITION BY {', '.join(_DOCUMENT_WIDTH_KEYS)} ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running = (f"sum({name}) OVER ({before}) AS {name}" for name in terms)
    totals = (
        union_all([edges, shingles])
        .selectExpr(*windows.columns, "side", *running)
        .filter("side IS NOT NULL")
    )
    return aggregate(
        totals, windows.columns, **{name: f"sum(side * {name})" for name in terms}
    )


def _match_within_hamming_radius(
    windows: DataFrame, items: DataFrame, item_count: int, matching: MatchConfig
) -> DataFrame:
    """Each distinct fingerprint of a window with every ``item`` of its size within the radius, and the ``distance``."""
    flips = matching.flips()
    flips_of_block = from_json(lit(str(flips)), "array<array<bigint>>")[col("block")]
    index = (
        items.selectExpr(
            "item",
            "width",
            "size",
            "item_print",
            _explode_fingerprint_blocks("item_print", matching),
        )
        .withColumn("flip", explode(flips_of_block))
        .selectExpr(
            "item", "width", "size", "item_print", "block", "value ^ flip AS value"
        )
    )
    probes = (
        windows.select(*_FINGERPRINT_KEYS)
        .distinct()
        .selectExpr("*", _explode_fingerprint_blocks("print", matching))
    )
    found = null_safe_lookup(
        probes,
        index,
        ["value", "block", "width", "size"],
        "inner",
        item_count * sum(map(len, flips)),
    )
    distances = found.selectExpr(
        *_FINGERPRINT_KEYS, "item", "bit_count(print ^ item_print) AS distance"
    )
    close = materialize(distances.filter(f"distance <= {matching.radius}").distinct())
    return null_safe_lookup(
        close, items.select("item", "item_id", "item_weight"), "item", "inner"
    )


def _explode_fingerprint_blocks(fingerprint: str, matching: MatchConfig) -> str:
    return f"posexplode({matching.block_values(fingerprint)}) AS (block, value)"


def _with_shared_weight(
    candidates: DataFrame, known: DataFrame, members: DataFrame
) -> DataFrame:
    """Add the weight that each candidate's window and item have in common, as ``shared``.

    If the item has n copies of a shingle, the first n in the window count. An occurrence therefore counts for one
    range of starts: those that reach it, and lie past the nth occurrence before it.
    """
    wanted = null_safe_lookup(
        candidates.select(*_CANDIDATE_KEYS, "size").distinct(), members, "item", "inner"
    )
    sized = known.selectExpr(
        *DOCUMENT_KEYS,
        "shingle",
        "weight",
        "position AS place",
        "explode(sizes) AS size",
    )
    in_reach = sized.selectExpr(
        "*", "explode(array(place div size - 1, place div size)) AS stretch"
    )
    of_shingle = [*_CANDIDATE_KEYS, "shingle"]
    steps = (
        lookup(
            in_reach,
            wanted,
            [*DOCUMENT_KEYS, "shingle", "size", "stretch"],
            "inner",
            match_nulls=True,
        )
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy(*of_shingle).orderBy("place"))
            % col("copies"),
        )
        .withColumn(
            "rival",
            lag("place").over(Window.partitionBy(*of_shingle, "copy").orderBy("place")),
        )
        .withColumn("earliest", expr("greatest(rival, place - size) + 1"))
        .selectExpr(
            *_CANDIDATE_KEYS,
            "stack(2, earliest, weight, place + 1, -weight) AS (position, step)",
        )
    )
    shared = coalesce(
        F.sum("step").over(Window.partitionBy(*_CANDIDATE_KEYS).orderBy("position")),
        lit(0),
    )
    return (
        union_all([candidates, steps])
        .withColumn("shared", shared)
        .filter("step IS NULL")
    )


def _select_best_windows(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    scored = candidates.selectExpr(
        "*", "shared / (window_weight + item_weight - shared) AS similarity"
    )
    best = aggregate(
        scored.filter(f"similarity >= {matching.min_similarity}D"),
        [*DOCUMENT_KEYS, "item_id"],
        best="min(struct(-similarity AS lack, position AS first_word, distance))",
    )
    return best.selectExpr(
        *DOCUMENT_KEYS,
        "item_id",
        "-best.lack AS similarity",
        "best.distance",
        "best.first_word",
    )
