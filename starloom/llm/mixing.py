"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012). Built-in functions only.

Of all sampling rates that give each source its target number of words, entropy balancing takes those closest, in
relative entropy, to reading every document once. The dual of that problem is convex and has one multiplier per
source, and a document's rate is ``min(max_copies, exp(multiplier * size))``. Newton's method finds the multipliers;
each step sums the dual's gradient and curvature over the cluster. The rates are then rounded into whole copies.

Nothing is collected per source or per document, so there may be any number of either.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    regexp_count,
    when,
)

from starloom.llm.frames import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    null_safe_lookup,
    join_document_results,
    flatten_document,
)
from starloom.operators.frames import aggregate
from starloom.operators.numbering import dense_numbers, with_exclusive_prefix_sum
from starloom.storage.scratch import materialize, materialize_with_metrics

# Adds ``weight`` to a frame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rates are rounded in whole units of this fraction, so that running totals are exact in any order.
_RATE_UNITS = 1 << 24


@dataclass(frozen=True)
class MixConfig:
    """What a mix may take.

    ``share`` is its size as a multiple of the corpus. With ``length_tilt`` 1 the entropy is that of documents, so
    long ones carry most of the change and the most documents are read once; with 0 it is that of words, so all
    documents of a source get the same rate. ``tolerance`` is how closely the rates meet a target, as a share of it.
    """

    share: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    tolerance: float = 1e-6
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or not 0 <= self.length_tilt <= 1:
            raise ValueError(
                "a mixture needs a share of at least 0, at least one copy, and a tilt from 0 to 1"
            )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weigh sources by name, None being the null source. Those that are not named are left out of the mix."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return weigh


def repeating_weights(cycle: Sequence[float]) -> Weighting:
    """Deal weights in turn to the sources, in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = dense_numbers(sources, "place", [asc_nulls_last("source")], after=-1)
        weights = array(*(lit(float(weight)) for weight in cycle))
        return numbered.withColumn(
            "weight", weights[(col("place") % len(cycle)).cast("int")]
        )

    return weigh


def plan_mix(
    docs: DataFrame, weighting: Weighting, mixture: MixConfig = MixConfig()
) -> DataFrame:
    """Add to each row its ``size`` in words, its ``source_size`` and ``target``, its ``rate`` and its ``copies``.

    Sources share the mix by weight. A target stops at ``max_copies`` times its source's size and the excess goes to
    the others. The copies of a source miss its target by at most half its longest document, plus the tolerance.
    Null is a source like any other. A text without words has size 0 and costs nothing, so it keeps one copy if its
    source has a weight. Repeated rows each count, and are rounded alike as one document. Equal sizes are ordered
    by a hash, so reruns agree however the input is partitioned. An empty table gives no rows.
    """
    return flatten_document(
        _build_mix_plan(docs, weighting, mixture),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weighting: Weighting, mixture: MixConfig = MixConfig()
) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`plan_mix` says."""
    return flatten_document(
        _build_mix_plan(docs, weighting, mixture).selectExpr(
            "document", "explode(array_repeat(0, copies))"
        )
    )


def _build_mix_plan(
    docs: DataFrame, weighting: Weighting, mixture: MixConfig
) -> DataFrame:
    size = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    sized = docs.select("doc_id", expr(TEXT_KEY), "source", size)
    units = materialize(aggregate(sized, sized.columns, words="sum(size)"))
    # The dual depends on documents only through their sizes, so Newton's steps read this histogram.
    histogram = materialize(
        aggregate(units, ["source", "size"], words="sum(words)").selectExpr(
            "*", f"{_length_factor_expr(mixture)} AS lever"
        )
    )
    targets = _allocate_source_targets(
        weighting(aggregate(histogram, "source", source_size="sum(words)")), mixture
    )
    rated = null_safe_lookup(units, _solve_dual(histogram, targets, mixture), "source")
    rate = f"IF(size = 0, double(weight > 0), IF(target = 0, 0, {_sampling_rate_expr(_length_factor_expr(mixture), mixture)}))"
    rounded = _round_to_copies(
        rated.selectExpr("*", f"{rate} AS rate").drop("weight", "multiplier"),
        mixture.seed,
    )
    return join_document_results(docs, rounded, also_on=["source"])


def _length_factor_expr(mixture: MixConfig) -> str:
    return f"power(size, {mixture.length_tilt}D)"


def _sampling_rate_expr(lever: str, mixture: MixConfig) -> str:
    return f"IF(multiplier * {lever} >= ln({mixture.max_copies}), {mixture.max_copies}, exp(multiplier * {lever}))"


def _deterministic_sum(term: str) -> str:
    """A sum that does not depend on the order of its terms."""
    return f"double(sum(CAST({term} AS DECIMAL(38, 12))))"


def _allocate_source_targets(sources: DataFrame, mixture: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take what the full ones cannot."""
    sources, totals = materialize_with_metrics(
        sources.selectExpr(
            "source", "source_size", "greatest(double(weight), 0) AS weight"
        ),
        words="coalesce(sum(source_size), 0)",
        weight=_deterministic_sum("weight"),
    )
    most = f"source_size * {mixture.max_copies}"
    budget = mixture.share * totals["words"]
    level = 0.0
    spent, open_weight = 0, totals["weight"]
    while open_weight and (budget - spent) / open_weight > level:
        level = (budget - spent) / open_weight
        full = f"weight * {level}D > {most}"
        filling = sources.selectExpr(
            f"sum(IF({full}, {most}, 0))", _deterministic_sum(f"IF({full}, 0, weight)")
        )
        spent, open_weight = filling.first()
    return sources.selectExpr(
        "source", "source_size", "weight", f"least(weight * {level}D, {most}) AS target"
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, mixture: MixConfig
) -> DataFrame:
    """Add each source's ``multiplier``.

    Sources do not overlap, so the Hessian is diagonal. Steps are taken on the logarithm of the words, where the
    exponential is nearly straight, and are halved back into the bracket of earlier steps if they leave it. At
    the bracket's ends, every rate is as good as 0 and at its limit.
    """
    ceiling = f"ln({mixture.max_copies})"
    state = targets.selectExpr(
        "*",
        f"IF(target >= source_size * {mixture.max_copies}, {ceiling}, 0D) AS multiplier",
        "-100D AS low",
        f"{ceiling} AS high",
    )
    for _ in range(mixture.max_steps):
        summed = aggregate(
            null_safe_lookup(histogram, state, "source").selectExpr(
                "*", f"{_sampling_rate_expr('lever', mixture)} AS rate"
            ),
            state.columns,
            taken=_deterministic_sum("words * rate"),
            curvature=_deterministic_sum(
                f"IF(multiplier * lever <= {ceiling}, words * rate * lever, 0)"
            ),
        )
        bracketed = summed.withColumns(
            {
                "met": expr(
                    f"target = 0 OR abs(taken - target) <= greatest({mixture.tolerance}D * target, 1e-3)"
                ),
                "low": expr("IF(taken < target, multiplier, low)"),
                "high": expr("IF(taken > target, multiplier, high)"),
                "step": expr(
                    "multiplier + (ln(target) - ln(taken)) * try_divide(taken, curvature)"
                ),
            }
        )
        stepped = "CASE WHEN met THEN multiplier WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        saved, found = materialize_with_metrics(
            bracketed.withColumn("multiplier", expr(stepped)), unmet="count_if(NOT met)"
        )
        state = saved.select(*state.columns)
        if not found["unmet"]:
            return state.drop("low", "high")
    raise ArithmeticError(
        f"the rates did not meet their targets in {mixture.max_steps} steps"
    )


def _round_to_copies(rated: DataFrame, seed: int) -> DataFrame:
    """Round systematically: along a source, longest first, one more copy whenever the fractions add up to one."""
    scaled = rated.selectExpr("*", f"bigint(round(rate * {_RATE_UNITS})) AS units")
    fractions = scaled.selectExpr(
        "*", f"units % {_RATE_UNITS} AS fraction", f"xxhash64(doc_id, {seed}) AS draw"
    )
    placed = with_exclusive_prefix_sum(
        fractions,
        "fraction",
        "ahead",
        [desc("words"), "draw", *DOCUMENT_KEYS],
        ["source"],
    )
    copies = (
        f"int((units + (ahead + {_RATE_UNITS // 2}) % {_RATE_UNITS}) div {_RATE_UNITS})"
    )
    return placed.selectExpr(*rated.columns, f"{copies} AS copies")
