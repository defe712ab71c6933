"""Formatting preference pairs for training: one prompt, and two completions with loss masks. Built-in functions only.

The prompt is the longest run of leading turns in which the chosen and the rejected conversation agree. It is
rendered once, and each side's remaining turns become its completion, in which only the assistant's words count
towards the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from starloom.llm.frames import null_safe_lookup, materialize_and_count
from starloom.operators.frames import aggregate, union_all
from starloom.operators.numbering import with_exclusive_prefix_sum
from starloom.storage.scratch import materialize

SIDES = ("chosen", "rejected")

# The order of the fields is the order of the turns.
_TURN_STRUCT = "struct(turn IS NULL AS last, bigint(turn) AS number, coalesce(role, '') AS role, coalesce(text, '') AS text)"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role``, its role, ``after_role``, its text, ``end_of_turn`` and ``after_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        closing = lit(self.end_of_turn + self.after_turn)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn["text"], closing)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The spans of the rendered turns to train on: the trained role's texts, each with its end-of-turn mark."""

        def advance(done: Column, turn: Column) -> Column:
            start = done["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.end_of_turn)
            with_turn = array_append(
                done["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, with_turn).otherwise(
                done["spans"]
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        nothing = expr(
            "struct(0L AS length, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS spans)"
        )
        return F.aggregate(turns, nothing, advance)["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair up conversations by ``conv_id``. Both inputs have a row per turn, with ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, and for each side its completion and its mask:
    ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``. A mask lists spans of its completion, in code points
    with the end exclusive. A pair is one row, part 0, unless a side has more than ``turns_per_row`` turns; then it
    goes on in further parts, whose texts join up to the whole, so that no task has to hold it.

    Turns agree if their role and text do, whatever their numbers. They are ordered by number with null last, then
    by role and text, and a repeated row counts once. A null role or text is an empty one, and a null id is an id
    like others. Equal conversations have empty completions, and one without a partner has an empty prompt. Other
    columns are ignored, and empty inputs give no rows.
    """
    sides = zip(SIDES, (chosen, rejected))
    turns = union_all(
        rows.selectExpr("conv_id", f"'{side}' AS side", f"{_TURN_STRUCT} AS turn")
        for side, rows in sides
    )
    sizes = aggregate(turns, ["conv_id", "side"], is_long=f"count(*) > {turns_per_row}")
    long, long_count = materialize_and_count(
        sizes.filter("is_long").drop("side").distinct()
    )
    turns = null_safe_lookup(turns, long, "conv_id", table_rows=long_count)
    parts = _gather(turns.filter("is_long IS NULL").withColumn("part", lit(0)))
    if long_count:
        parts = parts.unionByName(
            _collect_turns_in_chunks(turns.filter("is_long"), turns_per_row)
        )
    completions = []
    for side in SIDES:
        rest = F.slice(side, col("prompt_turns") + 1, size(side))
        completions += [
            template.render(rest).alias(side),
            template.mask(rest).alias(f"{side}_mask"),
        ]
    prompt = template.render(F.slice("chosen", 1, col("prompt_turns")))
    return parts.select(
        "conv_id", "part", "prompt_turns", prompt.alias("prompt"), *completions
    )


def _gather(turns: DataFrame) -> DataFrame:
    """Each part's turns as an array per side, and how many leading ones agree."""
    sides = {
        side: f"sort_array(collect_set(turn) FILTER (WHERE side = '{side}'))"
        for side in SIDES
    }
    agree = "zip_with(chosen, rejected, (ours, theirs) -> ours.role <=> theirs.role AND ours.text <=> theirs.text)"
    gathered = aggregate(turns, ["conv_id", "part"], **sides)
    return gathered.selectExpr(
        "*",
        f"int(array_position(array_append({agree}, false), false)) - 1 AS prompt_turns",
    )


def _collect_turns_in_chunks(turns: DataFrame, turns_per_row: int) -> DataFrame:
    placed = with_exclusive_prefix_sum(
        turns.distinct().withColumn("one", lit(1)),
        "one",
        "place",
        ["turn"],
        ["conv_id", "side"],
    )
    parts = materialize(
        _gather(placed.withColumn("part", expr(f"int(place div {turns_per_row})")))
    )
    forks = aggregate(
        parts.filter("prompt_turns < greatest(size(chosen), size(rejected))"),
        "conv_id",
        fork="min(part)",
    )
    joined = null_safe_lookup(parts, forks, "conv_id")
    return joined.withColumn(
        "prompt_turns", expr("IF(part > fork, 0, prompt_turns)")
    ).drop("fork")
