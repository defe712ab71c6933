"""Many-to-one and point-in-time joins that handle skewed join keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.frames import aggregate

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 200

# Merge the per-task sketches in this many groups so that no single task receives them all.
_SKETCH_GROUPS = 128


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: str | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key.

    Spark broadcasts ``lookup_df`` if its estimated or measured size is under the session's threshold. Otherwise
    both sides are shuffled, and adaptive query execution (AQE) splits the partitions of hot keys, including null,
    across tasks. ``where`` is an additional join condition over the columns of both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # AQE splits a skewed partition only if both sides come directly from a shuffle. A table just grouped by the join
    # key would reuse its partitioning, so wrap the key in an expression that Spark cannot simplify to force a shuffle.
    columns = (
        f"greatest({name}, {name}) AS _table_{name}" if name in join_keys else name
        for name in lookup_df.columns
    )
    conditions = [
        f"{key} {'<=>' if match_nulls else '='} _table_{key}" for key in join_keys
    ]
    if where:
        conditions.append(f"({where})")
    joined = df.join(
        lookup_df.selectExpr(*columns), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*(f"_table_{key}" for key in join_keys))


def named_by(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``keys_df``, using a left semi join.

    A left join cannot broadcast its left side, so looking up a small incremental batch in a large table would
    shuffle the whole table. Here the batch's keys are broadcast to filter the table's scan, if they are few enough.
    Otherwise this is a shuffled :func:`lookup`, whose skewed partitions can be split.
    """
    return lookup(df, keys_df.selectExpr(key).distinct(), key, "left_semi")


def frequent_keys(df: DataFrame, key: str) -> dict[int, float]:
    """Estimate the most frequent values of an id column and their row fractions. Only sketches are shuffled."""
    groups = df.selectExpr(
        f"{key} AS value", f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group"
    )
    top_k_expr = f"filter(approx_top_k(value, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS}), top -> top.count > 1)"
    sketches = aggregate(
        groups, "sketch_group", rows="count(*)", top=top_k_expr
    ).collect()
    counts = Counter()
    for sketch in sketches:
        counts.update(dict(sketch.top))
    total_rows = sum(sketch.rows for sketch in sketches)
    return {
        value: count / total_rows
        for value, count in counts.most_common(_MAX_HOT_KEYS)
        if value is not None
    }


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the auto-broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_fractions: Mapping[int, float],
    row_id: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add ``_salt`` to both sides of a :func:`lookup` to reduce skew, and return them with the join keys.

    Keys that are large relative to a shuffle partition of ``df`` are spread over a proportional number of salt
    buckets by hashing ``row_id``, and only their rows in ``lookup_df`` are replicated. Null keys match nothing, so
    they can go to any partition. This does not rely on AQE.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_entries = ", ".join(
        f"{value}L, {ceil(4 * fraction * num_partitions)}"
        for value, fraction in key_fractions.items()
        if 2 * fraction * num_partitions > 1
    )
    num_salts = (
        f"coalesce(try_element_at(map({hot_key_entries}), {key}), 1)"
        if hot_key_entries
        else "1"
    )
    return (
        df.selectExpr(
            "*",
            f"IF({key} IS NULL, hash({row_id}), pmod(hash({row_id}), {num_salts})) AS _salt",
        ),
        lookup_df.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"),
        [key, "_salt"],
    )


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe :func:`lookup`, applying :func:`salt_hot_keys` if ``lookup_df`` is too large to broadcast.

    Finding hot keys takes an extra pass over the first key of ``df``. Salting by partition id also spreads duplicates.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(lookup_df):
        key_hash = f"xxhash64({join_keys[0]})"
        df, lookup_df, _ = salt_hot_keys(
            df, lookup_df, key_hash, frequent_keys(df, key_hash), "spark_partition_id()"
        )
        join_keys.append("_salt")
    return lookup(df, lookup_df, join_keys, how, match_nulls=True).drop("_salt")


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: str | Sequence[str], as_of_date: str
) -> DataFrame:
    """Join each row to the version of its key that was valid on ``as_of_date``.

    ``versions`` has ``effective_start_date`` and ``effective_end_date``, both inclusive, and the versions of a key
    must not overlap. Rows without a valid version are kept, with nulls.
    """
    return lookup(
        df,
        versions,
        on,
        where=f"{as_of_date} >= effective_start_date AND {as_of_date} <= effective_end_date",
    )
