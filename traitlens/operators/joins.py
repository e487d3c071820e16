"""Joins and group totals that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import quote, quote_all
from traitlens.operators.reshape import aggregate
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import (
    fits_broadcast,
    task_count,
    repartition_for_aggregation,
    required_shuffle_partitions,
)

# Maximum number of keys to salt. Any other key holds less than a thousandth of the table.
MAX_HEAVY_KEYS = 1_000

# Limits on salt bucket size and count. Many buckets per task even out hash partitioning imbalance.
MIN_PART_ROWS = 100
MAX_PARTS_PER_TASK = 16


def left_join_all(base: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left join tables that have one row per key to a base table."""
    return reduce(lambda left, right: left.join(right, key, "left"), others, base)


def natural_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on all columns with matching names. Duplicate join keys multiply the output rows."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError(f"no column is shared by {left.columns} and {right.columns}")
    return left.join(right, join_keys, how)


def full_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Full outer join on ``key``, adding suffixes to any other overlapping column names."""
    overlapping_columns = set(left.columns) & set(right.columns) - {key}
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, key, "full")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast join the lookup table if it is small enough, otherwise use a salted join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by)


def selective_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi join against a stored table when few rows are expected to match.

    Non-matching rows skip the shuffle, apart from Bloom filter false positives.
    """
    keys = wanted.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_semi")
    return split_by_bloom_filter(rows, keys, key).maybe_listed.join(
        keys, key, "left_semi"
    )


def selective_anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join against a stored table when few rows are expected to match.

    Non-matching rows skip the shuffle, apart from Bloom filter false positives.
    """
    keys = excluded.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, keys, key)
    return candidates.join(keys, key, "left_anti").unionByName(unmatched)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting skewed keys to spread them across tasks.

    The salt is a hash of ``spread_by``, and only lookup rows for skewed keys are replicated, once
    per salt bucket. The hash is deterministic, so a retried task assigns the same salts.
    """
    keys = list(keys)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    max_buckets = MAX_PARTS_PER_TASK * task_count(rows.sparkSession)
    buckets_expr = f"least(_weight DIV {MIN_PART_ROWS}, {max_buckets}) AS _parts"
    skewed = F.broadcast(
        _find_skewed_keys(rows, keys, "count(*)").selectExpr(*keys, buckets_expr)
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return df.join(skewed, keys, "left").selectExpr(
            "* EXCEPT (_parts)", f"{salt} AS _salt"
        )

    left = add_salt(
        rows, f"pmod(xxhash64({quote_all(spread_by)}), coalesce(_parts, 1))"
    )
    right = add_salt(lookup, "explode(sequence(0L, coalesce(_parts, 1) - 1))")
    if n_partitions := required_shuffle_partitions(rows):
        cols = [*map(quote, keys), "_salt"]
        left = left.repartition(n_partitions, *cols)
        right = right.repartition(n_partitions, *cols)
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    count: str,
    spread_by: Sequence[str],
    name: str = "total",
) -> DataFrame:
    """Add a column with each group's sum of ``count``, whose values must be positive.

    Most groups are summed with a window. Skewed groups use a broadcast aggregate instead, and
    their rows are spread across all tasks by a hash of ``spread_by``.
    """
    group_sum = f"sum({quote(count)})"
    skewed = F.broadcast(_find_skewed_keys(rows, keys, group_sum))
    salt = f"if(_weight IS NULL, 0, xxhash64({quote_all(spread_by)}))"
    total = (
        f"coalesce(_weight, {group_sum} OVER (PARTITION BY {quote_all(keys)}, _salt))"
    )
    salted = rows.join(skewed, list(keys), "left").selectExpr("*", f"{salt} AS _salt")
    partitioned = repartition_for_aggregation(salted, *map(quote, keys), "_salt")
    return partitioned.selectExpr(
        "* EXCEPT (_weight, _salt)", f"{total} AS {quote(name)}"
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Return the keys to salt, with their ``_weight``. The limit bounds the broadcast size."""
    weights = aggregate(rows, keys, _weight=weight).filter(
        f"_weight >= {2 * MIN_PART_ROWS}"
    )
    return weights.orderBy(F.desc("_weight"), *keys).limit(MAX_HEAVY_KEYS)
