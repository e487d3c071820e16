"""Ranks, running totals and quantiles without sorting a whole table or group in one task.

Rows are range partitioned. Each partition is sorted independently, then offset by the totals of
the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all, quote, quote_all
from traitlens.operators.joins import lookup_join
from traitlens.operators.reshape import aggregate, sum_by
from traitlens.runtime.sizing import task_count, required_shuffle_partitions
from traitlens.runtime.storage import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33

# Approximate number of a group's partial top-N results that are merged in one task.
_FAN_IN = 64


def with_position(
    rows: DataFrame, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort order must have no ties."""
    n_partitions = required_shuffle_partitions(rows)
    partition_args = [n_partitions, *order] if n_partitions else order
    sorted_df = rows.repartitionByRange(*partition_args).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    partition_id = f"int(shiftright(_serial, {_ROW_BITS}))"
    sizes = dict(numbered.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    position = f"{offset_expr} + (_serial & {2**_ROW_BITS - 1})"
    return numbered.selectExpr("* EXCEPT (_serial)", f"{position} AS {quote(name)}")


def top_n_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with their ``position``.

    No task retains more than ``n`` rows.
    """
    position = f"row_number() OVER (ORDER BY {quote_all(order)}) AS position"
    return rows.orderBy(*order).limit(n).selectExpr(position, "*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by an SQL ``ORDER BY`` list, with their ``rank``.

    Each task first limits its part of a group to ``n`` rows, so a skewed group is never shuffled
    in full to one task. Spark does this automatically for small ``n``; larger values use salted
    passes, with fewer salt buckets in each pass.
    """

    def rank_and_limit(candidates: DataFrame, partition_by: str) -> DataFrame:
        rank = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank"
        )
        return candidates.selectExpr("*", rank).filter(f"rank <= {n}")

    spark = rows.sparkSession
    needs_salting = n > int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    n_buckets = task_count(spark) if needs_salting else 1
    while n_buckets > 1:
        salt = f"pmod(xxhash64({quote_all(rows.columns)}), {n_buckets})"
        rows = rank_and_limit(rows, f"{quote_all(keys)}, {salt}").drop("rank")
        n_buckets //= _FAN_IN
    return rank_and_limit(rows, quote_all(keys))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by ``order`` descending with nulls last."""
    descending_order = ", ".join(f"{quote(name)} DESC NULLS LAST" for name in order)
    return top_per_group(rows, keys, descending_order, 1).drop("rank")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Add ``running_<count>`` (up to and including the row) and ``total_<count>`` per group.

    Keys must not be null, and rows must be unique on ``keys`` and ``order`` combined.
    """
    ranges = rows.repartitionByRange(*keys, order)
    ranges = materialize(ranges.selectExpr("*", "spark_partition_id() AS _range"))
    range_keys = [*keys, "_range"]
    group = f"PARTITION BY {quote_all(keys)}"
    preceding = {
        f"_before_{c}": f"sum({c}) OVER ({group} ORDER BY _range) - {c}" for c in counts
    }
    totals = {f"total_{c}": f"sum({c}) OVER ({group})" for c in counts}
    range_sums = sum_by(ranges.select(*range_keys, *counts), range_keys)
    offsets = range_sums.selectExpr(*range_keys, *alias_all(preceding | totals))
    running_window = (
        f"OVER ({group}, _range ORDER BY {quote(order)} ROWS UNBOUNDED PRECEDING)"
    )
    running = {
        f"running_{c}": f"_before_{c} + sum({c}) {running_window}" for c in counts
    }
    return ranges.join(offsets, range_keys).selectExpr(
        *rows.columns, *alias_all(running), *totals
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute named quantiles per group, interpolated linearly at zero-based position (n - 1) * p.

    The first pass brackets each quantile using a sketch with bounded rank error. The second counts
    the rows on either side of each bracket, so only the few values inside it need sorting.
    """
    values = rows.selectExpr(*keys, f"{quote(value_col)} AS _value").filter(
        "_value IS NOT NULL"
    )
    margins = -2 / accuracy, 2 / accuracy
    bounds = (
        min(max(p + margin, 0.0), 1.0)
        for p in probabilities.values()
        for margin in margins
    )
    sketch = f"percentile_approx(_value, array({', '.join(map(literal, bounds))}), {accuracy})"
    brackets = materialize(aggregate(values, keys, _ends=sketch))

    side = (
        "int(_value > _ends[2 * _which + 1]) - int(_value < _ends[2 * _which]) AS _side"
    )
    bucketed = (
        lookup_join(values, brackets, keys, "inner", spread_by=["_value"])
        .selectExpr("*", f"explode(sequence(0, {len(probabilities) - 1})) AS _which")
        .selectExpr("*", side, "if(_side = 0, _value, NULL) AS _inside")
    )
    # Keep the nearest value on each side of the bracket, since interpolation may need it.
    nearest = "if(_side < 0, max(_value), min(_value))"
    bins = aggregate(
        bucketed, [*keys, "_which", "_side", "_inside"], _n="count(*)", _value=nearest
    )
    window = f"PARTITION BY {quote_all(keys)}, _which"
    ranked = bins.repartition(*keys).selectExpr(
        "*",
        f"sum(_n) OVER ({window} ORDER BY _value) AS _rank",
        f"sum(_n) OVER ({window}) AS _total",
    )
    quantile_exprs = {}
    for index, (name, probability) in enumerate(probabilities.items()):
        position = f"(_total - 1) * {literal(float(probability))}"
        lower = (
            f"min(_value) FILTER (WHERE _which = {index} AND _rank > floor({position}))"
        )
        upper = (
            f"min(_value) FILTER (WHERE _which = {index} AND _rank > ceil({position}))"
        )
        quantile_exprs[name] = f"{lower} + max({position} % 1) * ({upper} - {lower})"
    return aggregate(ranked, keys, **quantile_exprs)
