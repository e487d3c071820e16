"""Aggregate DataFrames and reshape them between wide and long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all, quote, stack

_PIVOT_MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute each named aggregate expression."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_all(agg_exprs)))


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sum_exprs = {
        name: f"sum({quote(name)})" for name in rows.columns if name not in keys
    }
    return aggregate(rows, keys, **sum_exprs)


def distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a categorical column, for pivoting.

    Like Spark's pivot, raises an error if there are more than ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get(_PIVOT_MAX_VALUES_SETTING))
    values = df.select(column).dropna().distinct().take(limit + 1)
    if len(values) > limit:
        raise ValueError(
            f"{column} has over {limit} values; raise {_PIVOT_MAX_VALUES_SETTING} for that"
        )
    return sorted(value for (value,) in values)


def column_range(df: DataFrame, first: str | int, last: str | int) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive. Integer bounds are 1-based."""
    names = df.columns
    start, end = (
        names.index(col) + 1 if isinstance(col, str) else col for col in (first, last)
    )
    if not 1 <= start <= end <= len(names):
        raise ValueError(f"no columns from {first!r} to {last!r} in {names}")
    return names[start - 1 : end]


def pivot_longer(
    df: DataFrame,
    id_exprs: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    names_to: str,
    values_to: str = "value",
) -> DataFrame:
    """Unpivot numeric columns to one row per input row and column, keeping nulls.

    ``columns`` may be a mapping from the labels written to ``names_to`` to their source columns.
    """
    labelled = (
        columns.items() if isinstance(columns, Mapping) else ((c, c) for c in columns)
    )
    stack_rows = [
        {names_to: literal(label), values_to: f"double({quote(column)})"}
        for label, column in labelled
    ]
    return df.selectExpr(*id_exprs, stack(stack_rows))


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    names: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per name. Input must be unique by key and name.

    Missing values are set to ``fill``, which defaults to null.
    """
    agg_exprs = {}
    for name in names:
        value = f"max({quote(values_from)}) FILTER (WHERE {quote(names_from)} = {literal(name)})"
        agg_exprs[name] = f"coalesce({value}, {literal(fill)})"
    return aggregate(df, keys, **agg_exprs)
