"""Profile and compare the numeric columns of a wide table, processing all columns in one pass."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from traitlens.functions.sql import NULL_DOUBLE, literal, is_in, quote, stack
from traitlens.functions.values import correlation
from traitlens.operators.joins import lookup_join
from traitlens.operators.ordering import with_running_totals
from traitlens.operators.reshape import aggregate, pivot_longer
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def describe_columns(df: DataFrame, group: str) -> DataFrame:
    """Profile each column by group: position, type, null count and, if numeric, range, mean, sd."""
    column_types = [(name, data_type) for name, data_type in df.dtypes if name != group]
    stack_rows = [
        {
            "position": literal(position),
            "is_null": f"{quote(name)} IS NULL",
            "value": (
                f"double({quote(name)})" if data_type in _NUMERIC_TYPES else NULL_DOUBLE
            ),
        }
        for position, (name, data_type) in enumerate(column_types, 1)
    ]
    agg_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(is_null)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "avg(value)",
        "sd": "if(count(value) > 1 AND min(value) = max(value), 0D, stddev_samp(value))",
    }
    profile = aggregate(
        df.selectExpr(group, stack(stack_rows)), [group, "position"], **agg_exprs
    )
    names, types = (
        ", ".join(map(literal, values)) for values in zip(*column_types, strict=True)
    )
    return profile.selectExpr(
        group,
        f"elt(position, {names}) AS column_name",
        "position",
        f"elt(position, {types}) AS data_type",
        *agg_exprs,
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate feature quantiles with mergeable sketches. Rank error is at most n / accuracy."""
    percents_expr = f"array({', '.join(map(literal, percents))})"
    fractions_expr = (
        f"array({', '.join(literal(percent / 100) for percent in percents)})"
    )
    quantiles = aggregate(
        pivot_longer(df, [], features, "feature"),
        ["feature"],
        n="count(value)",
        quantiles=f"percentile_approx(value, {fractions_expr}, {accuracy})",
    )
    filled = _fill_missing_counts(features, "feature", quantiles, counts=["n"])
    return filled.selectExpr(
        "*", f"posexplode({percents_expr}) AS (place, percent)"
    ).selectExpr("feature", "percent", "n", "get(quantiles, place) AS quantile")


def compare_group_means(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Compare groups 0 and 1 on each column: counts, means and Welch's t-statistic."""
    agg_exprs = {}
    for group_id in (0, 1):
        value = f"if({group} = {group_id}, value, NULL)"
        agg_exprs[f"n_{group_id}"] = f"count({value})"
        agg_exprs[f"mean_{group_id}"] = f"avg({value})"
        agg_exprs[f"variance_{group_id}"] = (
            f"if(min({value}) < max({value}), var_samp({value}), 0D)"
        )
    long_df = pivot_longer(df, [group], columns, "column_name")
    stats = aggregate(long_df, ["column_name"], **agg_exprs)
    t_value = "try_divide(mean_1 - mean_0, sqrt(variance_0 / n_0 + variance_1 / n_1))"
    return _fill_missing_counts(
        columns, "column_name", stats, counts=["n_0", "n_1"]
    ).selectExpr(
        "* EXCEPT (variance_0, variance_1)",
        f"if(least(n_0, n_1) > 1, {t_value}, NULL) AS t_value",
    )


def compute_train_test_shift(
    df: DataFrame, is_train: str, features: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Compare training and test rows on each feature: counts, means and the exact KS distance.

    Values are compared at ``decimals`` places so that floating-point error does not break ties.
    """
    long_df = pivot_longer(df, [f"{is_train} AS is_train"], features, "feature")
    rounded = long_df.filter("value IS NOT NULL").selectExpr(
        "*", f"round(value, {decimals}) AS level"
    )
    level_stats = aggregate(
        rounded,
        ["feature", "level"],
        train="count_if(is_train)",
        test="count_if(NOT is_train)",
        sum_train="sum(value) FILTER (WHERE is_train)",
        sum_test="sum(value) FILTER (WHERE NOT is_train)",
    )
    cdf_diff = (
        "try_divide(running_train, total_train) - try_divide(running_test, total_test)"
    )
    shift = aggregate(
        with_running_totals(level_stats, ["feature"], "level", ["train", "test"]),
        ["feature"],
        n_train="sum(train)",
        n_test="sum(test)",
        mean_train="try_divide(sum(sum_train), sum(train))",
        mean_test="try_divide(sum(sum_test), sum(test))",
        ks=f"max(abs({cdf_diff}))",
    )
    return _fill_missing_counts(
        features, "feature", shift, counts=["n_train", "n_test"]
    )


def value_and_rank_correlations(
    df: DataFrame, key: str, features: Sequence[str], targets: Mapping[str, str]
) -> DataFrame:
    """Compute pairwise-complete Pearson and Spearman correlations per ``feature`` and ``trait``."""
    paired_cols = {name: list(targets.values()) for name in features}
    paired_cols |= {name: list(features) for name in targets.values()}
    ranked = _pairwise_ranks(
        materialize(df.select(key, *paired_cols)), key, paired_cols
    )
    x_df = _select_indexed_ranks(ranked, key, features).toDF(
        key, "x_place", "x", "x_ranks"
    )
    y_df = _select_indexed_ranks(ranked, key, list(targets.values())).toDF(
        key, "y_place", "y", "y_ranks"
    )
    # Many-to-many join: each key has one row per feature on the left and per trait on the right.
    correlations = aggregate(
        x_df.join(y_df, key),
        ["x_place", "y_place"],
        n="count(*)",
        pearson=correlation("x", "y"),
        spearman=correlation("x_ranks[y_place]", "y_ranks[x_place]"),
    )
    pairs = [(*x, *y) for x, y in product(enumerate(features), enumerate(targets))]
    schema = "x_place int, feature string, y_place int, trait string"
    pairs_df = create_small_dataframe(df.sparkSession, pairs, schema)
    filled = pairs_df.join(correlations, ["x_place", "y_place"], "left").fillna(
        0, ["n"]
    )
    return filled.drop("x_place", "y_place")


def _select_indexed_ranks(
    ranked: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Select the values and ranks of the given columns, with their 0-based index in ``names``."""
    index_expr = (
        f"int(array_position(array({', '.join(map(literal, names))}), name)) - 1"
    )
    return ranked.filter(is_in("name", names)).selectExpr(
        key, index_expr, "value", "ranks"
    )


def _pairwise_ranks(
    df: DataFrame, key: str, paired_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per key and non-null column, with a mean rank per paired column in ``ranks``.

    A value's rank depends on which rows are also non-null in the paired column. Keeping a separate
    count per paired column yields all ranks from a single sort of the distinct values.
    """
    slots = [f"slot_{index}" for index in range(max(map(len, paired_cols.values())))]
    stack_rows = []
    for name, other_cols in paired_cols.items():
        not_null = {
            slot: f"{quote(other)} IS NOT NULL"
            for slot, other in zip(slots, other_cols)
        }
        fields = {"name": literal(name), "value": f"double({quote(name)})"}
        stack_rows.append(fields | dict.fromkeys(slots, "false") | not_null)
    long_df = df.selectExpr(key, stack(stack_rows)).filter("value IS NOT NULL")
    ties = aggregate(
        long_df, ["name", "value"], **{slot: f"count_if({slot})" for slot in slots}
    )
    mean_ranks = ", ".join(f"running_{slot} - ({slot} - 1) / 2" for slot in slots)
    ranks = with_running_totals(ties, ["name"], "value", slots)
    ranks = materialize(
        ranks.selectExpr("name", "value", f"array({mean_ranks}) AS ranks")
    )
    return lookup_join(
        long_df.drop(*slots), ranks, ["name", "value"], "inner", spread_by=[key]
    )


def _fill_missing_counts(
    names: Sequence[str], name_col: str, stats: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each name missing from ``stats``."""
    names_df = create_small_dataframe(
        stats.sparkSession, [(name,) for name in names], f"{name_col} string"
    )
    return names_df.join(stats, name_col, "left").fillna(0, list(counts))
