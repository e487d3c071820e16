"""Data for trait-versus-feature scatter plots: trend lines, confidence bands, bins and samples."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.distributions import t_critical
from traitlens.functions.sql import literal, quote, quote_all, stack
from traitlens.operators.ordering import top_per_group
from traitlens.operators.reshape import aggregate
from traitlens.runtime.storage import materialize

# Keeps floating-point error from putting a value on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9


def chart_points(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    targets: Mapping[str, str],
    group: str,
    key: str,
) -> DataFrame:
    """Return one (``x``, ``y``) point per row and (feature, trait) pair where both are non-null.

    The group column is cast to string, with nulls replaced by ``NA``.
    """
    stack_rows = [
        {
            "feature": literal(feature),
            "trait": literal(trait),
            "x": f"double({quote(feature)})",
            "y": f"double({quote(targets[trait])})",
        }
        for feature, trait in pairs
    ]
    points = df.selectExpr(
        stack(stack_rows), f"coalesce(string({group}), 'NA') AS {group}", key
    )
    valid_points = points.filter("x IS NOT NULL AND y IS NOT NULL")
    return valid_points.select("feature", "trait", group, key, "x", "y")


def trend_lines(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each series' point count, x range and least-squares fit (null if x is constant)."""
    return _fit_lines(points, group_cols).select(
        *group_cols, "n", "x_min", "x_max", "slope", "intercept"
    )


def trend_bands(
    points: DataFrame, group_cols: Sequence[str], steps: int = 80, level: float = 0.95
) -> DataFrame:
    """Evaluate each line and the confidence band of its fitted mean at evenly spaced x values.

    The band is null for a line fitted to fewer than three points.
    """

    @F.arrow_udf("double")
    def critical_t(sample_sizes: pa.Array) -> pa.Array:
        values = [
            t_critical(level, n - 2) if n > 2 else None
            for n in sample_sizes.to_pylist()
        ]
        return pa.array(values, pa.float64())

    lines = (
        _fit_lines(points, group_cols)
        .filter("slope IS NOT NULL")
        .withColumn("t", critical_t("n"))
    )
    exploded = lines.selectExpr("*", f"explode(sequence(0, {steps - 1})) AS step")
    x_grid = exploded.selectExpr(
        "*", f"x_min + step * (x_max - x_min) / {steps - 1} AS x"
    )
    error_variance = "try_divide(greatest(syy - slope * sxy, 0D), n - 2)"
    fitted = x_grid.selectExpr(
        "*",
        "intercept + slope * x AS fit",
        f"t * sqrt({error_variance} * (1 / n + pow(x - x_mean, 2) / sxx)) AS margin",
    )
    return fitted.selectExpr(
        *group_cols,
        "step",
        "x",
        "fit",
        "fit - margin AS band_low",
        "fit + margin AS band_high",
    )


def grid_counts(
    points: DataFrame, group_cols: Sequence[str], x_cells: int, y_cells: int
) -> DataFrame:
    """Count each series' points per bin, with ``x_cells`` and ``y_cells`` bins per axis unit."""
    eps = literal(_EDGE_TOLERANCE)
    binned = points.selectExpr(
        *group_cols,
        f"floor({x_cells} * x + {eps}) AS x_bin",
        f"floor({y_cells} * y + {eps}) AS y_bin",
    )
    return aggregate(binned, binned.columns, n="count(*)")


def sample_points(
    points: DataFrame, group_cols: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample each series uniformly without replacement, adding its full size as ``n_group``.

    The points with the smallest hashes are selected, so the sample is deterministic for a seed.
    """
    group_cols = list(group_cols)
    points = materialize(points)
    hashed = points.selectExpr(
        "*", f"xxhash64({seed}, {quote_all([*group_cols, key])}) AS lot"
    )
    sampled = top_per_group(hashed, group_cols, f"lot, {quote(key)}", size).drop(
        "lot", "rank"
    )
    return sampled.join(aggregate(points, group_cols, n_group="count(*)"), group_cols)


def _fit_lines(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    stats = aggregate(
        points,
        group_cols,
        n="count(*)",
        x_min="min(x)",
        x_max="max(x)",
        x_mean="avg(x)",
        y_mean="avg(y)",
        sxx="regr_sxx(y, x)",
        sxy="regr_sxy(y, x)",
        syy="regr_syy(y, x)",
    )
    with_slope = stats.selectExpr(
        "*", "if(x_min < x_max, try_divide(sxy, sxx), NULL) AS slope"
    )
    return with_slope.selectExpr("*", "y_mean - slope * x_mean AS intercept")
