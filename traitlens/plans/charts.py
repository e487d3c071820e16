"""Jobs that produce data for trait-versus-feature charts, with one series per gender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from traitlens.models.spec import TRAIT_SPEC
from traitlens.operators import trends
from traitlens.plans.features import modelling_table
from traitlens.schema import ID, TRAITS

Pairs = Sequence[tuple[str, str]]

# Default (feature, trait) pairs to chart.
CHARTED_PAIRS: Pairs = (
    ("prop_sw", "Extr"),
    ("anger", "Open"),
    ("time_speaking", "Cons"),
    ("npos_to_npsng", "Agr"),
)

_SERIES = ("feature", "trait", "gender")


def gender_trend_lines(
    spark: SparkSession, data_dir: str, pairs: Pairs = CHARTED_PAIRS
) -> DataFrame:
    """Fit a linear regression of trait on feature for each chart and gender."""
    return trends.trend_lines(_load_chart_points(spark, data_dir, pairs), _SERIES)


def gender_trend_bands(
    spark: SparkSession,
    data_dir: str,
    pairs: Pairs = CHARTED_PAIRS,
    level: float = 0.95,
) -> DataFrame:
    """Compute the fitted values and confidence band of each trend line for plotting."""
    return trends.trend_bands(
        _load_chart_points(spark, data_dir, pairs), _SERIES, level=level
    )


def frequency_scatter(
    spark: SparkSession,
    data_dir: str,
    pairs: Pairs = CHARTED_PAIRS,
    x_cells: int = 50,
    y_cells: int = 4,
) -> DataFrame:
    """Count vloggers per grid cell, for charts with too many points to plot individually."""
    return trends.grid_counts(
        _load_chart_points(spark, data_dir, pairs), _SERIES, x_cells, y_cells
    )


def sample_scatter_points(
    spark: SparkSession,
    data_dir: str,
    pairs: Pairs = CHARTED_PAIRS,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of points for each chart and gender."""
    return trends.sample_points(
        _load_chart_points(spark, data_dir, pairs), _SERIES, ID, size, seed
    )


def _load_chart_points(spark: SparkSession, data_dir: str, pairs: Pairs) -> DataFrame:
    labelled_df = modelling_table(spark, data_dir).filter(TRAIT_SPEC.rated)
    return trends.chart_points(labelled_df, pairs, TRAITS, group="gender", key=ID)
