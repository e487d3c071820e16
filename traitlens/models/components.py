"""Principal component analysis (PCA) of standardised features, computed from their moments."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, quote
from traitlens.models.moments import Moments
from traitlens.runtime.batches import as_lists, to_numpy_matrix
from traitlens.runtime.literals import create_small_dataframe

_LOADING_SCHEMA = """
    component int, feature string, loading double, mean double, sd double, variance_share double
"""

# Values within these tolerances count as equal, so floating-point error can't change the result.
_LOADING_TOLERANCE = 1e-9
_VARIANCE_RATIO_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Components:
    """A fitted PCA: feature means, sample standard deviations and loadings.

    ``loadings`` has one column per component.
    """

    features: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the values needed to project new rows."""
        rows = [
            (component, *feature, variance_ratio)
            for component, (loadings, variance_ratio) in enumerate(
                zip(self.loadings.T, self.variance_shares), 1
            )
            for feature in zip(
                self.features, loadings, self.means, self.deviations, strict=True
            )
        ]
        return create_small_dataframe(spark, rows, _LOADING_SCHEMA)

    def scores(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's ``score`` per ``component``, and the component's ``variance_share``."""

        @F.arrow_udf("array<double>")
        def project(*features: pa.Array) -> pa.Array:
            return as_lists(
                (to_numpy_matrix(features) - self.means)
                / self.deviations
                @ self.loadings
            )

        empty_array = F.array().cast("array<double>")
        scores = project(*map(quote, self.features)) if self.features else empty_array
        variance_ratios = f"array({', '.join(map(literal, self.variance_shares))})"
        return df.select(key, F.posexplode(scores).alias("place", "score")).selectExpr(
            key,
            "place + 1 AS component",
            "score",
            f"double({variance_ratios}[place]) AS variance_share",
        )


def principal_components(moments: Moments, min_variance_ratio: float) -> Components:
    """Return the fewest components that explain at least ``min_variance_ratio`` of the variance.

    Constant features are dropped. Each component's sign is chosen so that its largest-magnitude
    loading is positive, with ties going to the first feature.
    """
    moments = moments.select(
        [name for name, varies in zip(moments.columns, moments.varies) if varies]
    )
    if not moments.columns:
        return Components(
            (), moments.mean, moments.deviation, np.empty((0, 0)), np.empty(0)
        )
    variances, axes = np.linalg.eigh(moments.correlation())
    variance_ratios = variances[::-1] / variances.sum()
    n_components = (
        np.searchsorted(
            np.cumsum(variance_ratios), min_variance_ratio - _VARIANCE_RATIO_TOLERANCE
        )
        + 1
    )
    axes = axes[:, ::-1][:, :n_components]
    max_loading_idx = (
        np.abs(axes) >= np.abs(axes).max(axis=0) - _LOADING_TOLERANCE
    ).argmax(axis=0)
    loadings = axes * np.sign(axes[max_loading_idx, np.arange(axes.shape[1])])
    deviations = moments.deviation * np.sqrt(moments.n / (moments.n - 1))
    return Components(
        moments.columns,
        moments.mean,
        deviations,
        loadings,
        variance_ratios[:n_components],
    )
