"""Estimate the stability of feature screening with a Poisson bootstrap.

Each resample gives every vlogger a Poisson(1) weight, seeded by a hash of their id. No rows are
duplicated or shuffled, all resamples are computed in one pass, and the weights are deterministic
regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitlens.functions.sql import quote
from traitlens.functions.values import count_missing
from traitlens.models.moments import to_numpy_matrix, reduce_batches
from traitlens.models.selection import (
    collect_complete_case_moments,
    get_retained_features,
    prune,
    target_correlations,
)
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.runtime.literals import create_small_dataframe

_SCHEMA = "trait string, feature string, r double, std_error double, pass_share double"

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

# A resampled column is constant if its variance is below this fraction of its mean square.
_ZERO_VARIANCE_TOLERANCE = 1e-10

# Each resample sums 1, x, x², y, y² and xy.
_N_SUMS = 6


def bootstrap_screening(
    df: DataFrame, spec: ModelSpec = TRAIT_SPEC, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return r, its standard error and the screening pass rate per trait and unpruned feature."""
    moments = collect_complete_case_moments(df, spec)
    features = get_retained_features(prune(moments.features, spec.cutoff))
    centres = [
        moments.by_trait[trait].select([*features, target]).mean
        for trait, target in spec.targets.items()
    ]
    seeded_rows = df.filter(
        f"{spec.rated} AND {count_missing(spec.features)} = 0"
    ).selectExpr(
        f"xxhash64({seed}, {quote(spec.key)})",
        *map(quote, [*features, *spec.targets.values()]),
    )
    initial_sums = np.zeros((len(centres), resamples, _N_SUMS, len(features)))
    sums = reduce_batches(
        seeded_rows, partial(_weighted_sums, centres, resamples), np.add, initial_sums
    )

    results = []
    for (trait, target), trait_sums in zip(spec.targets.items(), sums, strict=True):
        observed = target_correlations(moments.by_trait[trait], target, features)
        for (feature, r), resampled_r in zip(
            observed.items(), _correlations(trait_sums).T, strict=True
        ):
            valid_r = resampled_r[~np.isnan(resampled_r)]
            std_error = valid_r.std(ddof=1) if len(valid_r) > 1 else math.nan
            pass_rate = np.count_nonzero(np.abs(valid_r) >= spec.threshold) / resamples
            stats = (math.nan, math.nan) if math.isnan(r) else (std_error, pass_rate)
            results.append((trait, feature, r, *stats))
    return create_small_dataframe(df.sparkSession, results, _SCHEMA)


def poisson_weights(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Draw Poisson(1) weights per row and resample, using one SplitMix64 stream per 64-bit seed."""
    steps = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = seeds.astype(np.uint64)[:, None] + steps
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = (bits ^ (bits >> np.uint64(31))) / 2.0**64
    return np.searchsorted(_POISSON_CDF, uniform).astype(float)


def _weighted_sums(
    centres: Sequence[np.ndarray], resamples: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Reduce (seed, features, scores) rows to sums by trait, resample, statistic and feature."""
    weights = poisson_weights(batch.column(0).to_numpy(), resamples)
    features, scores = np.hsplit(to_numpy_matrix(batch.columns[1:]), [-len(centres)])
    sums = []
    for score, centre in zip(scores.T, centres, strict=True):
        has_score = ~np.isnan(score)
        x, y = np.broadcast_arrays(
            features[has_score] - centre[:-1], score[has_score, None] - centre[-1]
        )
        terms = np.stack([np.ones_like(x), x, x * x, y, y * y, x * y], axis=1)
        sums.append(np.tensordot(weights[has_score], terms, axes=(0, 0)))
    return np.array(sums)


def _correlations(sums: np.ndarray) -> np.ndarray:
    """Return Pearson's r per resample and feature, or NaN where either variable is constant."""
    n, x, xx, y, yy, xy = np.moveaxis(sums, 1, 0)
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    is_defined = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * xx) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * yy
    )
    return (n * xy - x * y) / np.sqrt(
        np.where(is_defined, scaled_var_x * scaled_var_y, np.nan)
    )
