"""Feature selection: prune highly correlated features, then screen the rest for each trait."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from traitlens.models.linear import (
    INTERCEPT,
    ROUNDING_TOLERANCE,
    has_residual_variance,
    cholesky_step,
)
from traitlens.models.moments import Key, Moments, RowSet, collect_moments
from traitlens.models.spec import ModelSpec

PRUNING_RESULT_SCHEMA = (
    "feature string, status string, drop_round int, partner string, r double"
)

# Values within these tolerances are treated as equal, so floating-point error cannot break ties.
CORRELATION_TOLERANCE = 1e-9
AIC_TOLERANCE = 1e-6


class CompleteCaseMoments(NamedTuple):
    """The moments of the training rows with no missing features, overall and per scored trait."""

    features: Moments
    by_trait: dict[str, Moments]


class PruningResult(NamedTuple):
    """A feature's status: ``kept``, ``constant``, or ``dropped`` as correlated with ``partner``."""

    feature: str
    status: str
    drop_round: int | None = None
    partner: str | None = None
    r: float | None = None


class ForwardStep(NamedTuple):
    """The term added by one forward selection step, with the resulting RSS and AIC."""

    feature: str
    rss: float
    aic: float


@dataclass(frozen=True)
class FeatureSelection:
    """The pruning results and each trait's selected features with their target correlations."""

    verdicts: list[PruningResult]
    passed: dict[str, dict[str, float]]


def collect_complete_case_moments(
    df: DataFrame, spec: ModelSpec
) -> CompleteCaseMoments:
    """Compute the complete-case moments needed for feature selection in one pass."""
    return collect_complete_case_moments_by(df, spec, {"all": "true"})["all"]


def collect_complete_case_moments_by(
    df: DataFrame, spec: ModelSpec, subsets: Mapping[Key, str]
) -> dict[Key, CompleteCaseMoments]:
    """Compute complete-case moments for several subsets, given as SQL predicates, in one pass."""
    row_sets = {}
    for subset, condition in subsets.items():
        predicate = f"{spec.rated} AND ({condition})"
        row_sets[subset, None] = RowSet(spec.features, predicate)
        for trait, target in spec.targets.items():
            row_sets[subset, trait] = RowSet([*spec.features, target], predicate)
    moments = collect_moments(df, row_sets)
    return {
        subset: CompleteCaseMoments(
            moments[subset, None], {t: moments[subset, t] for t in spec.targets}
        )
        for subset in subsets
    }


def select_features(moments: CompleteCaseMoments, spec: ModelSpec) -> FeatureSelection:
    """Prune once, then screen the remaining features for each trait."""
    results = prune(moments.features, spec.cutoff)
    selected = {
        trait: screen_features(
            moments.by_trait[trait],
            target,
            get_retained_features(results),
            spec.threshold,
        )
        for trait, target in spec.targets.items()
    }
    return FeatureSelection(results, selected)


def prune(moments: Moments, cutoff: float) -> list[PruningResult]:
    """Drop features one at a time until no absolute correlation exceeds the cutoff (Kuhn 2008).

    Each round takes the most correlated pair and drops the feature with the higher mean absolute
    correlation with the remaining features. Ties are broken by column order: the first pair is
    chosen, and its later feature is dropped.
    """
    names = moments.columns
    corr = moments.correlation()
    results = [
        PruningResult(n, "kept" if v else "constant")
        for n, v in zip(names, moments.varies)
    ]
    remaining = np.flatnonzero(moments.varies).tolist()
    for drop_round in range(1, len(remaining)):
        abs_corr = np.abs(corr[np.ix_(remaining, remaining)])
        left, right = np.triu_indices(len(remaining), 1)
        pair_corr = abs_corr[left, right]
        if pair_corr.max() <= cutoff:
            break
        pair_index = np.argmax(pair_corr >= pair_corr.max() - CORRELATION_TOLERANCE)
        mean_abs_corr = (abs_corr.sum(axis=1) - 1) / (len(remaining) - 1)
        keep_index = left[pair_index]
        drop_index = right[pair_index]
        if (
            mean_abs_corr[keep_index]
            > mean_abs_corr[drop_index] + CORRELATION_TOLERANCE
        ):
            keep_index, drop_index = drop_index, keep_index
        partner = remaining[keep_index]
        dropped = remaining.pop(drop_index)
        partner_corr = float(corr[dropped, partner])
        results[dropped] = PruningResult(
            names[dropped], "dropped", drop_round, names[partner], partner_corr
        )
    return results


def get_retained_features(results: Sequence[PruningResult]) -> list[str]:
    """Return the features retained after pruning, in column order."""
    return [result.feature for result in results if result.status == "kept"]


def target_correlations(
    moments: Moments, target: str, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's Pearson correlation with the target, or NaN where undefined."""
    corr = moments.select([*features, target]).correlation()[-1, :-1]
    return dict(zip(features, corr.tolist(), strict=True))


def screen_features(
    moments: Moments, target: str, features: Sequence[str], threshold: float
) -> dict[str, float]:
    """Return the target correlation r of each feature for which abs(r) >= ``threshold``."""
    correlations = target_correlations(moments, target, features)
    return {feature: r for feature, r in correlations.items() if abs(r) >= threshold}


def run_forward_selection(
    moments: Moments, target: str, features: Sequence[str]
) -> list[ForwardStep]:
    """Start from the intercept-only model and repeatedly add the feature that lowers AIC most.

    Ties are broken in favour of the earlier feature. Returns no steps for a constant target.
    """
    moments = moments.select([*features, target])
    if not moments.varies[-1]:
        return []

    def evaluate_step(feature: str, scatter: np.ndarray, n_terms: int) -> ForwardStep:
        rss = float(scatter[-1, -1])
        if rss <= ROUNDING_TOLERANCE * moments.scatter[-1, -1] or n_terms >= moments.n:
            return ForwardStep(feature, 0.0, -math.inf)
        return ForwardStep(
            feature, rss, moments.n * math.log(rss / moments.n) + 2 * n_terms
        )

    residual_scatter = moments.scatter
    steps = [evaluate_step(INTERCEPT, residual_scatter, 1)]
    while True:
        indices = np.flatnonzero(has_residual_variance(moments, residual_scatter)[:-1])
        scatter_by_feature = {
            features[index]: cholesky_step(residual_scatter, index)[1]
            for index in indices
        }
        candidate_steps = [
            evaluate_step(feature, scatter, len(steps) + 1)
            for feature, scatter in scatter_by_feature.items()
        ]
        min_aic = min(
            (candidate.aic for candidate in candidate_steps), default=math.inf
        )
        if min_aic >= steps[-1].aic:
            return steps
        steps.append(
            next(
                candidate
                for candidate in candidate_steps
                if candidate.aic <= min_aic + AIC_TOLERANCE
            )
        )
        residual_scatter = scatter_by_feature[steps[-1].feature]
