"""Predict traits from word counts alone, following Laver, Benoit and Garry (2003).

A word's effect is the centred mean score of its speakers, a speaker's effect is the mean effect of
their words, and a linear regression per trait maps speaker effects to scores. Words are weighted by
the square root of their count, so that frequent words and high-volume speakers don't dominate.

A model is one distributed table: a row per word with a weight column per score, plus a row with a
null word that holds the intercepts. Word counts have the columns key, ``word`` and ``n``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from traitlens.functions.sql import literal, alias_all
from traitlens.models.linear import fit
from traitlens.models.moments import RowSet, collect_moments
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.operators.joins import lookup_join
from traitlens.operators.reshape import aggregate
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize
from traitlens.schema import NEUTRAL_SCORE

# Prior weights that shrink word and speaker effects towards zero.
_WORD_PRIOR = 100
_SPEAKER_PRIOR = 50


def fit_word_model(
    counts: DataFrame, scores: DataFrame, spec: ModelSpec = TRAIT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Fit a word model on every score in ``scores``, which has one row per key.

    Returns the model and its predictions for all speakers in ``counts``, which is read twice.
    Traits with no scores fall back to the neutral score.
    """
    word_effects = _compute_word_effects(counts, scores, spec)
    speaker_effects = materialize(_compute_speaker_effects(counts, word_effects, spec))
    row_sets = {
        score: RowSet([f"leaning_{score}", score]) for score in spec.targets.values()
    }
    intercepts, slopes = {}, {}
    for score, moments in collect_moments(
        speaker_effects.join(scores, spec.key), row_sets
    ).items():
        regression = fit(moments, score, [f"leaning_{score}"])
        intercepts[score] = regression.intercept if regression else NEUTRAL_SCORE
        slopes[score] = (
            regression.slopes[0] if regression and regression.estimated else 0.0
        )

    weight_exprs = {
        score: f"{literal(slope)} * {score}" for score, slope in slopes.items()
    }
    weights = word_effects.selectExpr("word", *alias_all(weight_exprs))
    intercept_row = [(None, *intercepts.values())]
    model = create_small_dataframe(
        counts.sparkSession, intercept_row, weights.schema.toDDL()
    ).union(weights)
    return model, _predict(speaker_effects, intercepts, slopes, spec)


def predict_from_words(
    counts: DataFrame, model: DataFrame, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return a finite ``predicted_<score>`` per speaker and trait. Unknown words are neutral."""
    intercepts = model.filter("word IS NULL").drop("word").first().asDict()
    speaker_effects = _compute_speaker_effects(counts, model, spec)
    return _predict(speaker_effects, intercepts, dict.fromkeys(intercepts, 1.0), spec)


def _compute_word_effects(
    counts: DataFrame, scores: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Compute each word's weighted mean scores minus the overall means, shrunk towards zero."""
    targets = list(spec.targets.values())
    scored_counts = lookup_join(counts, scores, [spec.key], "inner", spread_by=["word"])
    agg_exprs = {}
    for score in targets:
        agg_exprs[f"use_{score}"] = f"sum(sqrt(n)) FILTER (WHERE {score} IS NOT NULL)"
        agg_exprs[f"sum_{score}"] = f"sum(sqrt(n) * {score})"
    sums = materialize(aggregate(scored_counts, ["word"], **agg_exprs))
    means = sums.selectExpr(
        *(f"sum(sum_{score}) / sum(use_{score})" for score in targets)
    ).first()
    effect_exprs = {
        score: f"(sum_{score} - {literal(mean)} * use_{score}) / (use_{score} + {_WORD_PRIOR})"
        for score, mean in zip(targets, means, strict=True)
    }
    return sums.selectExpr("word", *alias_all(effect_exprs))


def _compute_speaker_effects(
    counts: DataFrame, weights: DataFrame, spec: ModelSpec
) -> DataFrame:
    joined = lookup_join(counts, weights, ["word"], "left", spread_by=[spec.key])
    denominator = f"(sum(sqrt(n)) + {_SPEAKER_PRIOR})"
    effect_exprs = {
        f"leaning_{score}": f"coalesce(sum(sqrt(n) * {score}), 0D) / {denominator}"
        for score in spec.targets.values()
    }
    return aggregate(joined, [spec.key], **effect_exprs)


def _predict(
    speaker_effects: DataFrame,
    intercepts: Mapping[str, float],
    slopes: Mapping[str, float],
    spec: ModelSpec,
) -> DataFrame:
    prediction_exprs = {
        f"predicted_{score}": f"{literal(intercepts[score])} + {literal(slope)} * leaning_{score}"
        for score, slope in slopes.items()
    }
    return speaker_effects.selectExpr(spec.key, *alias_all(prediction_exprs))
