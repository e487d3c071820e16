"""Compute word-trait correlations and infer word polarities across the whole vocabulary.

The input is a table of word counts with the columns key, ``word`` and ``n``. It is read several
times, so callers should materialise it. Vocabularies remain distributed, and the joins handle
skew in both speakers and words.
"""

from pyspark.sql import DataFrame

from traitlens.functions.sql import literal, quote, stack
from traitlens.models.moments import RowSet, collect_moments
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.operators.joins import lookup_join
from traitlens.operators.reshape import aggregate
from traitlens.operators.words import join_words
from traitlens.runtime.storage import materialize
from traitlens.schema import ID

# Pseudo-count of neutral lexicon words that shrinks a speaker's tone towards zero.
_TONE_PRIOR = 5


def word_correlations(
    counts: DataFrame, scores: DataFrame, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Compute Pearson's r between each word's share of a speaker's tokens and each trait score.

    ``scores`` has one row per key. Speakers who never use a word are included with a share of 0,
    which adds nothing to any sum, so only observed speaker-word pairs are processed.
    """
    key = spec.key
    speakers = materialize(
        aggregate(counts, [key], n_tokens="sum(n)").join(scores, key)
    )
    moments = collect_moments(
        speakers, {t: RowSet([score]) for t, score in spec.targets.items()}
    )
    joined = lookup_join(counts, speakers, [key], "inner", spread_by=["word"])
    agg_exprs, trait_exprs = {}, []
    for index, (trait, target) in enumerate(spec.targets.items()):
        target_moments = moments[trait]
        share = f"if({quote(target)} IS NOT NULL, n / n_tokens, NULL)"
        agg_exprs[f"sums_{index}"] = f"""named_struct(
            'users', count({share}),
            'x', sum({share}),
            'xx', sum(pow({share}, 2)),
            'xy', sum({share} * ({quote(target)} - {literal(target_moments.mean[0])})),
            'varies', min({share}) < max({share}) OR count({share}) < {target_moments.n}
        )"""
        trait_exprs.append(
            {
                "trait": literal(trait),
                "sums": f"sums_{index}",
                "n_vloggers": f"{target_moments.n}L",
                "yy": literal(target_moments.scatter[0, 0]),
            }
        )
    r = "try_divide(sums.xy, sqrt(greatest(sums.xx - pow(sums.x, 2) / n_vloggers, 0D) * yy))"
    per_trait = aggregate(joined, ["word"], **agg_exprs).selectExpr(
        "word", stack(trait_exprs)
    )
    return per_trait.filter("sums.users > 0").selectExpr(
        "trait",
        "word",
        f"if(sums.varies, {r}, NULL) AS r",
        "sums.users AS n_users",
        "n_vloggers",
    )


def propose_polarities(
    counts: DataFrame, polarity: DataFrame, key: str = ID, z_threshold: float = 3.0
) -> DataFrame:
    """Propose a polarity for each out-of-lexicon word from the lexicon words its speakers use.

    A speaker's tone is the balance of their positive and negative tokens. A word's ``tone`` is its
    speakers' mean tone minus the corpus mean, and ``z_score`` is that value in standard errors.
    A proposal is ``confident`` when the absolute z-score is at least ``z_threshold``. Each speaker
    counts once per word, and words are related only through speakers, so no word pairs are built.
    """
    sign = "int(bool_or(sentiment = 'positive')) - int(bool_or(sentiment = 'negative'))"
    signed_counts = join_words(counts, aggregate(polarity, ["word"], sign=sign), "left")
    speakers = aggregate(
        signed_counts,
        [key],
        tone=f"sum(n * sign) / (sum(n * abs(sign)) + {_TONE_PRIOR})",
        n_words="count(*)",
    )
    speakers = materialize(speakers.filter("tone IS NOT NULL"))
    mean_tone = speakers.selectExpr("sum(tone * n_words) / sum(n_words)").first()[0]
    centred_tones = speakers.selectExpr(
        quote(key), f"tone - {literal(mean_tone)} AS lean"
    )
    unmatched_counts = join_words(counts, polarity.select("word"), "left_anti")
    word_stats = aggregate(
        lookup_join(
            unmatched_counts, centred_tones, [key], "inner", spread_by=["word"]
        ),
        ["word"],
        tone="avg(lean)",
        z_score="try_divide(sum(lean), sqrt(sum(lean * lean)))",
        n_vloggers="count(*)",
        n_tokens="sum(n)",
    )
    return word_stats.filter("tone <> 0").selectExpr(
        "word",
        "if(tone > 0, 'positive', 'negative') AS sentiment",
        f"abs(z_score) >= {literal(z_threshold)} AS confident",
        "* EXCEPT (word)",
    )
