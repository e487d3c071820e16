"""Derive perplexity thresholds from trusted text, by language and text length.

The upper threshold is a quantile of the perplexity of non-boilerplate words. It excludes the
end-of-text token, which is easy to predict and would bias short texts toward low perplexity. The
lower threshold is a quantile of the unigram perplexity, because under the full model every training
text, and any duplicate of one, would look too predictable.

To account for length, a mean over ``n`` words is assigned the *reliability* n / (n + 50). This is a
held-out text's weight in the quantiles. A text's threshold interpolates between its language's
quantile, weighted by the square root of the reliability, and the worst case: a perplexity of 1 for
the lower threshold, and that of an entirely out-of-vocabulary text for the upper. Short texts get
looser thresholds, but gibberish of any length is rejected unless trusted text scores similarly.
"""

from pyspark.sql import DataFrame

from traitlens.functions.sql import literal, stack
from traitlens.operators.reshape import aggregate

TAIL_FRACTION = 0.001
HALF_RELIABLE_WORDS = 50

# Minimum number of held-out texts beyond a quantile for it to be estimated empirically.
MIN_TAIL_TEXTS = 3

# Scores are rounded outwards into bins at this resolution to bound the rows sorted per language.
_STEPS_PER_NAT = 1_024

# Weights are scaled to integers up to this value so that their sums are exact in any order.
_FULL_WEIGHT = 2**20

# Fraction of non-boilerplate tokens, also used to prorate the end-of-text token.
_OWN_FRACTION_SQL = "(n_own / (n_words + 1))"


def language_quantiles(
    held_out: DataFrame, tail_share: float = TAIL_FRACTION
) -> DataFrame:
    """Compute the ``upper`` and ``lower`` quantiles of the held-out scores for each ``language``.

    Each input row must have its language's ``text_end`` alongside its scores.

    If there are too few texts to estimate a quantile, extrapolate from the most extreme one available.
    Each halving of the tail fraction adds the average increase per halving from 1/2 to 1/8.
    """
    nats = f"own_log_perplexity * n_own + {_OWN_FRACTION_SQL} * text_end"
    score_without_end = f"coalesce(try_divide({nats}, n_own - {_OWN_FRACTION_SQL}), 0)"
    # Negate the lower-tail scores so that both sides can be computed as upper quantiles.
    sides = [
        {"side": "1", "score": score_without_end, "n": "n_own"},
        {"side": "-1", "score": "-word_log_perplexity", "n": "n_words + 1"},
    ]
    binned = held_out.selectExpr("language", stack(sides)).selectExpr(
        "*", f"ceil(score * {_STEPS_PER_NAT}) / {_STEPS_PER_NAT} AS step"
    )
    weight = f"sum(1 + floor({_reliability_sql('n')} * {_FULL_WEIGHT}))"
    histogram = aggregate(
        binned, ["language", "side", "step"], n_texts="count(*)", weight=weight
    )

    window = "PARTITION BY language, side"
    tail = literal(float(tail_share))
    ranked = histogram.selectExpr(
        "*",
        f"sum(weight) OVER ({window} ORDER BY step) / sum(weight) OVER ({window}) AS rank",
        f"greatest(least({MIN_TAIL_TEXTS} / sum(n_texts) OVER ({window}), 0.25), {tail}) AS shown",
    )

    def quantile_sql(probability: str) -> str:
        return f"min(step) FILTER (WHERE rank >= {probability})"

    extrapolation = f"({quantile_sql('7 / 8')} - {quantile_sql('1 / 2')}) / 2 * log2(max(shown) / {tail})"
    limits = aggregate(
        ranked,
        ["language", "side"],
        at=f"{quantile_sql('1 - shown')} + {extrapolation}",
    )
    upper = "max(at) FILTER (WHERE side > 0)"
    lower = "-max(at) FILTER (WHERE side < 0)"
    return aggregate(limits, ["language"], upper=upper, lower=lower)


def with_limits(scores: DataFrame, order: int) -> DataFrame:
    """Add the per-text thresholds ``highest`` and ``lowest`` to scores joined with their quantiles.

    The out-of-vocabulary worst case allows for two kinds of predictable token: the end-of-text
    token, and the leading words of a boilerplate passage. Those words cost nothing but count as
    non-boilerplate until their full context lies within the passage.
    """
    n_zero_cost = f"{max(order - 2, 0)} * (1 - {_OWN_FRACTION_SQL})"
    n_unknown = f"greatest(n_own - 1 - {n_zero_cost}, 0)"
    worst_case = f"-({n_unknown} * unknown_word + text_end) / greatest(n_own, 1)"
    upper_with_end = "(upper - (upper + text_end) / (n_words + 1))"
    uncertainty = f"(1 - sqrt({_reliability_sql('n_own')}))"
    return scores.selectExpr(
        "*",
        f"{upper_with_end} + {uncertainty} * greatest({worst_case} - {upper_with_end}, 0) AS highest",
        f"lower * sqrt({_reliability_sql('n_words + 1')}) AS lowest",
    )


def _reliability_sql(n: str) -> str:
    return f"({n}) / ({n} + {HALF_RELIABLE_WORDS})"
