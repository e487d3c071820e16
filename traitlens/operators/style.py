"""Linguistic style features: usage of a pair of terms and of stop words.

Features are computed in two steps. *Count expressions* aggregate tokens and are additive across
files and batches; *feature expressions* convert the counts to shares.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from traitlens.functions.sql import alias_all, is_in
from traitlens.functions.values import share_of_total
from traitlens.operators.reshape import aggregate
from traitlens.operators.words import join_words, tokenize
from traitlens.schema import ID

# Maps each of two labels to the lowercase words it matches.
TermPair = Mapping[str, Sequence[str]]

PRONOUNS: TermPair = {"i": ["i"], "you": ["you"]}


def term_count_exprs(terms: TermPair = PRONOUNS) -> dict[str, str]:
    """Return the token aggregate expressions for ``n_tokens`` and ``sum_<label>``."""
    exprs = {
        f"sum_{label}": f"count_if({is_in('word', words)})"
        for label, words in terms.items()
    }
    return {"n_tokens": "count(word)"} | exprs


def style_count_exprs(terms: TermPair = PRONOUNS) -> dict[str, str]:
    """Return the term count expressions plus ``n_stop``, which requires an ``is_stop`` column."""
    return term_count_exprs(terms) | {"n_stop": "count_if(is_stop)"}


def term_feature_exprs(terms: TermPair = PRONOUNS) -> dict[str, str]:
    """Return expressions for each term's count and share, followed by ``prop_<second>_<first>``.

    That ratio is the first term's share of the combined count. All are null if there are no tokens.
    """
    first, second = terms
    exprs = {}
    for label in terms:
        exprs[f"sum_{label}"] = f"sum_{label}"
        exprs[f"prop_{label}"] = f"sum_{label} / n_tokens"
    exprs[f"prop_{second}_{first}"] = share_of_total(f"sum_{first}", f"sum_{second}")
    return {name: f"if(n_tokens > 0, {expr}, NULL)" for name, expr in exprs.items()}


def style_feature_exprs(terms: TermPair = PRONOUNS) -> dict[str, str]:
    """Return the term feature expressions plus ``prop_sw``, the stop-word share (null if zero)."""
    return term_feature_exprs(terms) | {
        "prop_sw": "if(n_stop > 0, n_stop / n_tokens, NULL)"
    }


def term_usage(
    corpus: DataFrame, key: str = ID, terms: TermPair = PRONOUNS
) -> DataFrame:
    """Compute term features for each key with at least one token."""
    counts = aggregate(tokenize(corpus), [key], **term_count_exprs(terms))
    return counts.selectExpr(key, *alias_all(term_feature_exprs(terms)))


def style_profile(
    corpus: DataFrame, stop_words: DataFrame, key: str = ID, terms: TermPair = PRONOUNS
) -> DataFrame:
    """Compute ``n_tokens``, ``n_stop`` and style features for each key with at least one token."""
    stop_flags = (
        stop_words.select("word").distinct().selectExpr("word", "true AS is_stop")
    )
    tokens = join_words(tokenize(corpus), stop_flags, "left")
    counts = aggregate(tokens, [key], **style_count_exprs(terms))
    return counts.selectExpr(
        key, "n_tokens", "n_stop", *alias_all(style_feature_exprs(terms))
    )
