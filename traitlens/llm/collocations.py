"""Rank collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame

from traitlens.llm.phrase_counts import (
    BROADCAST_BYTES,
    MAX_WORDS,
    MIN_COUNT,
    find_frequent_phrases,
)
from traitlens.llm.staging import stage
from traitlens.operators.joins import lookup_join
from traitlens.operators.ordering import top_per_group
from traitlens.operators.reshape import aggregate

TOP_K = 2_000
SUBSUMPTION_PERCENT = 100

_SCORE_SCALE = 1_000


def mine_collocations(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP_K,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``top`` highest-scoring phrases for each language.

    Phrases have 2 to ``max_words`` words and occur at least ``min_count`` times. The output has
    ``lang``, ``rank`` (1-based) and the columns of ``score_phrases``. Phrases are ranked by score,
    then by count, both descending, and then in UTF-8 order.

    A null language is treated as ``und`` and a null text as empty. Texts are not truncated and rows
    are not deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    phrase_counts = find_frequent_phrases(
        documents, text, language, min_count, max_words, broadcast_bytes
    )
    scored = score_phrases(phrase_counts, subsumption_percent)
    ranked = top_per_group(scored, ["lang"], "score DESC, a DESC, phrase", top)
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def score_phrases(
    phrase_counts: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score the multi-word phrases in the output of ``find_frequent_phrases``.

    A ``phrase`` with count ``a`` is split into two parts with counts ``l`` and ``r``. Given ``n``
    total words in its language, its ``score`` is exactly floor(1000 * a * n / (l * r)).
    The lowest-scoring split is used, with ties going to the leftmost.

    A phrase is dropped if a longer phrase containing it has at least ``subsumption_percent``
    percent of its count.
    """
    phrases = phrase_counts.selectExpr("*", "split(phrase, ' ') AS words").filter(
        "size(words) > 1"
    )
    splits = phrases.join(
        _find_subsumed_phrases(phrases, subsumption_percent),
        ["lang", "phrase"],
        "left_anti",
    )
    splits = splits.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "* EXCEPT (words)",
        f"{_words(1, 'cut')} AS l_part",
        f"{_words('cut + 1', 'size(words)')} AS r_part",
    )
    for side in "lr":
        side_counts = phrase_counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"f AS {side}"
        )
        splits = lookup_join(
            stage(splits), side_counts, ["lang", f"{side}_part"], "inner", ["phrase"]
        )
    score_expr = (
        f"{_to_decimal('f')} * n * {_SCORE_SCALE} DIV ({_to_decimal('l')} * r) AS score"
    )
    min_scores = aggregate(
        splits, ["lang", "phrase", "f", "n"], at=f"min(({score_expr}, cut, l, r))"
    )
    return min_scores.selectExpr(
        "lang", "phrase", "f AS a", "at.l", "at.r", "n", "at.score"
    )


def _find_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Find phrases contained in a longer phrase with at least ``percent`` percent of their count.

    Only one-word extensions need checking, since longer extensions cannot be more frequent.
    """
    subphrase_exprs = ", ".join(_words(start, "size(words) - 1") for start in (1, 2))
    subphrases = phrases.selectExpr(
        "lang", f"explode(array({subphrase_exprs})) AS phrase", "f"
    )
    max_extension_counts = aggregate(subphrases, ["lang", "phrase"], longer="max(f)")
    joined = phrases.join(max_extension_counts, ["lang", "phrase"])
    return joined.filter(
        f"{_to_decimal('longer')} * 100 >= {_to_decimal('f')} * {percent}"
    )


def _words(start: str | int, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _to_decimal(count_expr: str) -> str:
    """Return SQL that casts a count to decimal, so that products are exact up to 38 digits."""
    return f"CAST({count_expr} AS decimal(19, 0))"
