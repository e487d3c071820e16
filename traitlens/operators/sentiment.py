"""Lexicon-based emotion, polarity and valence features.

Each non-stop-word token produces one *hit* per combination of its rows in the emotion lexicon
and its rows in the polarity lexicon; a lexicon that lacks the word contributes the tag ``'0'``.
A negative word with three emotions thus counts as three negative hits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from traitlens.functions.sql import literal, alias_all, quote, unused_names
from traitlens.operators.lexicons import NO_TAG, WordLists, union_word_lists
from traitlens.operators.ordering import top_per_group
from traitlens.operators.reshape import aggregate, distinct_values, pivot_wider
from traitlens.operators.words import drop_stop_words, join_words, tokenize
from traitlens.schema import EMOTIONS, ID

# Emotion categories to use as features, or a mapping from feature name to category.
Emotions = Sequence[str] | Mapping[str, str]

# Polarity features derived from n_negative and n_positive. Null if both counts are 0.
POLARITY_COLUMNS = {
    "num_neg": "if(n_negative + n_positive > 0, n_negative, NULL)",
    "num_pos": "if(n_negative + n_positive > 0, n_positive, NULL)",
    "npos_to_npsng": "try_divide(n_positive, n_negative + n_positive)",
    "prop_negative": "try_divide(n_negative, n_negative + n_positive)",
    "prop_positive": "try_divide(n_positive, n_negative + n_positive)",
}


def get_emotion_categories(lexicon: DataFrame) -> list[str]:
    """Return an emotion lexicon's categories in code-point order, excluding ``NO_TAG``."""
    return [
        category
        for category in distinct_values(lexicon, "sentiment")
        if category != NO_TAG
    ]


def build_word_weights(lexicons: WordLists, emotions: Emotions = EMOTIONS) -> DataFrame:
    """Build a lookup table with each word's ``is_stop`` flag and its hit counts per token.

    Precomputing the combinations per word lets a single join serve all features without
    fanning out the token rows.
    """

    def count_expr(source: str, tag: str | None = None) -> str:
        tag_filter = "true" if tag is None else f"tag = {literal(tag)}"
        return f"count_if(source = '{source}' AND {tag_filter})"

    tags = (
        emotions if isinstance(emotions, Mapping) else {name: name for name in emotions}
    )
    emotion_factor = f"greatest({count_expr('emotion')}, 1)"
    polarity_factor = f"greatest({count_expr('polarity')}, 1)"
    hit_exprs = {
        "n_hits": f"{emotion_factor} * {polarity_factor}",
        "n_negative": f"{emotion_factor} * {count_expr('polarity', 'negative')}",
        "n_positive": f"{emotion_factor} * {count_expr('polarity', 'positive')}",
        **{
            f"hits_{e}": f"{count_expr('emotion', tags[e])} * {polarity_factor}"
            for e in emotions
        },
    }
    is_stop = f"{count_expr('stop')} > 0"
    weight_exprs = {
        name: f"if({is_stop}, 0, {count})" for name, count in hit_exprs.items()
    }
    entries = union_word_lists(
        stop=lexicons.stop_words, emotion=lexicons.emotion, polarity=lexicons.polarity
    )
    return aggregate(entries, ["word"], is_stop=is_stop, **weight_exprs)


def hit_count_exprs(emotions: Emotions = EMOTIONS) -> dict[str, str]:
    """Return aggregates over tokens joined to ``build_word_weights``, additive across batches."""
    names = [
        "n_hits",
        "n_negative",
        "n_positive",
        *(f"hits_{emotion}" for emotion in emotions),
    ]
    return {name: f"sum({quote(name)})" for name in names}


def emotion_share_exprs(emotions: Emotions = EMOTIONS) -> dict[str, str]:
    """Return emotion share expressions. Hits with no emotion count, so shares may sum below 1."""
    return {
        emotion: f"try_divide({quote('hits_' + emotion)}, n_hits)"
        for emotion in emotions
    }


def aggregate_hit_counts(
    corpus: DataFrame, weights: DataFrame, key: str = ID, emotions: Emotions = EMOTIONS
) -> DataFrame:
    """Aggregate hit counts for each key with at least one hit."""
    hits = join_words(tokenize(corpus), weights.filter("n_hits > 0"))
    return aggregate(hits, [key], **hit_count_exprs(emotions))


def emotion_profile(
    corpus: DataFrame, lexicons: WordLists, key: str = ID, emotions: Emotions = EMOTIONS
) -> DataFrame:
    """Compute emotion shares and polarity features for each key with at least one hit."""
    counts = aggregate_hit_counts(
        corpus, build_word_weights(lexicons, emotions), key, emotions
    )
    return counts.selectExpr(
        key, *alias_all(emotion_share_exprs(emotions) | POLARITY_COLUMNS)
    )


def token_polarity(
    corpus: DataFrame, stop_words: DataFrame, polarity: DataFrame, key: str = ID
) -> DataFrame:
    """Compute polarity features, counting each token once per distinct polarity of its word."""
    polarity_flags = aggregate(
        polarity,
        ["word"],
        is_negative="bool_or(sentiment = 'negative')",
        is_positive="bool_or(sentiment = 'positive')",
    ).filter("is_negative OR is_positive")
    tokens = join_words(tokenize(corpus), drop_stop_words(polarity_flags, stop_words))
    counts = aggregate(
        tokens,
        [key],
        n_negative="count_if(is_negative)",
        n_positive="count_if(is_positive)",
    )
    return counts.selectExpr(key, *alias_all(POLARITY_COLUMNS))


def valence_profile(
    corpus: DataFrame, stop_words: DataFrame, valence: DataFrame, key: str = ID
) -> DataFrame:
    """Compute the valence count, sum, mean and range per key, over tokens in the lexicon."""
    return aggregate(
        join_words(tokenize(corpus), drop_stop_words(valence, stop_words)),
        [key],
        n_scored="count(*)",
        valence_sum="sum(valence)",
        valence_mean="avg(valence)",
        valence_min="min(valence)",
        valence_max="max(valence)",
    )


def count_hits(
    tokens: DataFrame, lexicons: WordLists, group_cols: Sequence[str]
) -> DataFrame:
    """Count hits as ``n``, grouped by any of the token columns, ``sentiment`` and ``polarity``."""
    tagged = drop_stop_words(tokens, lexicons.stop_words)
    for tag_col, lexicon in (
        ("sentiment", lexicons.emotion),
        ("polarity", lexicons.polarity),
    ):
        entry_counts = aggregate(lexicon, ["word", "sentiment"], copies="count(*)")
        tagged = join_words(
            tagged, entry_counts.toDF("word", tag_col, f"{tag_col}_rows"), "left"
        )
    defaults = {
        "sentiment": NO_TAG,
        "polarity": NO_TAG,
        "sentiment_rows": 1,
        "polarity_rows": 1,
    }
    hits = tagged.filter("sentiment IS NOT NULL OR polarity IS NOT NULL").fillna(
        defaults
    )
    return aggregate(hits, group_cols, n="sum(sentiment_rows * polarity_rows)")


def hit_matrix(tokens: DataFrame, lexicons: WordLists, key: str = ID) -> DataFrame:
    """Pivot each key's hit counts to sorted emotion category columns, then ``no_emotion``."""
    categories = distinct_values(lexicons.emotion, "sentiment")
    # Prefix the categories so that none can collide with NO_TAG.
    prefixed = lexicons.emotion.selectExpr("word", "'is ' || sentiment AS sentiment")
    hits = count_hits(tokens, lexicons._replace(emotion=prefixed), [key, "sentiment"])
    tags = [*(f"is {category}" for category in categories), NO_TAG]
    names = unused_names(categories, taken=[key, "no_emotion", ""])
    return pivot_wider(hits, [key], "sentiment", "n", tags, fill=0).toDF(
        key, *names, "no_emotion"
    )


def top_emotion_words(
    tokens: DataFrame, lexicons: WordLists, count: int = 10
) -> DataFrame:
    """Return the words with the most hits per emotion, with their ``share`` of its hits."""
    hits = count_hits(tokens, lexicons, ["sentiment", "word"]).filter(
        f"sentiment <> {literal(NO_TAG)}"
    )
    # Each window partition is bounded by the number of words in the lexicon.
    shares = hits.selectExpr("*", "n / sum(n) OVER (PARTITION BY sentiment) AS share")
    ranked = top_per_group(shares, ["sentiment"], "n DESC, word", count)
    return ranked.select("sentiment", "rank", "word", "n", "share")
