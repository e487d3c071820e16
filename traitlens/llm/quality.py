"""Filter out texts whose perplexity is outside the range of trusted text in their language.

Trusted texts are split into a training set for the language model and a held-out set that is scored
like any other text. Two quantiles of the held-out scores set each language's thresholds (see
``quality_limits``), so the amount of low-quality text in the corpus does not affect them.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, is_in, quote
from traitlens.llm import kneser_ney
from traitlens.llm.perplexity import Scorer
from traitlens.llm.quality_limits import TAIL_FRACTION, language_quantiles, with_limits
from traitlens.llm.rows import split_input, join_findings, row_key, sanitize_text
from traitlens.llm.staging import stage
from traitlens.operators.ordering import top_per_group
from traitlens.operators.reshape import aggregate
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import use_all_cores
from traitlens.runtime.storage import new_staging_path, temporary_stages

log = logging.getLogger(__name__)

TRAINING_FRACTION = 0.05
HELD_OUT_FRACTION = 0.4
MIN_TEXTS = 10

_STRATUM_DOCUMENTS = 20

# Languages are identified by hash. This sentinel represents all languages pooled together.
_POOLED_LANGUAGE = "0L"


def rate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    order: int = kneser_ney.ORDER,
    training_documents: int | None = None,
    training_share: float = TRAINING_FRACTION,
    held_out_share: float = HELD_OUT_FRACTION,
    tail_share: float = TAIL_FRACTION,
    min_texts: int = MIN_TEXTS,
    filter_bytes: int = kneser_ney.FILTER_BYTES,
) -> DataFrame:
    """Score the full text of every row. Return ``key``, ``n_words``, ``row_key`` and:

    * ``perplexity``: the perplexity of the full text;
    * ``own_perplexity``: the perplexity excluding words the model has memorized, so that
      boilerplate cannot mask low-quality text. Must not exceed ``max_perplexity``;
    * ``word_perplexity``: the unigram perplexity, which is low for a text made up of only the
      most common words. Must be at least ``min_word_perplexity``;
    * ``model``: ``language`` if a language-specific model was used, else ``pooled`` or ``none``;
    * ``role``: ``training`` or ``held_out``, set on one row per distinct trusted text;
    * ``kept``: whether the text has words and is within both thresholds.

    ``trusted`` holds the keys of known-good documents, which are split by a hash of their text.
    All are used: ``held_out_share`` of them are held out and the rest are used for training. Each
    threshold is the quantile that leaves ``tail_share`` of the held-out texts beyond it.

    A language with fewer than ``min_texts`` in either split, or outside the 10,000 largest, falls
    back to a pooled model. That model is trained on the training texts of all languages and has
    its own thresholds. If it also has too few texts, nothing can be scored: a warning is logged
    and all texts with words are kept.

    Training data is downsampled only if ``training_documents`` is set. Each language then trains on
    that many texts plus ``training_share`` of the rest, and the pooled model on that many in total.

    A null language is treated as a separate language. Texts without words, including nulls, are
    rejected. Null keys are never trusted, duplicate rows get the same result, other columns are
    ignored, and empty input returns no rows.
    """
    if not (
        0 <= training_share <= 1 and 0 < held_out_share < 1 and 0 < tail_share <= 0.25
    ):
        raise ValueError("shares lie between 0 and 1, and tail_share is at most 0.25")
    spark = documents.sparkSession
    texts = documents.select(
        row_key(key, text, language).alias("row_key"),
        F.xxhash64(quote(language)).alias("language"),
        sanitize_text(text).alias("text"),
    )
    output_path = new_staging_path(spark)
    with temporary_stages(spark):
        distinct_trusted = _deduplicate_trusted_texts(
            texts, trusted.select(quote(key)).toDF("id")
        )
        roles = stage(
            _assign_splits(
                distinct_trusted, training_documents, training_share, held_out_share
            )
        )
        has_model = is_in("language", _get_eligible_languages(roles, min_texts))
        training_keys = roles.filter(f"role = 'training' AND {has_model}")
        if use_pooled_model := _needs_pooled_model(
            texts.filter(f"NOT {has_model}"), roles, min_texts
        ):
            pooled_keys = roles.filter("role = 'training'")
            if training_documents is not None:
                pooled_keys = pooled_keys.orderBy("row_key.hash").limit(
                    training_documents
                )
            training_keys = training_keys.unionByName(
                _with_pooled_language(pooled_keys)
            )
        training_keys = stage(training_keys.select("row_key", "language"))
        training = join_findings(
            texts.drop("language"), F.col("row_key"), training_keys, "inner"
        )
        model = kneser_ney.train(training.distinct(), order, filter_bytes)

        scorer = Scorer(model)
        model_language = F.expr(f"if({has_model}, language, {_POOLED_LANGUAGE})")
        input_splits = split_input(
            texts.withColumn("language", model_language), scorer.n_shares
        )
        input_splits = (use_all_cores(split, "row_key") for split in input_splits)
        scores = reduce(DataFrame.union, map(scorer.score, input_splits))
        scores = stage(scores.join(roles.drop("language"), "row_key", "left"))
        held_out = scores.filter(
            f"role = 'held_out' AND language != {_POOLED_LANGUAGE}"
        ).drop("role")
        if use_pooled_model:
            held_out = held_out.unionByName(
                _score_pooled_held_out(texts, roles, scorer)
            )
        # Safe to broadcast: these have one row per model, and the number of models is bounded.
        languages = F.broadcast(model.languages)
        quantiles = language_quantiles(
            held_out.distinct().join(languages, "language"), tail_share
        )
        quantiles = F.broadcast(quantiles.join(languages, "language"))
        scores_with_limits = with_limits(
            scores.join(quantiles, "language", "left"), order
        )
        return stage(_select_quality_ratings(scores_with_limits, key), output_path)


def drop_low_quality(
    documents: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    **options: float,
) -> DataFrame:
    """Return the input rows, unchanged, that pass ``rate_quality`` with the given options."""
    rejected = rate_quality(documents, trusted, key, text, language, **options).filter(
        "NOT kept"
    )
    join_key = row_key(key, text, language)
    return join_findings(
        documents, join_key, stage(rejected.select("row_key")), "left_anti"
    )


def _deduplicate_trusted_texts(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the ``language``, ``hash`` and minimum ``id`` of each distinct trusted text."""
    keys = texts.select("language", "row_key.*").filter("id IS NOT NULL")
    trusted_keys = keys.join(trusted, "id", "left_semi")
    return stage(aggregate(trusted_keys, ["language", "hash"], id="min(id)"))


def _assign_splits(
    distinct_trusted: DataFrame,
    docs_per_language: int | None,
    training_share: float,
    held_out_share: float,
) -> DataFrame:
    """Split trusted texts into training and held-out sets, optionally capping the training set.

    Returns ``row_key``, ``language`` and ``role``.
    """
    hash_fraction = F.expr(f"pmod(xxhash64(hash), {2**32}) / {literal(float(2**32))}")
    training = distinct_trusted.filter(hash_fraction < 1 - held_out_share).drop("id")
    if docs_per_language is not None:
        n_strata = max(docs_per_language // _STRATUM_DOCUMENTS, 1)
        remaining = training.filter(hash_fraction >= training_share).withColumn(
            "stratum", F.pmod("hash", n_strata)
        )
        sampled = top_per_group(
            remaining, ["language", "stratum"], "hash", docs_per_language // n_strata
        )
        training = training.filter(hash_fraction < training_share).union(
            sampled.select(*training.columns)
        )
    flagged = distinct_trusted.join(
        training.withColumn("trains", F.lit(True)), training.columns, "left"
    )
    role_expr = "if(trains, 'training', 'held_out') AS role"
    return flagged.selectExpr("(id, hash) AS row_key", "language", role_expr)


def _get_eligible_languages(roles: DataFrame, min_texts: int) -> list[int]:
    """Return the languages with at least ``min_texts`` in both splits, up to ``MAX_LANGUAGES``."""
    min_split_size = "least(count_if(role = 'training'), count_if(role = 'held_out'))"
    eligible = aggregate(roles, ["language"], n=min_split_size).filter(
        F.col("n") >= max(min_texts, 1)
    )
    largest = eligible.orderBy(F.desc("n"), "language").take(kneser_ney.MAX_LANGUAGES)
    return [row.language for row in largest]


def _needs_pooled_model(
    texts_without_model: DataFrame, roles: DataFrame, min_texts: int
) -> bool:
    """Return whether any text lacks a model and there are enough texts to train a pooled one."""
    if not texts_without_model.count():
        return False
    if not _get_eligible_languages(_with_pooled_language(roles), min_texts):
        log.warning(
            "Too few texts are trusted to judge by, so all texts with words are kept"
        )
        return False
    return True


def _with_pooled_language(df: DataFrame) -> DataFrame:
    return df.withColumn("language", F.expr(_POOLED_LANGUAGE))


def _score_pooled_held_out(
    texts: DataFrame, roles: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score all held-out texts with the pooled model. A Bloom filter avoids a shuffle join on texts."""
    held_out = roles.filter("role = 'held_out'").select("row_key")
    candidates = split_by_bloom_filter(
        use_all_cores(texts, "row_key"), held_out, "row_key"
    ).maybe_listed
    return scorer.score(_with_pooled_language(candidates)).join(
        held_out, "row_key", "left_semi"
    )


def _select_quality_ratings(scores_with_limits: DataFrame, key: str) -> DataFrame:
    within_limits = (
        "coalesce(own_log_perplexity, 0) <= highest AND word_log_perplexity >= lowest"
    )
    return scores_with_limits.selectExpr(
        f"row_key.id AS {quote(key)}",
        "n_words",
        "exp(log_perplexity) AS perplexity",
        "exp(own_log_perplexity) AS own_perplexity",
        "exp(highest) AS max_perplexity",
        "exp(word_log_perplexity) AS word_perplexity",
        "exp(lowest) AS min_word_perplexity",
        f"if(highest IS NULL, 'none', if(language = {_POOLED_LANGUAGE}, 'pooled', 'language')) AS model",
        "role",
        f"n_words > 0 AND (model = 'none' OR {within_limits}) AS kept",
        "row_key",
    )
