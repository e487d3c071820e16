"""Jobs for nonlinear and word-based models, clustering, topic modelling and lexicon expansion."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.models import nonlinear, vocabulary
from traitlens.models.clusters import cluster_rows
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.topics import learn_topics, topic_shares
from traitlens.models.validation import holdout_report
from traitlens.models.word_scores import fit_word_model, predict_from_words
from traitlens.operators.features import deduplicate_and_clean
from traitlens.operators.words import tokenize, word_counts
from traitlens.plans.corpus import load_content_tokens, load_population_tokens
from traitlens.plans.features import modelling_table
from traitlens.plans.sentiment import emotion_profile
from traitlens.runtime.sizing import repartition_by_size
from traitlens.runtime.storage import materialize, resolve_output_folder
from traitlens.schema import EMOTIONS, ID, SCORES
from traitlens.sources.outputs import read_table, replace_table
from traitlens.sources.tables import Tables


def nonlinear_trait_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Fit nonlinear models with one fold held out and save them to ``curved_models``.

    Predictions cover all vloggers, including those with missing features.
    """
    features_df = materialize(modelling_table(spark, data_dir))
    models = nonlinear.fit_nonlinear_models(
        features_df.filter(f"NOT {spec.held_out}"), spec
    )
    nonlinear.save_nonlinear_models(
        spark, models, f"{resolve_output_folder(spark, output)}/curved_models"
    )
    return holdout_report(nonlinear.predict_nonlinear(features_df, models, spec), spec)


def score_with_curved_models(
    spark: SparkSession, data_dir: str, models_dir: str
) -> DataFrame:
    """Predict traits for every vlogger using previously saved ``curved_models``."""
    models = nonlinear.load_nonlinear_models(spark, models_dir)
    predictions = nonlinear.predict_nonlinear(modelling_table(spark, data_dir), models)
    return predictions.select(ID, *(f"predicted_{score}" for score in SCORES))


def word_based_trait_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Fit a bag-of-words model with one fold held out and save it to ``word_model``.

    Predictions use all words and do not require a lexicon.
    """
    tables = Tables(spark, data_dir)
    counts = materialize(
        word_counts(load_population_tokens(tables, portioned=True), [ID])
    )
    scores = deduplicate_and_clean(tables["trait_scores"])
    model, predictions = fit_word_model(
        counts, scores.filter(f"NOT {spec.held_out}"), spec
    )
    replace_table(model, f"{resolve_output_folder(spark, output)}/word_model")
    return holdout_report(predictions.join(scores, ID, "left"), spec)


def score_with_word_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict traits from any transcripts using a previously saved ``word_model``."""
    transcripts = repartition_by_size(
        Tables(spark, data_dir)["transcripts"], "file_path"
    )
    counts = materialize(word_counts(tokenize(transcripts), [ID]))
    return predict_from_words(counts, read_table(spark, model_dir))


def cluster_vloggers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster vloggers by their emotion shares and write the centroids to ``cluster_centres``."""
    assignments, centroids = cluster_rows(
        emotion_profile(spark, data_dir), EMOTIONS, k, seed=seed
    )
    replace_table(centroids, f"{resolve_output_folder(spark, output)}/cluster_centres")
    return assignments


def transcript_topic_features(
    spark: SparkSession, data_dir: str, output: str | None = None, topics: int = 24
) -> DataFrame:
    """Learn and save a ``topic_lexicon``, and return each vlogger's topic shares as features."""
    counts = materialize(
        word_counts(load_content_tokens(Tables(spark, data_dir), portioned=True), [ID])
    )
    path = f"{resolve_output_folder(spark, output)}/topic_lexicon"
    return topic_shares(
        counts, replace_table(learn_topics(counts, topics), path), topics
    )


def expand_polarity_lexicon(
    spark: SparkSession, data_dir: str, confident_from: float = 3.0
) -> DataFrame:
    """Propose polarities for corpus words missing from the lexicon, with supporting evidence."""
    tables = Tables(spark, data_dir)
    counts = materialize(word_counts(load_content_tokens(tables, portioned=True), [ID]))
    return vocabulary.propose_polarities(
        counts, tables["polarity_lexicon"], ID, confident_from
    )
