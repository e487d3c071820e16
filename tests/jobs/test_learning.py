"""Tests for the nonlinear, word-based, clustering and topic models, with holdout evaluation."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.data import (
    Data,
    assert_same_rows,
    to_pandas_df,
    count_shuffled_rows,
    write_tables,
)
from traitlens.models import nonlinear, share_matrix, vocabulary
from traitlens.models.clusters import cluster_rows
from traitlens.models.spec import ModelSpec
from traitlens.models.topics import learn_topics, topic_shares
from traitlens.models.word_scores import fit_word_model, predict_from_words
from traitlens.operators.words import tokenize, word_counts
from traitlens.plans import learning
from traitlens.plans.corpus import load_content_tokens
from traitlens.plans.corpus_sql import REMOVE_STOP_WORDS
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize
from traitlens.schema import EMOTIONS, TRAITS
from traitlens.sources.outputs import read_table
from traitlens.sources.tables import Tables

PREDICTORS = [learning.nonlinear_trait_model, learning.word_based_trait_model]


@pytest.mark.parametrize("job", PREDICTORS)
def test_predictions_beat_mean_baseline_on_holdout(large_sample, job):
    for _, rows in to_pandas_df(large_sample.run(job)).groupby("trait"):
        assert _relative_rmse(rows, "holdout") < 0.97


@pytest.mark.parametrize("job", PREDICTORS)
def test_every_vlogger_gets_a_role_and_a_finite_prediction(data, job):
    predictions = to_pandas_df(data.run(job))
    features = data.features
    if job is learning.word_based_trait_model:
        features = features[features.sum_i.notna()]

    assert len(predictions) == len(features) * len(TRAITS)
    assert np.isfinite(predictions.predicted).all()
    for trait, rows in predictions.groupby("trait"):
        actual = features[TRAITS[trait]][rows.vlog_id].to_numpy()
        split = np.where(brute_force.folds(rows.vlog_id) == 0, "holdout", "train")
        np.testing.assert_equal(rows.actual.to_numpy(), actual)
        assert (rows.role == np.where(np.isnan(actual), "unrated", split)).all()
        assert _relative_rmse(rows, "train") < 1


@pytest.mark.parametrize("job", PREDICTORS)
def test_no_leakage_from_holdout_scores_or_other_traits(awkward, tmp_path, job):
    tables = make_edge_case_tables()
    tables["trait_scores"] = [
        (
            vlog_id,
            None,
            7.0 if brute_force.folds([vlog_id]) == 0 else agr,
            1.0,
            cons,
            None,
        )
        for vlog_id, _, agr, cons, _, _ in tables["trait_scores"]
    ]
    before, after = (
        data.run(job).where("trait = 'Agr'").select("vlog_id", "predicted")
        for data in (awkward, Data(awkward.spark, write_tables(tmp_path, tables)))
    )
    assert_same_rows(after, before.toArrow())


def test_nonlinear_model_learns_quadratic_and_interaction_terms(spark):
    points = pd.DataFrame(
        np.random.default_rng(0).uniform(-1, 1, (6000, 3)), columns=list("abc")
    )
    table = points.assign(y=points.a**2 + points.b * points.c).reset_index()
    spec = ModelSpec(
        features=("a", "b", "c"), targets={"Y": "y"}, label="y", key="index"
    )

    models = nonlinear.fit_nonlinear_models(spark.createDataFrame(table[:5000]), spec)
    holdout = to_pandas_df(
        nonlinear.predict_nonlinear(spark.createDataFrame(table[5000:]), models, spec)
    )

    assert (holdout.predicted_y - holdout.y).std() < 0.2 * holdout.y.std()


def test_nonlinear_model_finds_pure_interaction_among_35_features(spark):
    points = pd.DataFrame(
        np.random.default_rng(0).uniform(-1, 1, (6000, 35))
    ).add_prefix("f")
    y = 0.1 * points.iloc[:, :10].sum(axis=1) + 2 * points.f20 * points.f21
    table = points.assign(y=y).reset_index()
    spec = ModelSpec(
        features=tuple(points.columns), targets={"Y": "y"}, label="y", key="index"
    )

    models = nonlinear.fit_nonlinear_models(spark.createDataFrame(table[:5000]), spec)
    holdout = to_pandas_df(
        nonlinear.predict_nonlinear(spark.createDataFrame(table[5000:]), models, spec)
    )

    assert (holdout.predicted_y - holdout.y).std() < 0.15 * holdout.y.std()


@pytest.mark.parametrize(
    ("job", "scorer", "stored"),
    [
        (
            learning.nonlinear_trait_model,
            learning.score_with_curved_models,
            "curved_models",
        ),
        (learning.word_based_trait_model, learning.score_with_word_model, "word_model"),
    ],
)
def test_saved_models_reproduce_predictions(awkward, tmp_path, job, scorer, stored):
    original = to_pandas_df(awkward.run(job, str(tmp_path)))
    rescored = awkward.run(scorer, f"{tmp_path}/{stored}")

    expected = original.pivot(index="vlog_id", columns="trait", values="predicted")[
        list(TRAITS)
    ]
    result = rescored.where("vlog_id NOT IN ('v1', 'V1 copy')")
    assert_same_rows(result, list(expected.itertuples()))


def test_word_model_predicts_mean_for_out_of_vocabulary_speaker(spark):
    spec = ModelSpec(targets={"Y": "y"})
    schema = "vlog_id string, word string, n bigint"
    counts = spark.createDataFrame([("low", "no", 4), ("high", "yes", 4)], schema)
    scores = spark.createDataFrame(
        [("low", 2.0), ("high", 5.0)], "vlog_id string, y double"
    )
    test_counts = spark.createDataFrame(
        [("new", "unheard", 9), ("echo", "yes", 4)], schema
    )

    model, _ = fit_word_model(counts, scores, spec)

    assert_same_rows(
        predict_from_words(test_counts, model, spec), [("new", 3.5), ("echo", 5.0)]
    )


def test_clusters_are_compact_and_centroids_are_saved(data, tmp_path):
    assignments = to_pandas_df(
        data.run(learning.cluster_vloggers, str(tmp_path))
    ).set_index("vlog_id")
    points = data.features[list(EMOTIONS)].dropna()
    cluster = assignments.cluster[points.index]
    distance = assignments.distance[points.index]
    centroids = points.groupby(cluster).mean()
    centroid_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert len(assignments) == len(points)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert distance.to_numpy() == pytest.approx(
        centroid_distances[range(len(points)), cluster]
    )
    assert (centroid_distances.argmin(axis=1) == cluster).mean() >= 0.95
    assert (
        np.square(distance).sum()
        <= 0.7 * np.square(points - points.mean()).to_numpy().sum()
    )
    centroids.insert(0, "size", cluster.value_counts())
    assert_same_rows(
        read_table(data.spark, f"{tmp_path}/cluster_centres"), centroids.reset_index()
    )


@pytest.mark.parametrize(
    ("distinct_points", "clusters"), [(1, 1), (3, 3), (5, 5), (6, 5)]
)
def test_no_empty_clusters_when_most_points_are_duplicates(
    spark, distinct_points, clusters
):
    points = [0.1] * 500 + [0.1 + 50.0**-power for power in range(distinct_points - 1)]
    df = spark.createDataFrame(list(enumerate(points)), "vlog_id int, x double")

    assignments = to_pandas_df(cluster_rows(df, ["x"], k=5)[0].join(df, "vlog_id"))

    assert assignments.cluster.nunique() == clusters
    assert set(assignments.groupby("x").cluster.nunique()) == {1}


def test_topics_separate_two_vocabularies(spark, cluster_like):
    # Synthetic transcripts on two subjects, with a filler word common to both.
    subjects = {"cook": "pan salt oven dough stir", "sail": "mast keel wind rope tide"}
    rng = random.Random(0)
    transcripts = [
        (f"{subject}{min(i, 9)}", " ".join(rng.choices([*words.split(), "um"], k=300)))
        for subject, words in subjects.items()
        for i in range(30)
    ]
    edge_cases = [("cook0", None), ("silent", ""), ("terse", "zzz")]
    corpus = spark.createDataFrame(
        transcripts + edge_cases, "vlog_id string, text string"
    )
    counts = word_counts(tokenize(corpus), ["vlog_id"])

    lexicon = learn_topics(counts, topics=2, steps=2)
    shares = to_pandas_df(topic_shares(counts, lexicon, topics=2)).set_index("vlog_id")

    assert len(shares) == 21
    assert shares.sum(axis=1).to_numpy() == pytest.approx(1)
    assert shares.loc["terse"].to_numpy() == pytest.approx(0.5, abs=0.1)
    assert lexicon.count() == 12
    topic_words = (
        to_pandas_df(lexicon.where("word NOT IN ('um', 'zzz')"))
        .groupby("topic")
        .word.agg(frozenset)
    )
    for subject, words in subjects.items():
        (topic,) = topic_words.index[topic_words == frozenset(words.split())]
        assert shares.filter(like=subject, axis=0)[f"topic_{topic}"].min() > 0.7


def test_low_document_frequency_words_can_form_a_topic(spark):
    # Synthetic counts: two subjects of 600 common words each, plus jargon used by 20% of speakers.
    rng = random.Random(0)
    jargon = {f"jargon{i}" for i in range(20)}
    count_rows = [
        (s, f"{s % 2}_{w}", 1) for s in range(200) for w in rng.sample(range(600), 500)
    ]
    count_rows += [(speaker, word, 5) for speaker in range(40) for word in jargon]
    counts = materialize(
        create_small_dataframe(spark, count_rows, "vlog_id int, word string, n bigint")
    )

    lexicon = to_pandas_df(learn_topics(counts, topics=3, steps=2))

    assert len(lexicon) == 1_220
    assert jargon in lexicon.groupby("topic").word.agg(set).tolist()


def test_block_multiplication_matches_dense_product_with_bounded_shuffle(
    spark, cluster_like, monkeypatch
):
    rng = np.random.default_rng(0)
    n = rng.poisson(1, (300, 40))
    vectors = rng.normal(size=(40, 3))
    count_rows = [
        (speaker, str(word), n[speaker, word]) for speaker, word in np.argwhere(n)
    ]
    counts = create_small_dataframe(
        spark, count_rows, "vlog_id bigint, word string, n bigint"
    )
    vector_rows = [(str(word), vector) for word, vector in enumerate(vectors.tolist())]
    vectors_df = spark.createDataFrame(vector_rows, "word string, vector array<double>")
    num_blocks = 5
    monkeypatch.setattr(
        share_matrix, "_BLOCK_COUNTS", len(count_rows) // num_blocks + 1
    )

    sums = share_matrix.ShareMatrix(counts, "vlog_id", 3, 30).sum_pulled_speakers(
        vectors_df
    )

    assert (
        0 < count_shuffled_rows(sums, "vector") <= (2 * num_blocks + 1) * len(vectors)
    )
    shares = n / (n.sum(axis=1, keepdims=True) + 30)
    expected = np.c_[
        shares.T @ shares @ vectors, shares.sum(axis=0), (n > 0).sum(axis=0)
    ]
    result = sorted(sums.collect(), key=lambda row: int(row.word))
    np.testing.assert_allclose(
        [[*row.vector, row.use, row.n] for row in result], expected
    )


def test_topic_features_cover_every_content_word_and_its_vlogger(awkward, tmp_path):
    result = awkward.run(learning.transcript_topic_features, str(tmp_path))
    shares = to_pandas_df(result).set_index("vlog_id")

    lexicon = (
        read_table(awkward.spark, f"{tmp_path}/topic_lexicon").dropna().select("word")
    )
    assert_same_rows(
        lexicon, awkward.sql(f"SELECT DISTINCT word FROM ({REMOVE_STOP_WORDS})")
    )
    speakers = awkward.sql(f"SELECT DISTINCT vlog_id FROM ({REMOVE_STOP_WORDS})")
    assert sorted(shares.index) == sorted(speakers["vlog_id"].to_pylist())
    assert shares.sum(axis=1, skipna=False).to_numpy() == pytest.approx(1)
    assert (
        shares.loc[:, shares.std() > 0].corrwith(awkward.features.extr).abs().max()
        > 0.4
    )


def test_topic_features_predict_every_trait_on_holdout(large_sample):
    shares = to_pandas_df(
        large_sample.run(learning.transcript_topic_features)
    ).set_index("vlog_id")

    for target in TRAITS.values():
        table = shares.join(large_sample.features[target]).dropna()
        is_holdout = brute_force.folds(table.index) == 0
        model = brute_force.LeastSquares(table[~is_holdout], target, shares.columns)
        errors = model.predict(table[is_holdout]) - table[is_holdout][target]
        assert (
            np.sqrt(np.square(errors).mean()) < 0.97 * table[is_holdout][target].std()
        )


def test_recovers_polarities_of_holdout_lexicon_words(large_sample):
    tables = Tables(large_sample.spark, str(large_sample.folder))
    lexicon = to_pandas_df(tables["polarity_lexicon"]).drop_duplicates()
    holdout = lexicon[[zlib.crc32(word.encode()) % 4 == 0 for word in lexicon.word]]
    seed_lexicon = tables["polarity_lexicon"].where("crc32(word) % 4 <> 0")
    counts = materialize(word_counts(load_content_tokens(tables), ["vlog_id"]))

    proposals = to_pandas_df(vocabulary.propose_polarities(counts, seed_lexicon)).merge(
        holdout, on="word"
    )

    is_correct = proposals.sentiment_x == proposals.sentiment_y
    assert is_correct.mean() > 0.8
    assert (
        proposals.confident.sum() > 30 and is_correct[proposals.confident].mean() > 0.9
    )


def test_proposes_polarities_only_for_corpus_words_missing_from_lexicon(data):
    missing_words_sql = f"SELECT word FROM ({REMOVE_STOP_WORDS}) EXCEPT SELECT word FROM polarity_lexicon"
    proposals = to_pandas_df(data.run(learning.expand_polarity_lexicon))

    assert proposals.word.is_unique and proposals.notna().all(axis=None)
    assert set(proposals.word) <= set(data.sql(missing_words_sql)["word"].to_pylist())
    assert set(proposals.sentiment) == {"positive", "negative"}


def _relative_rmse(predictions, role):
    """Return the model's RMSE on the given split divided by that of a training-mean baseline."""
    split = predictions[predictions.role == role]
    train_mean = predictions.actual[predictions.role == "train"].mean()
    return np.linalg.norm(split.predicted - split.actual) / np.linalg.norm(
        train_mean - split.actual
    )
