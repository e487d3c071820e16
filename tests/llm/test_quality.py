"""Tests the language model against a reference and the quality classifier on unseen labels."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.brute_force import KneserNey, QualityClassifier
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support.data import assert_same_rows
from traitlens.llm import jobs, kneser_ney, parcels, perplexity, tables
from traitlens.llm.quality import drop_low_quality, rate_quality
from traitlens.llm.quality_limits import language_quantiles
from traitlens.llm.rows import split_input
from traitlens.runtime.literals import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string"
FOOTER = " ".join(f"clause{number}" for number in range(300))


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey([generate_text(seed, 300) for seed in range(10)], 3)
    vocabulary = [*model.followers[()], "any unknown word"]

    for ngram in model.grams(generate_text(99, 5)):
        assert sum(
            model.probability(ngram[:-1], word) for word in vocabulary
        ) == pytest.approx(1)


def reference_scores(model: KneserNey | None, text: str) -> tuple:
    n_words = len(text.encode().split())
    if not model:
        return n_words, None, n_words + 1, None, None
    return n_words, model.log_perplexity(text), *model.scores(text)[1:]


def gibberish(seed: int, n_words: int) -> str:
    """Generate deliberately meaningless test text from random hexadecimal words."""
    rng = random.Random(seed)
    return " ".join(f"{rng.getrandbits(40):x}" for _ in range(n_words))


# Shards are replicated when there are few of them, and very small shards are often empty.
@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 150), (3, 2**20), (4, 3_000)])
def test_perplexities_match_reference(
    spark, cluster_like, monkeypatch, order, shard_bytes
):
    monkeypatch.setattr(kneser_ney, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(perplexity, "_BLOCK_BYTES", 3_000)
    training = {
        11: [generate_text(seed, 400) for seed in range(30)],
        -7: ["lo lo lo mi", "", "ren tu"],
    }
    training[11] += [f"{generate_text(seed, 5)} {FOOTER}" for seed in range(50, 60)]
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        generate_text(seed, 100) for seed in range(25, 40)
    ]
    texts += [FOOTER, f"{FOOTER} {generate_text(70, 20)} {FOOTER}"]
    rows = [
        (key, language, text)
        for key, text in enumerate(texts)
        for language in (11, -7, 5)
    ]
    schema = "row_key bigint, language bigint, text string"
    training_rows = [
        (0, language, text) for language, corpus in training.items() for text in corpus
    ]

    model = kneser_ney.train(
        create_small_dataframe(spark, training_rows, schema), order
    )
    saturated_model = replace(model, bloom_filter=np.array([2**64 - 1], np.uint64))
    default_scorer = perplexity.Scorer(model)
    saturated_scorer = perplexity.Scorer(saturated_model)

    reference_models = {
        language: KneserNey(corpus, order) for language, corpus in training.items()
    }
    expected = [
        (key, language, *reference_scores(reference_models.get(language), text))
        for key, language, text in rows
    ]
    for scorer in (default_scorer, saturated_scorer):
        assert_same_rows(
            scorer.score(create_small_dataframe(spark, rows, schema)),
            expected,
            tolerance=1e-5,
        )
    assert default_scorer.n_shares < saturated_scorer.n_shares


def test_large_model_trains_in_small_shuffles_with_identical_scores(spark, monkeypatch):
    rows = [(key, key % 2, generate_text(key, 400)) for key in range(100)]
    texts = create_small_dataframe(
        spark, rows, "row_key bigint, language bigint, text string"
    )
    baseline_scores = perplexity.Scorer(kneser_ney.train(texts)).score(texts).collect()
    original_deliver = parcels.deliver
    shuffle_bytes = []

    def spy_deliver(messages, *args):
        shuffle_bytes.append(
            messages.selectExpr("sum(octet_length(records))").first()[0] or 0
        )
        return original_deliver(messages, *args)

    n_bytes = sum(len(row[2]) for row in rows)
    n_shards = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(kneser_ney, "_SHARD_BYTES", n_bytes // n_shards)
    for module in (parcels, kneser_ney):
        monkeypatch.setattr(module, "deliver", spy_deliver)
    model = kneser_ney.train(texts)

    # Shuffling three word hashes and two counts would take 40 bytes per input word.
    assert max(shuffle_bytes) < 30 * 400 * len(rows)
    assert_rows(perplexity.Scorer(model).score(texts), baseline_scores)


def test_scoring_does_not_shuffle_model_weights(spark, cluster_like):
    texts = create_small_dataframe(
        spark,
        [(1, 1, generate_text(1, 50))],
        "row_key long, language long, text string",
    )

    sums_df = perplexity.Scorer(kneser_ney.train(texts))._sum_weights(texts)

    plan = sums_df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    shuffle_inputs = re.findall(r"\) Exchange\n(Input.*)", plan)
    assert shuffle_inputs
    assert not any("word_weight" in columns for columns in shuffle_inputs)


def test_message_encoding_is_compact_and_round_trips():
    dtype = np.dtype([("key", "u8"), ("language", "u2"), ("sums", "i8", 4)])
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(2**64, size=20_000, dtype=np.uint64))
    # The first message is tiny, and the last has its keys in descending order.
    keys[-300:] = keys[:-301:-1].copy()
    records = parcels.records(dtype, keys, 9_999, rng.integers(3, size=(len(keys), 4)))

    messages = parcels.encode_messages(
        "label", records, np.repeat([0, 1, 2], [3, len(keys) - 303, 300])
    )

    assert messages.nbytes < records.nbytes / 4
    assert parcels.decode_messages(messages, dtype).tobytes() == records.tobytes()


def test_input_splits_scan_each_file_once(spark, tmp_path):
    df = spark.range(700, numPartitions=7).selectExpr("id AS row_key", "1 AS _metadata")
    df.write.parquet(f"{tmp_path}/a table %20 é")

    splits = split_input(
        spark.read.parquet(f"{tmp_path}/a table %20 é").select("row_key"), 3
    )

    assert sorted(row.row_key for split in splits for row in split.collect()) == list(
        range(700)
    )
    scans = [
        split._jdf.queryExecution().executedPlan().collectLeaves().head()
        for split in splits
    ]
    assert [scan.metrics().apply("numFiles").value() for scan in scans] == [2, 2, 3]

    # After a join, rows no longer map to a single source file.
    joined_df = spark.range(900).toDF("row_key").join(splits[0], "row_key", "left")
    keys = [
        row.row_key for split in split_input(joined_df, 3) for row in split.collect()
    ]
    assert sorted(keys) == list(range(900))


def test_thresholds_match_quantiles_of_large_held_out_set(spark):
    rng = np.random.default_rng(1)
    own_scores, word_scores = rng.gamma(50, 0.15, (2, 10_000))
    scores = enumerate(zip((300 * own_scores + 5) / 301, word_scores, strict=True))
    rows = [(index % 2, -5.0, 300, 301, *pair) for index, pair in scores]
    schema = """
        language bigint, text_end double, n_words bigint, n_own bigint,
        own_log_perplexity double, word_log_perplexity double
    """

    quantiles = language_quantiles(
        create_small_dataframe(spark, rows, schema), tail_share=0.0105
    )

    expected = [
        (n, sorted(own_scores[n::2])[-53], sorted(word_scores[n::2])[52])
        for n in (0, 1)
    ]
    assert_same_rows(quantiles, expected, tolerance=0.001)


def test_drops_low_quality_text_and_handles_edge_cases(spark, cluster_like):
    # The low-quality texts are synthetic and deliberately corrupted.
    uppercased = generate_text(1, 200).upper().replace(" ", "!! ")
    low_quality = [uppercased, "lo " * 200, "lo mi " * 100, gibberish(1, 200)]
    clean = [
        (key, generate_text(key, 200), ["xx", None][key % 2]) for key in range(120)
    ]
    duplicates = [(key, generate_text(777, 200), "xx") for key in range(500, 800)]
    edge_cases = [
        (None, generate_text(901, 200), "xx"),
        (902, generate_text(902, 40_000), "xx"),
        (903, "lo", "xx"),
    ]
    boilerplate = [
        (k, f"{generate_text(0, 200)} {generate_text(k, k % 90)}", "xx")
        for k in range(1_000, 1_030)
    ]
    accepted = [*clean, *duplicates, *boilerplate, *edge_cases, clean[0], clean[-1]]
    accepted += [(904, generate_text(904, 200), "no model")]
    languages = ("xx", None, "no model")
    rejected = [
        (key, text, lang)
        for key, text in enumerate(low_quality, 100)
        for lang in languages
    ]
    rejected += [
        rejected[0],
        (950, None, "xx"),
        (951, "", None),
        (952, " \n", "no model"),
    ]
    trusted_df = create_small_dataframe(
        spark, zip([*range(60), *range(1_000, 1_005), 1, None]), "doc_id bigint"
    )
    documents = create_documents_df(spark, accepted + rejected, SCHEMA).selectExpr(
        "*", "1 AS role", "2 AS kept"
    )

    filtered_df = drop_low_quality(documents, trusted_df, training_documents=25)

    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "role", "kept"),
        [(*r, 1, 2) for r in accepted],
    )
    assert_extra_columns_preserved(filtered_df)


def test_memorized_footer_does_not_mask_low_quality_text(spark):
    # This text is synthetic and deliberately corrupted.
    corrupted = generate_text(1, 100).upper().replace(" ", "!! ")
    clean = [
        (key, f"{generate_text(key, 200)} {FOOTER * (key % 3 == 0)}", "xx")
        for key in range(90)
    ]
    rows = [*clean, (90, FOOTER, "xx"), (91, f"{corrupted} {FOOTER}", "xx")]
    trusted_df = create_small_dataframe(spark, zip(range(45)), "doc_id bigint")

    rated_df = rate_quality(
        create_documents_df(spark, rows, SCHEMA),
        trusted_df,
        training_documents=1,
        training_share=1,
    )

    by_key = {row.doc_id: row for row in rated_df.collect()}
    assert [key for key, row in by_key.items() if not row.kept] == [91]
    assert by_key[91].perplexity < by_key[91].max_perplexity < by_key[91].own_perplexity
    # With training_share=1, all trusted texts not held out are trained on and get lower perplexity.
    by_role = defaultdict(list)
    for row in (by_key[key] for key in range(90) if key % 3):
        by_role[row.role].append(row.perplexity)
    assert (
        len(by_role["training"]) + len(by_role["held_out"]) == len(by_role[None]) == 30
    )
    assert len(by_role["training"]) > 10
    assert max(by_role["training"]) < min(by_role["held_out"] + by_role[None])


def test_drops_short_gibberish_and_keeps_short_clean_texts(spark):
    # For the "unspaced" language, gibberish simulates a script written without spaces.
    lengths = (1, 2, 3, 5, 8, 12, 16, 30)
    texts = [
        f"{generate_text(key, 200)} {FOOTER * (key % 3 == 0)}" for key in range(120)
    ]
    texts += [FOOTER, *(generate_text(500 + n, n) for n in lengths)]
    texts += [f"{generate_text(600 + n, n)} {FOOTER}" for n in lengths]
    accepted = [(key, text, "xx") for key, text in enumerate(texts)]
    accepted += [(key, gibberish(key, 1 + key % 5), "unspaced") for key in range(120)]
    low_quality = [
        *map(gibberish, lengths, lengths),
        gibberish(0, 5_000).replace(" ", ""),
    ]
    low_quality += [f"{gibberish(n, n)} {FOOTER}" for n in lengths[2:]]
    # One or two unknown words next to boilerplate are indistinguishable from a name in a licence.
    accepted += [(900 + n, f"{gibberish(n, n)} {FOOTER}", "xx") for n in lengths[:2]]
    rows = accepted + [(key, text, "xx") for key, text in enumerate(low_quality, 1_000)]
    trusted_df = create_small_dataframe(spark, zip(range(120)), "doc_id bigint")

    filtered_df = drop_low_quality(create_documents_df(spark, rows, SCHEMA), trusted_df)

    assert_rows(filtered_df.select("doc_id", "text", "lang"), accepted)


def test_low_quality_documents_do_not_affect_thresholds(spark):
    clean = [(key, generate_text(key, 200), "xx") for key in range(100)]
    low_quality = [(key, gibberish(key, 200), "xx") for key in range(100, 400)]
    low_quality += [(key, gibberish(key, 200), None) for key in range(400, 420)]
    trusted_df = create_small_dataframe(spark, zip(range(60)), "doc_id bigint")

    baseline_df, mixed_df = (
        rate_quality(create_documents_df(spark, rows, SCHEMA), trusted_df)
        for rows in (clean, clean + low_quality)
    )

    assert_rows(mixed_df.filter("kept"), baseline_df.collect())
    rejected = [
        (key, "language" if language else "pooled") for key, _, language in low_quality
    ]
    assert_rows(mixed_df.filter("NOT kept").select("doc_id", "model"), rejected)


def test_language_and_pooled_models_train_on_full_training_split(spark):
    rows = [(key, generate_text(key, 12), "xx") for key in range(4_000)]
    eval_rows = [
        (-1, generate_text(5_000, 50), "xx"),
        (-2, generate_text(5_001, 50), "no model"),
    ]
    trusted_df = spark.range(len(rows)).toDF("doc_id")

    rated_df = rate_quality(
        create_documents_df(spark, rows + eval_rows, SCHEMA), trusted_df
    )

    by_key = {row.doc_id: row for row in rated_df.collect()}
    texts_by_role = defaultdict(list)
    for key, text, _ in rows:
        texts_by_role[by_key[key].role].append(text)
    assert len(texts_by_role["training"]) == pytest.approx(0.6 * len(rows), rel=0.05)
    assert [by_key[key].model for key, _, _ in eval_rows] == ["language", "pooled"]
    classifier = QualityClassifier(**texts_by_role)
    for key, text, _ in eval_rows:
        actual = (
            by_key[key].max_perplexity,
            by_key[key].min_word_perplexity,
            by_key[key].kept,
        )
        assert actual == pytest.approx(classifier.verdict(text), rel=0.005)


@pytest.mark.parametrize("rows", [[], [(1, "some words", "xx"), (2, None, None)]])
def test_skips_scoring_without_trusted_documents(spark, caplog, rows):
    empty_trusted_df = create_small_dataframe(spark, [], "doc_id bigint")

    rated_df = rate_quality(create_documents_df(spark, rows, SCHEMA), empty_trusted_df)

    expected = [(key, None, "none", bool(text)) for key, text, _ in rows]
    assert_rows(rated_df.select("doc_id", "perplexity", "model", "kept"), expected)
    assert ("Too few texts are trusted" in caplog.text) == bool(rows)


def test_job_matches_reference_on_sample(sample):
    by_key = {row.doc_id: row for row in sample.run(jobs.classify_quality).collect()}

    documents = sorted(read_table_rows(sample, "documents", "doc_id", "text", "lang"))
    labels = read_table_rows(sample, "labels", "doc_id", "quality", "toxic")
    trusted_ids = {key for key, quality, toxic in labels if quality == 1 and toxic != 1}
    first_ids = {
        (text, lang): key
        for key, text, lang in reversed(documents)
        if key in trusted_ids
    }
    assert {key for key, row in by_key.items() if row.role} == set(first_ids.values())
    texts = defaultdict(lambda: {"training": [], "held_out": []})
    for (text, lang), key in first_ids.items():
        for model in (lang, "pooled"):
            texts[model][by_key[key].role].append(text)
    eligible = {
        model: splits
        for model, splits in texts.items()
        if min(map(len, splits.values())) >= 10
    }
    models = {lang: lang if lang in eligible else "pooled" for _, _, lang in documents}
    classifiers = {
        model: QualityClassifier(**eligible[model]) for model in set(models.values())
    }
    for key, text, lang in documents:
        actual = (
            by_key[key].max_perplexity,
            by_key[key].min_word_perplexity,
            by_key[key].kept,
        )
        assert actual == pytest.approx(
            classifiers[models[lang]].verdict(text), rel=0.005
        )
    assert len(by_key) == len(documents)
    assert 0.8 < np.mean([row.kept for row in by_key.values()]) < 0.95


def test_accuracy_on_unseen_labels(spark, large_sample):
    trusted_df = large_sample.run(tables.trusted_documents).filter("doc_id % 2 = 0")
    documents = large_sample.run(tables.read_table, "documents").select(
        "doc_id", "text", "lang"
    )
    # These low-quality documents are synthetic.
    low_quality = [(-n, "the of " * (95 + n), "en") for n in range(1, 6)]
    low_quality += [(-n, gibberish(n, n % 300 + 1), "de") for n in range(100, 1_600)]
    low_quality += [(-n, gibberish(n, n), None) for n in range(10, 30)]

    rated_df = rate_quality(
        documents.union(create_small_dataframe(spark, low_quality, SCHEMA)), trusted_df
    )

    is_kept = dict(rated_df.select("doc_id", "kept").collect())
    assert not any(is_kept[key] for key, _, _ in low_quality)
    labels = [
        row
        for row in read_table_rows(large_sample, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    positives, negatives = (
        [is_kept[key] for key, label in labels if label == target] for target in (1, 0)
    )
    assert sum(positives) >= 0.99 * len(positives)
    assert sum(negatives) <= 0.1 * len(negatives)
