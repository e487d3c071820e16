"""Tests that secret scanning matches known patterns exactly and flags random tokens, not words.

All credentials in this file are fake and used only in tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import find_known_secrets
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    sha256,
    read_table_rows,
)
from traitlens.llm import jobs
from traitlens.llm.randomness import (
    ENCODINGS,
    apply_benjamini_hochberg,
    with_fitted_null,
    with_test_results,
)
from traitlens.llm.secret_scan import redact_secrets, with_secrets
from traitlens.runtime.literals import create_small_dataframe

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
HEX = "0123456789abcdef" * 2
NAME_PARTS = (
    "get set user account request handler factory manager config value buffer stream reader"
    " internal default service connection timeout message created update version 2024 v2"
).split()


def random_token(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def camel_case_names(count: int, lengths: range) -> list[str]:
    rng, names = random.Random(1), set()
    while len(names) < count:
        name = "".join(map(str.title, rng.sample(NAME_PARTS, rng.randint(2, 7))))
        if len(name) in lengths:
            names.add(name)
    return sorted(names)


def test_known_secret_spans_match_reference_patterns(spark, cluster_like):
    texts = [
        f"🙂é password={HEX} and 日本 {FAKE_ACCESS_KEY} end",
        f"{{\"API_KEY\" : \"a.b/c+d=e-f_g\", 'Token'='{FAKE_ACCESS_KEY}'}}",
        "token=secret: abcdefghij, passwd=1234567, apikey:12345678",
        f"{HEX[:31]} {HEX}{HEX}g {FAKE_ACCESS_KEY[:15]} {FAKE_ACCESS_KEY[:16]} AKIA{FAKE_ACCESS_KEY}",
        "ſecret=abcdefghij toKen=abcdefghij password\t=abcdefghij",
        f"é secret = {'z' * 9}\n" * 3_000,
    ]
    rows = make_edge_case_rows() + [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[0]),
    ]
    documents = create_documents_df(spark, rows).selectExpr("*", "1 AS secrets")

    scanned_df = with_secrets(documents)

    assert_rows(
        scanned_df.select("doc_id", "secrets"),
        [(k, find_known_secrets(t)) for k, t in rows],
    )
    assert_extra_columns_preserved(scanned_df)


def test_z_scores_are_standardized_for_random_tokens_and_extreme_for_patterns(spark):
    alphabet = ENCODINGS[5].alphabet
    patterns = {"uniformity_z": "aB3" * 20, "runs_z": alphabet, "serial_z": alphabet}
    tokens = [random_token(seed, alphabet, 60) for seed in range(1_000)]
    tokens_df = create_small_dataframe(
        spark, zip([*tokens, *patterns.values(), "a+b-c_d", None]), "token string"
    )

    results = {row.token: row for row in with_test_results(tokens_df).collect()}

    for score_col, pattern in patterns.items():
        z_scores = [results[token][score_col] for token in tokens]
        assert (np.mean(z_scores), np.std(z_scores)) == pytest.approx((0, 1), abs=0.1)
        assert abs(results[pattern][score_col]) > 6
    assert {results[token].encoding for token in tokens} == {"base62"}
    assert results["a+b-c_d"].p_value is None and results[None].p_value is None


def test_false_discovery_rate_is_controlled_per_length_class(spark):
    families = {8: [2**-10, 2**-7, 2**-5, *[0.5] * 7], 9: [2**-5, 2**-5, 2**-5, 0.5]}
    rows = [
        ("hex", family, p) for family, p_values in families.items() for p in p_values
    ]
    schema = "encoding string, length_class int, p_value double, token_hash int"
    p_values_df = create_small_dataframe(
        spark, [(*row, index) for index, row in enumerate(rows)], schema
    )

    significant_df = apply_benjamini_hochberg(p_values_df, 0.05).select(
        "length_class", "p_value"
    )

    assert_rows(significant_df, [(8, 2**-10), (8, 2**-7), *[(9, 2**-5)] * 3])


def test_detects_standalone_keys_among_long_identifiers(spark):
    rng = random.Random(1)
    keys = [
        random_token(seed, e.alphabet, 40) for e in ENCODINGS[1:] for seed in range(40)
    ]
    identifiers = []
    for _ in range(400):
        parts = rng.sample(NAME_PARTS, rng.randint(4, 7))
        identifiers += [
            "".join(parts),
            "".join(map(str.title, parts)),
            "_".join(parts).upper(),
        ]
        identifiers += ["/".join(parts), "".join(parts).upper()]
    rows = [
        (doc_id, f"é see {token}, then")
        for doc_id, token in enumerate(keys + identifiers)
    ]

    secrets_df = with_secrets(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )

    span_counts = Counter(
        (doc_id < len(keys), *span) for doc_id, *span in secrets_df.collect()
    )
    n_true_positives = span_counts.pop((True, "random", 6, 46))
    assert n_true_positives >= 0.9 * len(keys)
    assert span_counts.total() <= 0.05 * n_true_positives


def test_detects_rare_short_keys(spark):
    keys = {random_token(seed, ENCODINGS[5].alphabet, 24) for seed in range(100)}
    rows = enumerate([*keys, *camel_case_names(10_000, range(23, 32))])

    flagged_df = with_secrets(create_documents_df(spark, rows)).where(
        "size(secrets) > 0"
    )

    detected = {row.text for row in flagged_df.select("text").collect()}
    assert len(detected & keys) >= 70
    assert len(detected - keys) <= 0.05 * len(detected)


def test_identifier_false_positive_rate_stays_within_significance_level(spark):
    # The null distribution is fitted per length class, here from 30, 300 and 3,000 names.
    lengths_by_count = {30: range(16, 22), 300: range(32, 45), 3_000: range(23, 32)}
    names = [
        name
        for count, lengths in lengths_by_count.items()
        for name in camel_case_names(count, lengths)
    ]
    tokens_df = create_small_dataframe(
        spark, enumerate(names), "token_hash bigint, token string"
    )

    results_pdf = with_fitted_null(with_test_results(tokens_df)).toPandas()

    for _, p_values in results_pdf.groupby("length_class").p_value:
        for alpha in (0.001, 0.01, 0.05):
            expected = alpha * len(p_values)
            assert (p_values <= alpha).sum() <= expected + 3 * expected**0.5


def test_min_token_length_is_configurable(spark):
    rows = [
        (seed, random_token(seed, ENCODINGS[5].alphabet, 18)) for seed in range(100)
    ]
    documents = create_documents_df(spark, rows)

    assert (
        with_secrets(documents, min_random_chars=16).where("size(secrets) > 0").count()
        >= 50
    )
    with pytest.raises(ValueError, match="at least 8"):
        with_secrets(documents, min_random_chars=7)


def test_many_sequential_ids_do_not_cause_false_positives(spark):
    order_ids = [f"Order{number:019}" for number in range(5_000)]
    rows = enumerate(order_ids + camel_case_names(1_000, range(23, 32)))

    assert_rows(
        with_secrets(create_documents_df(spark, rows)).where("size(secrets) > 0"), []
    )


def test_detects_keys_embedded_in_mixed_alphabet_tokens(spark):
    templates = ["é example.com/my-team/{} ü", "é a+b_{}/c-d ü"]
    keys = [random_token(seed, ENCODINGS[5].alphabet, 40) for seed in range(100)]
    rows = [
        (doc_id, templates[doc_id % 2].format(key)) for doc_id, key in enumerate(keys)
    ]
    clean_row = (100, "example.com/my-team/internal/service/connection_timeout_handler")
    documents = create_documents_df(spark, [*rows, clean_row])

    detected = dict(with_secrets(documents).select("doc_id", "secrets").collect())
    redacted = dict(redact_secrets(documents).select("doc_id", "text").collect())

    assert (detected.pop(100), redacted[100]) == ([], clean_row[1])
    assert sum(map(bool, detected.values())) >= 95
    for (doc_id, text), key in zip(rows, keys, strict=True):
        if detected[doc_id]:
            [(_, start, end)] = detected[doc_id]
            assert key in text[start:end]
            assert redacted[doc_id] == f"{text[:start]}[REDACTED]{text[end:]}"


def test_redacts_only_secret_values(spark, cluster_like):
    key = random_token(3, ENCODINGS[6].alphabet, 86) + "=="
    redactions = {
        f"🙂 password = '{HEX}' é": "🙂 password = '[REDACTED]' é",
        f"{FAKE_ACCESS_KEY} ü {HEX}": "[REDACTED] ü [REDACTED]",
        f"token=abc.{HEX}.def; {key}.": "token=[REDACTED]; [REDACTED].",
    }
    rows = make_edge_case_rows() + [(1, text) for text in redactions] * 2

    redacted_df = redact_secrets(create_documents_df(spark, rows))

    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(k, redactions.get(t, t)) for k, t in rows],
    )
    assert_extra_columns_preserved(redacted_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows(with_secrets(create_documents_df(spark, [])), [])


def test_job_matches_reference_on_sample(sample):
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        spans = find_known_secrets(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))

    assert_rows(sample.run(jobs.scan_for_secrets), expected)
