"""Test token counts against the reference tokenizer libraries run on unsplit texts."""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.brute_force import load_reference_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from traitlens.llm import jobs, tokenizer
from traitlens.llm.arrays import slice_by_bytes
from traitlens.llm.token_counts import with_token_counts
from traitlens.llm.tokenizer import Tokenizer, vocabulary_path

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_encoder(spark, name):
    encode = load_reference_encoder(name)
    rows = make_edge_case_rows()
    documents = create_documents_df(spark, rows).selectExpr("*", "-1 AS n_tokens")

    counts_df = with_token_counts(documents, vocabulary_path(name), batch_bytes=5_000)

    expected = [
        (key, len((text or "").encode()), len(encode(text))) for key, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_extra_columns_preserved(counts_df)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_and_cache_eviction_do_not_change_tokens(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "_PIECE_CHARS", 1)
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 30_000)
    encode = load_reference_encoder(name)
    chunked_tokenizer = Tokenizer(
        Path(name).suffix, Path(vocabulary_path(name)).read_bytes()
    )
    rng = random.Random(1)
    fragments = [*"".join(EDGE_CASE_TEXTS[2:9]), *" " * 40, "'s", "<|endoftext|>"]

    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(100)
        ]
        assert chunked_tokenizer.encode(pa.array(texts)).to_pylist() == list(
            map(encode, texts)
        )


def test_batches_are_balanced_by_bytes_not_rows():
    texts = pa.array(["a" * 5_000] * 4 + ["b" * 68] * 200)

    assert [len(batch) for batch in slice_by_bytes(texts, 10_000)] == [2, 2, 100, 100]


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        with_token_counts(
            create_documents_df(spark, []), vocabulary_path(TOKENIZER_FILES[0])
        ),
        [],
    )


def test_job_matches_reference_on_sample_data(sample):
    encode = load_reference_encoder(jobs.WORD_TOKENIZER)
    sizes = [
        (key, len((text or "").encode()), len(encode(text)))
        for key, text in read_table_rows(sample, "documents", "doc_id", "text")
    ]

    assert_rows(sample.run(jobs.count_tokens), [(*row, row[2] > 2048) for row in sizes])
