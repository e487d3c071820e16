"""Round-trip tests for Re-Pair grammars and the token store, covering full and range reads."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import load_reference_encoder
from tests.llm.support import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from traitlens.llm import jobs, token_store
from traitlens.llm.grammar import MIN_COUNT, compress
from traitlens.llm.token_store import read_documents, read_span, write_tokens
from traitlens.llm.tokenizer import vocabulary_path


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 5),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_expand_and_extract_round_trip(pattern, repeats, min_count, data):
    tokens = pattern * repeats
    start, stop = (data.draw(st.integers(0, len(tokens) + 1)) for _ in range(2))

    grammar = compress(np.array(tokens, np.int32), min_count)

    assert grammar.expand().tolist() == tokens
    assert grammar.extract(start, stop).tolist() == tokens[start:stop]


def test_most_frequent_overlapping_pair_is_replaced_first():
    grammar = compress(np.array([1, 2, 3, 1, 2, 3, 2, 3]), min_count=2)

    assert (grammar.left.tolist(), grammar.right.tolist()) == ([2, 1], [3, 4])
    assert (grammar.lengths.tolist(), grammar.sequence.tolist()) == ([2, 3], [5, 5, 4])


def test_repetitive_input_compresses_to_small_grammar():
    passage = np.random.default_rng(1).integers(0, 50_000, 500)

    for tokens in (np.tile(passage, 40), np.full(20_000, 7)):
        grammar = compress(tokens)
        assert len(grammar.sequence) + 2 * len(grammar.left) < 1_100


def test_repeated_passage_in_large_shard_compresses_to_one_symbol():
    rng = np.random.default_rng(1)
    passage = rng.permutation(500)
    noise = rng.integers(500, 50_000, (MIN_COUNT, 20_000))
    tokens = np.concatenate([part for block in noise for part in (block, passage)])

    grammar = compress(tokens)

    assert len(grammar.sequence) == noise.size + MIN_COUNT
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < MIN_COUNT
    assert grammar.expand().tolist() == tokens.tolist()


def test_edge_case_rows_round_trip_in_key_order_and_by_offset(
    spark, cluster_like, tmp_path
):
    encode = load_reference_encoder(jobs.WORD_TOKENIZER)
    rows = make_edge_case_rows() + [
        (key, generate_text(key, 50)) for key in range(40, 0, -1)
    ]
    store_path = str(tmp_path / "store")

    vocab_path = vocabulary_path(jobs.WORD_TOKENIZER)
    write_tokens(
        create_documents_df(spark, rows),
        vocab_path,
        store_path,
        end_id=2,
        shard_tokens=2_000,
    )

    documents = read_documents(spark, store_path)
    assert_rows(
        documents.drop("start"), [(key, [*encode(text), 2]) for key, text in rows]
    )
    stored_rows = sorted(documents.collect(), key=lambda row: row.start)
    keys = [-1 if row.doc_id is None else row.doc_id for row in stored_rows]
    assert keys == sorted(keys)
    assert [r.start for r in stored_rows] == [
        0,
        *accumulate(len(r.ids) for r in stored_rows[:-1]),
    ]
    stream = [token for row in stored_rows for token in row.ids]
    for start, stop in [(1, 2), (777, 30_001), (len(stream), len(stream) + 5)]:
        chunks = sorted(read_span(spark, store_path, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        vocabulary_path(jobs.WORD_TOKENIZER),
        str(tmp_path),
        2,
    )

    write_tokens(*args)

    assert_rows(read_documents(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError, match="already exists"):
        write_tokens(*args)


def test_write_interrupted_between_tables_can_be_retried(spark, tmp_path, monkeypatch):
    args = vocabulary_path(jobs.WORD_TOKENIZER), str(tmp_path), 2

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_store, "replace_table", raise_interrupted)
        write_tokens(create_documents_df(spark, [(1, "first try")]), *args)
    write_tokens(create_documents_df(spark, [(2, "second try")]), *args)

    ids = load_reference_encoder(jobs.WORD_TOKENIZER)("second try")
    assert_rows(read_documents(spark, str(tmp_path)), [(2, 0, [*ids, 2])])


def test_job_matches_reference_on_sample_data(sample):
    encode = load_reference_encoder(jobs.WORD_TOKENIZER)
    expected = []
    offset = 0
    for key, text in sorted(read_table_rows(sample, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((key, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)

    assert_rows(sample.run(jobs.store_tokens), expected)
