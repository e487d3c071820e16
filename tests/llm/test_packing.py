"""Tests packing against the reference tokenizer, exhaustive search and naive best-fit decreasing."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from traitlens.llm import jobs
from traitlens.llm.bin_packing import best_fit_decreasing, lower_bound, repack
from traitlens.llm.packing import ID_TYPE, assemble_sequences, tokenize_and_chunk, pack
from traitlens.llm.tokenizer import Tokenizer, vocabulary_path

SMALL_PROBLEMS = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.lists(st.integers(1, capacity), max_size=8), st.just(capacity)
    )
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ab sé1 '.,<|\n\t\xa0\x85\u2003\u3000\x1c日", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def library():
    return brute_force.load_reference_encoder(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer():
    with open(vocabulary_path(jobs.BYTE_TOKENIZER), "rb") as file:
        return Tokenizer(".json", file.read())


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def naive_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    return lower_bound(np.bincount(np.array(lengths, int), minlength=capacity + 1))


def expected_chunks(rows, encode, end_id: int, capacity: int) -> list[tuple]:
    chunks = []
    for key, text in rows:
        ids = np.array([*encode(text), end_id], ID_TYPE)
        for chunk_index, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            chunks.append(
                (key, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    return chunks


def count_contiguous_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_df.filter("sequence_id IS NOT NULL").collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(SMALL_PROBLEMS)
def test_optimum_is_between_lower_bound_and_heuristic_bin_counts(problem):
    lengths, capacity = problem
    bins = best_fit_decreasing(range(len(lengths)), lengths, capacity)
    repacked = repack(bins, lengths, capacity, bound=0)

    loads = [
        sorted(sum(lengths[item] for item in items) for items in b)
        for b in (bins, repacked)
    ]
    assert loads[0] == naive_best_fit(lengths, capacity)
    assert max(loads[1], default=0) <= capacity
    assert sorted(item for items in repacked for item in items) == list(
        range(len(lengths))
    )
    assert (
        bin_count_lower_bound(*problem)
        <= optimal_bin_count(*problem)
        <= len(repacked)
        <= len(bins)
    )


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([51] * 9, 9), ([34] * 9, 5), ([26] * 10, 4), ([80, 80, 30], 3)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, fewest):
    assert sum(lengths) <= 100 * (fewest - 1)
    assert bin_count_lower_bound(lengths, 100) == fewest


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(EDGE_CASE_FRAGMENTS).map("".join), min_size=1))
def test_pretokenization_preserves_token_ids(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_chunks_packs_and_assembles_edge_case_documents(spark, cluster_like, library):
    rows, capacity = make_edge_case_rows(), 100
    path = vocabulary_path(jobs.BYTE_TOKENIZER)
    packing = pack(
        tokenize_and_chunk(create_documents_df(spark, rows), path, 7, capacity),
        capacity,
    )

    chunks = expected_chunks(rows, library, 7, capacity)
    assert_rows(packing.pieces.drop("sequence_id", "offset"), chunks)
    assert count_contiguous_sequences(packing.pieces, capacity) == packing.n_sequences
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packing.pieces).collect()
    }
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(c[-1]) for c in chunks
    )
    for chunk in packing.pieces.collect():
        sequence = sequences[chunk.sequence_id]
        index = [0, *accumulate(sequence.lengths)].index(chunk.offset)
        assert sequence.ids[chunk.offset * ID_TYPE.itemsize :].startswith(chunk.ids)
        assert (sequence["keys"][index], sequence.lengths[index]) == (
            chunk.doc_id,
            chunk.length,
        )


def test_exchange_rounds_outperform_global_best_fit_decreasing(spark):
    lengths = [random.Random(n).randint(40, 90) for n in range(3_000)]
    chunks_df = create_documents_df(spark, zip(lengths), "length int")

    packing = pack(chunks_df, 200, partition_pieces=500)

    assert count_contiguous_sequences(packing.pieces, 200) == packing.n_sequences
    assert (
        packing.lower_bound
        <= packing.n_sequences
        < 0.99 * len(naive_best_fit(lengths, 200))
    )
    certificates = packing.certificates.collect()
    first_round = [row for row in certificates if row["round"] == 0]
    assert len(first_round) == 6 < len(certificates)
    assert all(row.lower_bound < row.n_sequences for row in first_round)


def test_repacks_locally_optimal_partitions_when_globally_suboptimal(spark):
    chunks_df = create_documents_df(spark, zip([70, 30] * 300), "length int")

    packing = pack(chunks_df, 100, partition_pieces=100)

    first_round = packing.certificates.filter("round = 0").collect()
    assert sum(row.lower_bound for row in first_round) > 300
    assert count_contiguous_sequences(packing.pieces, 100) == packing.n_sequences == 300


def test_stops_after_one_round_when_lower_bound_is_reached(spark):
    packing = pack(
        create_documents_df(spark, zip([60] * 500), "length int"),
        100,
        partition_pieces=100,
    )

    assert packing.n_sequences == packing.lower_bound == 500
    assert {row["round"] for row in packing.certificates.collect()} == {0}


def test_handles_invalid_lengths_and_column_name_collisions(spark):
    rows = [(length, "mine", -1, -1) for length in (None, 0, -3, 11, 10, 10)]
    chunks_df = create_documents_df(
        spark, rows, "size int, item string, offset int, sequence_id int"
    )

    packed_df = pack(chunks_df, 10, "size").pieces

    assignments_df = packed_df.selectExpr(
        "size", "item", "offset", "sequence_id IS NOT NULL"
    )
    assert_rows(
        assignments_df, [(n, "mine", 0 if n == 10 else None, n == 10) for n, *_ in rows]
    )
    assert_extra_columns_preserved(packed_df)


def test_empty_input_returns_no_sequences(spark):
    path = vocabulary_path(jobs.BYTE_TOKENIZER)
    packing = pack(tokenize_and_chunk(create_documents_df(spark, []), path, 0))

    assert packing.n_sequences == packing.lower_bound == 0
    assert assemble_sequences(packing.pieces).isEmpty()


def test_job_matches_reference_on_sample(sample, library):
    packed_df = sample.run(jobs.pack_documents)

    chunks = expected_chunks(
        read_table_rows(sample, "documents", "doc_id", "text"), library, 0, 2_048
    )
    expected = [(*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = [chunk[3] for chunk in chunks]
    assert count_contiguous_sequences(packed_df, 2_048) <= len(
        naive_best_fit(lengths, 2_048)
    )
