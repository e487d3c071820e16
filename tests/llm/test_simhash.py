"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import hamming_distances, simhash, min_component_keys
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from traitlens.llm import jobs
from traitlens.llm.components import component_roots
from traitlens.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from traitlens.runtime.literals import create_small_dataframe


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    keys = [key for key, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    components = min_component_keys(keys, hamming_distances(fingerprints) <= 2)
    return list(zip(keys, fingerprints, components, strict=True))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_find_hamming_pairs_returns_each_pair_once(spark, max_distance):
    rng = random.Random(max_distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    hashes += [1 << bit for bit in range(64)]
    for _ in range(200):
        hashes.append(
            rng.choice(hashes[:5] + hashes[69:]) ^ 1 << rng.choice([0, 63, *range(64)])
        )
    df = create_small_dataframe(
        spark, [(signed(fp),) for fp in hashes], "fingerprint bigint"
    )

    pairs = find_hamming_pairs(df, max_distance).selectExpr("sort_array(array(*))")

    distinct = sorted(set(hashes), key=signed)
    pair_indices = np.argwhere(np.triu(hamming_distances(distinct) <= max_distance, 1))
    assert_rows(
        pairs, [([signed(distinct[a]), signed(distinct[b])],) for a, b in pair_indices]
    )


def test_component_roots_on_long_path_and_large_star_graphs(spark, cluster_like):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_600)),
        (700, 700),
    ]
    rng.shuffle(edges)

    roots = component_roots(create_small_dataframe(spark, edges, "a bigint, b bigint"))

    star_roots = [(node, 1_000) for node in [*range(1_001, 1_600), 5_000]]
    assert_rows(roots, [(node, -100) for node in range(-99, 100)] + star_roots)


def test_groups_edge_cases_exact_duplicates_and_near_duplicates(spark, cluster_like):
    long_text = generate_text(1, 3_000)
    near_duplicates = [
        (key, f"{long_text} {generate_text(key, key)}") for key in range(1, 30)
    ]
    duplicates = [(key, "The same Text, again and again") for key in range(100, 400)]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + duplicates
        + [(None, long_text), (7, "THE same text,\tagain")]
    )

    groups = near_duplicate_groups(create_documents_df(spark, rows))

    expected = [
        (key, signed(fp), component) for key, fp, component in expected_groups(rows)
    ]
    assert len({fp for _, fp, component in expected if component == 1}) > 2
    assert_rows(groups.select("doc_id", "fingerprint", "component_id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, cluster_like):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (3, a),
        (1, a),
        (1, a),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (9, d),
        (5, None),
    ]

    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, (6, ""), (7, " ")])
    )

    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, a), (1, b), (None, c), (9, d), (5, None)],
    )
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(create_documents_df(spark, [])), [])


def test_job_matches_reference_on_sample_data(sample):
    groups = expected_groups(read_table_rows(sample, "documents", "doc_id", "text"))

    expected = [(key, f"{fp:016x}", component) for key, fp, component in groups]
    assert_rows(sample.run(jobs.group_near_duplicates), expected)
