"""Near-duplicate detection with SimHash and an anchor-points similarity join (Afrati et al., 2012).

The anchors are the 64-bit words whose set bit positions XOR to zero: a Hamming code with one free
bit. Its covering radius is 1, so every fingerprint has a *home* anchor at most one bit away, and
any value within d bits of the fingerprint is within 1 + d bits of that anchor. Each distinct
fingerprint therefore probes all anchors within 1 + d bits and is compared with the fingerprints
assigned to them. An anchor is the home of at most 64 fingerprints, regardless of the corpus.
"""

from collections import defaultdict
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import quote
from traitlens.llm.components import with_representatives
from traitlens.llm.rows import join_findings, select_keyed_texts, row_key
from traitlens.llm.staging import stage
from traitlens.operators.reshape import aggregate
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import new_staging_path, temporary_stages

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_COVERING_RADIUS = 1

# A fingerprint has about 700 candidate anchors at distance 2, 11,000 at 3 and 130,000 at 4.
_MAX_SUPPORTED_DISTANCE = 3

# Shingle hash bits are summed in batches of this size so that 16-bit counters cannot overflow.
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the unique pairs of distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    spark = fingerprints.sparkSession
    distinct = fingerprints.select("fingerprint").distinct()
    # Rows are exploded after this shuffle, so its partitions must not be coalesced by current size.
    assigned = distinct.repartition(
        task_count(spark), F.xxhash64("fingerprint")
    ).selectExpr(
        "fingerprint",
        f"{_syndrome_sql('fingerprint')} AS syndrome",
        "fingerprint ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome)) AS home",
    )
    build_side = assigned.selectExpr("home AS anchor", "fingerprint AS resident")
    flip_masks = F.broadcast(
        _build_anchor_flip_table(spark, _COVERING_RADIUS + max_distance)
    )
    exploded = assigned.join(flip_masks, "syndrome").selectExpr(
        "*", "explode(steps) AS step"
    )
    # A pair would match at both of its home anchors, so probe only the smaller one.
    probe_side = exploded.filter("(fingerprint ^ step) <= home").selectExpr(
        "fingerprint ^ step AS anchor", "fingerprint AS visitor"
    )
    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    pairs = candidates.filter(
        f"bit_count(visitor ^ resident) BETWEEN 1 AND {max_distance}"
    )
    # Pairs with the same home anchor appear in both orders, so deduplicate them. A fingerprint that
    # differs from the anchor only in bit 0 is itself an anchor, and so has a different home.
    has_same_home = "bit_count(visitor ^ anchor) <= 1 AND (visitor ^ anchor) != 1"
    unique_pairs = pairs.filter(f"NOT ({has_same_home}) OR visitor < resident")
    return unique_pairs.select("visitor", "resident")


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id``, ``is_leader`` and ``row_key`` per row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest key in a row's connected component. Null, empty and blank texts
    have fingerprint 0 and are matched like any other; very long texts are hashed in full. Rows with
    null or duplicate keys are included, and a component with only null keys has a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(data.as_py(), shingle_words) for data in texts), pa.int64()
        )

    spark = documents.sparkSession
    result_path = new_staging_path(spark)
    with temporary_stages(spark):
        node = fingerprint_udf(F.col("text").cast("binary")).alias("node")
        members = stage(
            select_keyed_texts(documents, key, text).select("row_key", node)
        )
        edges = find_hamming_pairs(
            members.selectExpr("node AS fingerprint"), max_distance
        )
        groups = with_representatives(members, edges).selectExpr(
            f"row_key.id AS {quote(key)}",
            "node AS fingerprint",
            "leader.id AS component_id",
            "row_key = leader AS is_leader",
            "row_key",
        )
        return stage(groups, result_path)


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, preserving all columns.

    The row with the smallest key is kept. Ties are broken by row content.
    """
    groups = near_duplicate_groups(documents, key, text, shingle_words, max_distance)
    key_counts = aggregate(groups, ["row_key", "is_leader"], n="count(*)")
    duplicate_keys = stage(key_counts.filter("NOT is_leader OR n > 1"))
    key_expr = row_key(key, text)
    unique_rows = join_findings(documents, key_expr, duplicate_keys, "left_anti")
    if (tied_keys := duplicate_keys.filter("is_leader")).isEmpty():
        return unique_rows
    row_struct = F.struct(*map(quote, documents.columns))
    tied_groups = join_findings(documents, key_expr, tied_keys, "left_semi").groupBy(
        key_expr
    )
    deduped = tied_groups.agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("winner")
    )
    return unique_rows.unionByName(deduped.select("winner.*"))


def _syndrome_sql(word: str) -> str:
    """Build SQL for the XOR of a word's set bit positions, with one parity check per result bit."""
    checks = []
    for bit in range((_BITS - 1).bit_length()):
        mask = sum(1 << position for position in range(_BITS) if position >> bit & 1)
        checks.append(f"shiftleft(bit_count({word} & {mask - 2**_BITS}L) & 1, {bit})")
    return " | ".join(checks)


def _build_anchor_flip_table(spark: SparkSession, radius: int) -> DataFrame:
    """Map each of the 64 syndromes to all XOR masks of up to ``radius`` bits giving an anchor."""
    lookup = defaultdict(list)
    for n_flips in range(radius + 1):
        for positions in combinations(range(_BITS), n_flips):
            lookup[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    signed = (
        (s, np.array(masks, np.uint64).view(np.int64)) for s, masks in lookup.items()
    )
    return create_small_dataframe(spark, signed, "syndrome int, steps array<bigint>")
