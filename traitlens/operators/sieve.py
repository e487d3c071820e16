"""A Bloom filter in Spark SQL that avoids shuffling rows that cannot match in a join."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import quote, unused_name
from traitlens.operators.reshape import aggregate

BLOOM_FILTER_MAX_BYTES_SETTING = "spark.traitlens.keyFilterBytes"
DEFAULT_BLOOM_FILTER_MAX_BYTES = 64 * 2**20

# These values give a false positive rate of about 0.5%.
_BYTES_PER_KEY = 2
_BITS_SET_PER_KEY = 4

# The filter is a table of pages, each an array of this many 64-bit words.
_PAGE_WORDS = 64


class BloomFilterSplit(NamedTuple):
    """Rows split by whether their key is possibly in the Bloom filter or definitely absent."""

    maybe_listed: DataFrame
    unlisted: DataFrame


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> BloomFilterSplit:
    """Split ``df`` without shuffling it, using a Bloom filter of a materialized table's keys.

    The broadcast filter is capped at ``spark.traitlens.keyFilterBytes``. Exceeding its capacity
    only adds false positives to ``maybe_listed``.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_MAX_BYTES_SETTING, str(DEFAULT_BLOOM_FILTER_MAX_BYTES)
        )
    )
    size_bytes = min(lookup_df.count() * _BYTES_PER_KEY, max_bytes)
    n_pages = max(1, math.ceil(size_bytes / (8 * _PAGE_WORDS)))

    def hash_expr(seed: int, n_buckets: int) -> str:
        return f"int(pmod(xxhash64({quote(key)}, {seed}), {n_buckets}))"

    page_col, words_col = (
        unused_name(name, df.columns) for name in ("_page", "_words")
    )
    page_idx = hash_expr(-1, n_pages)
    word_idx = hash_expr(-2, _PAGE_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, {hash_expr(seed, 64)})" for seed in range(_BITS_SET_PER_KEY)
    )

    # Cast the lookup keys, since equal values of different types can hash differently.
    keys = lookup_df.select(F.col(quote(key)).cast(dict(df.dtypes)[key]).alias(key))
    masks = keys.selectExpr(
        f"{page_idx} AS {page_col}", f"{word_idx} AS word", f"{mask} AS bits"
    )
    word_masks = aggregate(masks, [page_col, "word"], bits="bit_or(bits)")
    sparse = aggregate(
        word_masks, [page_col], bits="map_from_entries(collect_list((word, bits)))"
    )
    dense_expr = (
        f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> coalesce(bits[word], 0L))"
    )
    probed = df.withColumn(page_col, F.expr(page_idx)).join(
        F.broadcast(sparse.selectExpr(page_col, f"{dense_expr} AS {words_col}")),
        page_col,
        "left",
    )
    may_match = F.expr(f"(~coalesce({words_col}[{word_idx}], 0L) & ({mask})) = 0")
    return BloomFilterSplit(
        probed.filter(may_match).drop(page_col, words_col),
        probed.filter(~may_match).drop(page_col, words_col),
    )
