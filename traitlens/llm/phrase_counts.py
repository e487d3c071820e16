"""Compute exact counts of frequent phrases without shuffling individual occurrences.

1. Read the texts once and stage them as blocks of word IDs.
2. For each phrase length, prune phrases that cannot be frequent: those containing a pruned phrase
   (the Apriori rule), and those whose hash bucket is below the minimum count (Park, Chen and Yu,
   1995). Neither test drops a frequent phrase.
3. Select as candidates the remaining phrases that reach a proportional fraction of the minimum
   count in some chunk, as every frequent phrase must (Savasere, Omiecinski and Navathe, 1995).
4. Build double-array tries from the candidates and broadcast them. Each task matches its blocks
   against the tries and counts the accepting states, and the per-task counts are summed.

Counts are pre-aggregated per chunk and shuffled as compressed pages of consecutive IDs.
Bucket flags and tries that exceed the broadcast limit are broadcast in splits, one per pass over
the blocks. Their size is proportional to the corpus word count divided by ``min_count``, so scale
``min_count`` with the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from traitlens.functions.sql import quote
from traitlens.llm import double_array, word_blocks
from traitlens.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    compress_ints,
    compress_words,
    find_runs,
    decompress_ints,
    decompress_words,
)
from traitlens.llm.double_array import PhraseTrie
from traitlens.llm.rows import sanitize_text
from traitlens.llm.staging import stage
from traitlens.llm.word_blocks import WordBlock, read_blocks, read_chunks
from traitlens.operators.joins import lookup_join
from traitlens.operators.reshape import aggregate
from traitlens.runtime.sizing import task_count, use_all_cores
from traitlens.runtime.storage import (
    rotate_staging_paths,
    new_staging_path,
    temporary_stages,
)

MIN_COUNT = 100
MAX_WORDS = 5
BROADCAST_BYTES = 32 * 2**20
UNKNOWN_LANGUAGE = "und"

_BLOCK_BYTES = 8 * 2**20
_CHUNK_WORDS = 2**22

# Target average count per hash bucket, as a fraction of the minimum count.
_BUCKET_LOAD = 0.08
_PAGE_BUCKETS = 2**18
_POSTINGS = "page int, steps binary, counts binary"

# Approximate number of candidates per page during deduplication.
_PAGE_CANDIDATES = 2**17

# Phrase bytes per trie, as a fraction of the broadcast limit. A serialized trie is about as large.
_TRIE_SHARE = 1 / 8

Batches = Iterator[pa.RecordBatch]


def find_frequent_phrases(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find each ``phrase`` of 1 to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    ``f`` is the occurrence count, including overlaps, and ``n`` is the language's total word count.
    See ``word_blocks`` for tokenization. Null languages become ``und`` and null texts are treated
    as empty. Duplicate rows are counted, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or not 1 <= max_words < 255:
        raise ValueError("min_count is at least 1, and max_words from 1 to 254")
    spark = documents.sparkSession
    lang = F.coalesce(F.col(quote(language)).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(F.make_valid_utf8(lang), sanitize_text(text)).toDF(
        "lang", "text"
    )
    output_path = new_staging_path(spark)
    with temporary_stages(spark):
        staging_paths = rotate_staging_paths(spark)
        encode = partial(_encode_blocks, max_words=max_words)
        blocks = use_all_cores(texts, "text").mapInArrow(encode, word_blocks.SCHEMA)
        blocks = stage(blocks, next(staging_paths))
        totals = stage(aggregate(blocks, ["lang"], n="sum(n_open[0])"))
        for size in range(1, max_words + 1):
            blocks = _prune_rare_phrases(
                blocks, size, min_count, broadcast_bytes, staging_paths
            )
        tries = _build_tries(_generate_candidates(blocks, min_count), broadcast_bytes)
        counts = _count_candidates(blocks, tries, min_count)
        return stage(
            lookup_join(counts, totals, ["lang"], "inner", ["phrase"]), output_path
        )


def _encode_blocks(batches: Batches, max_words: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        languages = batch["lang"].dictionary_encode()
        order = np.argsort(languages.indices.to_numpy(), kind="stable")
        starts, _ = find_runs(languages.indices.to_numpy()[order])
        for lang, row_ids in zip(
            languages.dictionary, np.split(order, starts[1:]), strict=True
        ):
            yield WordBlock.of(
                lang.as_py(), batch["text"].take(row_ids), max_words
            ).to_batch()


def _prune_rare_phrases(
    blocks: DataFrame,
    size: int,
    min_count: int,
    broadcast_bytes: int,
    staging_paths: Iterator[str],
) -> DataFrame:
    """Prune the phrases of ``size`` words whose hash bucket count is below ``min_count``."""
    (n_unpruned,) = blocks.selectExpr(
        f"coalesce(sum(get(n_open, {size - 1})), 0)"
    ).first()
    n_pages = math.ceil(n_unpruned / max(_BUCKET_LOAD * min_count, 1) / _PAGE_BUCKETS)
    if not n_pages:
        return blocks

    def flag_frequent_buckets(
        postings: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        page, totals = _sum_page(postings)
        flags = np.packbits(totals >= min_count, bitorder="little").tobytes()
        yield pa.record_batch({"page": [page], "flags": [flags]})

    postings = blocks.mapInArrow(
        partial(_emit_bucket_counts, size=size, n_pages=n_pages), _POSTINGS
    )
    pages = stage(
        _group_by_page(postings, n_pages).applyInArrow(
            flag_frequent_buckets, "page bigint, flags binary"
        )
    )
    pages_per_split = max(8 * broadcast_bytes // _PAGE_BUCKETS, 1)
    for first_page in range(0, n_pages, pages_per_split):
        page_range = range(first_page, min(first_page + pages_per_split, n_pages))
        flags = pages.filter(F.col("page").between(page_range[0], page_range[-1]))
        prune = partial(_prune_blocks, size=size, n_pages=n_pages, share=page_range)
        blocks = _run_broadcast_pass(
            flags, blocks, prune, word_blocks.SCHEMA, next(staging_paths)
        )
    return blocks


def _run_broadcast_pass(
    share: DataFrame,
    blocks: DataFrame,
    map_func: Callable[[Batches, pa.Table], Batches],
    schema: str,
    output_path: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Broadcast a table of bounded size for one pass over the blocks, and stage the result."""
    broadcast_table = blocks.sparkSession.sparkContext.broadcast(share.toArrow())
    mapped = blocks.mapInArrow(
        lambda batches: map_func(batches, broadcast_table.value), schema
    )
    try:
        return stage(finish(mapped), output_path)
    finally:
        broadcast_table.destroy()


def _hash_phrases_to_buckets(
    block: WordBlock, size: int, n_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hash buckets of the unpruned phrases of ``size`` words."""
    starts, hashes = block.hashes(size)
    return starts, (hashes >> 16).view(np.int64) % (n_pages * _PAGE_BUCKETS)


def _emit_bucket_counts(batches: Batches, size: int, n_pages: int) -> Batches:
    """Yield pre-aggregated bucket counts, so even a hot phrase shuffles one value per chunk."""
    for chunk in read_chunks(batches, _CHUNK_WORDS):
        buckets = np.concatenate(
            [_hash_phrases_to_buckets(block, size, n_pages)[1] for block in chunk]
        )
        buckets.sort()
        starts, counts = find_runs(buckets)
        yield _to_postings(buckets[starts], counts)


def _to_postings(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Encode ascending IDs and their counts as one ``_POSTINGS`` row per non-empty page."""
    starts, lengths = find_runs(ids // _PAGE_BUCKETS)
    pages = [
        slice(start, start + length)
        for start, length in zip(starts, lengths, strict=True)
    ]
    deltas = (np.diff(ids[page] % _PAGE_BUCKETS, prepend=0) for page in pages)
    compressed = {
        name: pa.array(
            (compress_ints(part.astype(np.uint32)) for part in values), pa.binary()
        )
        for name, values in {
            "steps": deltas,
            "counts": (counts[page] for page in pages),
        }.items()
    }
    return pa.record_batch(
        {"page": (ids[starts] // _PAGE_BUCKETS).astype(np.int32), **compressed}
    )


def _group_by_page(df: DataFrame, n_pages: int) -> GroupedData:
    return df.repartitionById(
        min(n_pages, task_count(df.sparkSession)), "page"
    ).groupBy("page")


def _sum_page(postings: Batches) -> tuple[int, np.ndarray]:
    """Sum one page's postings and return the page number and the total count per ID."""
    totals = np.zeros(_PAGE_BUCKETS, np.int64)
    for posting in (row for batch in postings for row in batch.to_pylist()):
        offsets = np.cumsum(decompress_ints(posting["steps"], np.uint32))
        totals[offsets] += decompress_ints(posting["counts"], np.uint32)
    return posting["page"], totals


def _prune_blocks(
    batches: Batches, pages: pa.Table, size: int, n_pages: int, share: range
) -> Batches:
    """Prune the phrases that hash to infrequent buckets within the page range ``share``."""
    flags = np.zeros((len(share), _PAGE_BUCKETS // 8), np.uint8)
    for page in pages.to_pylist():
        flags[share.index(page["page"])] = np.frombuffer(page["flags"], np.uint8)
    for block in read_blocks(batches):
        starts, buckets = _hash_phrases_to_buckets(block, size, n_pages)
        buckets -= share.start * _PAGE_BUCKETS
        flag = (
            flags.take(buckets >> 3, mode="clip") >> (buckets.astype(np.uint8) & 7) & 1
        )
        is_rare = (flag == 0) & (buckets >= 0) & (buckets < 8 * flags.size)
        yield block.without(starts[is_rare], size).to_batch()


def _generate_candidates(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return a staged table with the ``lang`` and ``phrase`` of each distinct candidate."""
    sum_exprs = "sum(n_open[0])", "sum(aggregate(n_open, 0L, (total, n) -> total + n))"
    n_words, n_unpruned = (n or 1 for n in blocks.selectExpr(*sum_exprs).first())
    n_pages = math.ceil(n_unpruned / min_count / _PAGE_CANDIDATES)

    def deduplicate_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases_by_lang = defaultdict(set)
        for record in (row for batch in batches for row in batch.to_pylist()):
            phrases_by_lang[record["lang"]].update(
                decompress_words(record["phrases"]).to_numpy(False)
            )
        for lang, phrases in phrases_by_lang.items():
            yield pa.record_batch(
                {"lang": [lang] * len(phrases), "phrase": sorted(phrases)}
            )

    emit_candidates = partial(
        _emit_local_candidates, min_count=min_count, n_words=n_words, n_pages=n_pages
    )
    by_page = _group_by_page(
        blocks.mapInArrow(emit_candidates, "page int, lang string, phrases binary"),
        n_pages,
    )
    return stage(by_page.applyInArrow(deduplicate_page, "lang string, phrase string"))


def _emit_local_candidates(
    batches: Batches, min_count: int, n_words: int, n_pages: int
) -> Batches:
    """Yield the phrases whose relative frequency in a chunk is at least ``min_count / n_words``."""
    for chunk in read_chunks(batches, _CHUNK_WORDS):
        parts_by_lang = defaultdict(list)
        n_chunk_words = 0
        for block in chunk:
            parts_by_lang[block.lang] += block.phrases()
            n_chunk_words += len(block.codes)
        for lang, parts in parts_by_lang.items():
            phrase_arrays, counts = zip(*parts, strict=True)
            encoded = pa.concat_arrays(phrase_arrays).dictionary_encode()
            totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
            phrases = encoded.dictionary.filter(
                totals >= -(-min_count * n_chunk_words // n_words)
            ).sort()
            hashes = map(
                xxhash.xxh32_intdigest, phrases.cast(pa.binary()).to_numpy(False)
            )
            pages = (np.fromiter(hashes, np.int64) % n_pages).astype(np.int32)
            order = np.argsort(pages, kind="stable")
            starts, _ = find_runs(pages[order])
            compressed = [
                compress_words(phrases.take(indices))
                for indices in np.split(order, starts)[1:]
            ]
            if compressed:
                columns = {
                    "page": pages[order[starts]],
                    "lang": [lang] * len(compressed),
                }
                yield pa.record_batch({**columns, "phrases": compressed})


def _build_tries(candidates: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Build one trie per range of candidates, with its ``phrases`` and broadcast split (``share``).

    Phrase IDs are consecutive across all tries, and each trie's IDs start at ``first``.
    """
    trie_bytes = math.ceil(_TRIE_SHARE * broadcast_bytes)

    def build_partition_tries(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "phrase", trie_bytes):
            languages = batch["lang"].dictionary_encode().indices.to_numpy()
            for group in (
                batch.slice(*run) for run in zip(*find_runs(languages), strict=True)
            ):
                trie = PhraseTrie.of(group["phrase"])
                row = pa.RecordBatch.from_pylist(
                    [{"lang": group["lang"][0], **trie.to_row()}]
                )
                yield row.append_column(
                    "phrases", to_list_array(group["phrase"], [0, len(group)])
                )

    (n_bytes,) = candidates.selectExpr("coalesce(sum(octet_length(phrase)), 1)").first()
    n_partitions = min(
        math.ceil(n_bytes / trie_bytes), task_count(candidates.sparkSession)
    )
    partitioned = candidates.repartitionByRange(n_partitions, "lang", "phrase")
    tries = partitioned.sortWithinPartitions("lang", "phrase").mapInArrow(
        build_partition_tries,
        f"lang string, {double_array.SCHEMA}, phrases array<string>",
    )
    size_expr = " + ".join(
        f"octet_length({name})" for name, dtype in tries.dtypes if dtype == "binary"
    )
    stat_exprs = f"{size_expr} AS size", "size(phrases) AS n_phrases"
    tries = stage(
        tries.selectExpr("monotonically_increasing_id() AS trie", *stat_exprs, "*")
    )
    assignments = tries.selectExpr(
        "trie",
        f"(sum(size) OVER (ORDER BY trie) - size) DIV {broadcast_bytes} AS share",
        "sum(n_phrases) OVER (ORDER BY trie) - n_phrases AS first",
    )
    return tries.join(stage(assignments), "trie")


def _count_candidates(blocks: DataFrame, tries: DataFrame, min_count: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and count ``f`` for the candidates that reach ``min_count``."""
    stat_exprs = "coalesce(max(share), 0)", "coalesce(sum(n_phrases), 0)"
    last_split, n_candidates = tries.selectExpr(*stat_exprs).first()

    def filter_frequent(postings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, totals = _sum_page(postings)
        frequent = np.flatnonzero(totals >= min_count)
        yield pa.record_batch(
            {"entry": page * _PAGE_BUCKETS + frequent, "f": totals[frequent]}
        )

    def aggregate_counts(postings: DataFrame) -> DataFrame:
        by_page = _group_by_page(postings, n_candidates // _PAGE_BUCKETS + 1)
        return by_page.applyInArrow(filter_frequent, "entry bigint, f bigint")

    def count_split(share: int) -> DataFrame:
        split_tries = tries.filter(f"share = {share}").drop("phrases")
        return _run_broadcast_pass(
            split_tries, blocks, _count_trie_matches, _POSTINGS, finish=aggregate_counts
        )

    counts = reduce(DataFrame.union, map(count_split, range(last_split + 1)))
    exploded = tries.selectExpr(
        "first", "lang", "posexplode(phrases) AS (place, phrase)"
    )
    entries = exploded.selectExpr("first + place AS entry", "lang", "phrase")
    return stage(entries.join(counts, "entry").select("lang", "phrase", "f"))


def _count_trie_matches(batches: Batches, packed: pa.Table) -> Batches:
    """Count how often each phrase in the serialized tries occurs in one partition's blocks."""

    @cache
    def load_tries(lang: str) -> dict[int, PhraseTrie]:
        rows = packed.filter(pc.equal(packed["lang"], lang)).to_pylist()
        return {row["first"]: PhraseTrie.from_row(row) for row in rows}

    totals = defaultdict(int)
    for block in read_blocks(batches):
        for first_id, trie in load_tries(block.lang).items():
            totals[first_id] += trie.count(block.words, block.codes, block.reach)
    for first_id, counts in totals.items():
        matched = np.flatnonzero(counts)
        yield _to_postings(first_id + matched, counts[matched])
