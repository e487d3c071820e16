"""Grammar-compressed storage for a tokenized corpus, readable by document or token position.

A store is a directory with two Parquet tables:

``shards``
    One file per key range partition (a *part*), and one row per shard of consecutive documents.
    Each row holds their ``keys`` and ``lengths``, the shard's token ``offset`` within the part, and
    the tokens as ``grammars``. A shard has one grammar unless a single document exceeds its size.
    Rules, expansion lengths and the sequence are 32-bit integers; see ``arrays.compress_ints``.
``parts``
    The global token offset (``part_start``) and token count of each part. This table is written
    last, so its presence marks the store as complete.

Each table is published only once fully written, so an interrupted write is safe to retry.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from traitlens.functions.sql import quote
from traitlens.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    decompress_ints,
)
from traitlens.llm.grammar import MAX_TOKENS, Grammar, compress
from traitlens.llm.rows import get_sql_type, sanitize_text
from traitlens.llm.staging import WorkerSingleton
from traitlens.llm.tokenizer import BATCH_BYTES, Tokenizer, distribute_tokenizer
from traitlens.operators.reshape import aggregate
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import exists
from traitlens.sources.outputs import publish, replace_table

SHARD_TOKENS = 2**18

_ARRAYS = ("left", "right", "lengths", "sequence")
_GRAMMAR = pa.struct(
    {
        "n_tokens": pa.int64(),
        "first_rule": pa.int64(),
        **dict.fromkeys(_ARRAYS, pa.binary()),
    }
)


def write_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    store: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write them to a new store in key order.

    Null keys sort first, and ties are broken by a hash of the text. Duplicate rows are preserved
    and other columns are ignored. A null or empty text is stored as just ``end_id``, and a very
    long text spans several grammars. Empty input creates an empty store. An incomplete store is
    overwritten, while a complete one raises ``FileExistsError``.
    """
    if not 0 < shard_tokens <= MAX_TOKENS:
        raise ValueError(f"shard_tokens must be from 1 to {MAX_TOKENS}")
    spark = documents.sparkSession
    if exists(spark, f"{store}/parts"):
        raise FileExistsError(f"a complete token store already exists at {store}")
    texts = documents.select(
        F.col(quote(key)).alias("id"), sanitize_text(text).alias("text")
    )
    sort_keys = ["id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    tokenizer = distribute_tokenizer(spark, tokenizer_path)
    shards = sorted_texts.mapInArrow(
        partial(
            _make_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens
        ),
        f"part bigint, offset bigint, n_tokens bigint, keys array<{get_sql_type(texts, 'id')}>,"
        f" lengths array<bigint>, grammars array<{from_arrow_type(_GRAMMAR).simpleString()}>",
    )
    # Small row groups let readers skip shards they don't need.
    parquet_options = {
        "parquet.block.size": 8 * 2**20,
        "parquet.page.size.row.check.min": 1,
    }
    publish(
        spark,
        shards.write.format("parquet").options(**parquet_options),
        f"{store}/shards",
    )

    part_sizes = aggregate(
        spark.read.parquet(f"{store}/shards"), ["part"], part_tokens="sum(n_tokens)"
    )
    part_start = "sum(part_tokens) OVER (ORDER BY part) - part_tokens AS part_start"
    replace_table(part_sizes.selectExpr("*", part_start), f"{store}/parts")


def read_documents(spark: SparkSession, store: str, key: str = "doc_id") -> DataFrame:
    """Read each document's ``key``, ``start`` (global token offset) and token ``ids``."""
    shards = _read_shards_with_offsets(spark, store)
    documents = shards.mapInArrow(
        _decompress_shards, f"{_key_and_start_schema(shards)}, ids array<int>"
    )
    return documents.withColumnRenamed("id", key)


def read_checksums(spark: SparkSession, store: str, key: str = "doc_id") -> DataFrame:
    """Like ``read_documents``, but return ``n_tokens`` and ``ids_crc32`` instead of the ids.

    Each shard is decompressed and checksummed in the same task, with ids as little-endian uint32.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents in _decompress_shards(batches):
            id_arrays = [
                ids.values.to_numpy().astype("<u4") for ids in documents["ids"]
            ]
            columns = {
                "n_tokens": list(map(len, id_arrays)),
                "ids_crc32": list(map(zlib.crc32, id_arrays)),
            }
            yield pa.record_batch(
                {"id": documents["id"], "start": documents["start"], **columns}
            )

    shards = _read_shards_with_offsets(spark, store)
    checksums = shards.mapInArrow(
        compute_checksums,
        f"{_key_and_start_schema(shards)}, n_tokens bigint, ids_crc32 bigint",
    )
    return checksums.withColumnRenamed("id", key)


def read_span(spark: SparkSession, store: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as chunks with ``start`` and ``ids`` columns.

    Only parts that overlap the range are read, and only overlapping grammar rules are expanded.
    """

    def extract_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offset = shard["start"].as_py()
            for serialized in shard["grammars"].as_py():
                if len(
                    ids := _deserialize_grammar(serialized).extract(
                        start - offset, stop - offset
                    )
                ):
                    chunk = {
                        "start": [max(start, offset)],
                        "ids": to_list_array(ids, [0, len(ids)]),
                    }
                    yield pa.record_batch(chunk)
                offset += serialized["n_tokens"]

    parts = spark.read.parquet(f"{store}/parts")
    overlapping_parts = parts.where(
        f"part_start < {stop} AND part_start + part_tokens > {start}"
    )
    first_part, last_part = overlapping_parts.selectExpr(
        "min(part)", "max(part)"
    ).first()
    shards = _read_shards_with_offsets(spark, store).where(
        F.col("part").between(first_part, last_part)
    )
    overlapping_shards = shards.where(f"start < {stop} AND start + n_tokens > {start}")
    return overlapping_shards.mapInArrow(extract_span, "start bigint, ids array<int>")


def _read_shards_with_offsets(spark: SparkSession, store: str) -> DataFrame:
    # The parts table has one row per write task, so it is small enough to broadcast.
    parts = F.broadcast(spark.read.parquet(f"{store}/parts"))
    shards = spark.read.parquet(f"{store}/shards").join(parts, "part")
    return shards.withColumn("start", F.expr("part_start + offset"))


def _key_and_start_schema(shards: DataFrame) -> str:
    return (
        f"id {shards.schema['keys'].dataType.elementType.simpleString()}, start bigint"
    )


def _make_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WorkerSingleton[Tokenizer],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        encoded = tokenizer.get().encode(batch["text"])
        tokens = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy() + 1)
        for start, stop in pairwise(_compute_shard_boundaries(offsets, shard_tokens)):
            ids = tokens[offsets[start] : offsets[stop]]
            chunks = np.split(ids, range(shard_tokens, len(ids), shard_tokens))
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [tokens_written],
                    "n_tokens": [len(ids)],
                    "keys": to_list_array(batch["id"], [start, stop]),
                    "lengths": [np.diff(offsets[start : stop + 1])],
                    "grammars": pa.array(
                        [list(map(_compress_tokens, chunks))], pa.list_(_GRAMMAR)
                    ),
                }
            )
            tokens_written += len(ids)


def _compute_shard_boundaries(offsets: np.ndarray, shard_tokens: int) -> list[int]:
    """Return boundaries that greedily pack whole documents into shards, at least one per shard."""
    boundaries = [0]
    while (start := boundaries[-1]) < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + shard_tokens, "right")) - 1
        boundaries.append(max(stop, start + 1))
    return boundaries


def _decompress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        ids = np.concatenate(
            [
                _deserialize_grammar(serialized).expand()
                for serialized in shard["grammars"].as_py()
            ]
        )
        offsets = lengths_to_offsets(shard["lengths"].values.to_numpy())
        starts = shard["start"].as_py() + offsets[:-1]
        yield pa.record_batch(
            {
                "id": shard["keys"].values,
                "start": starts,
                "ids": to_list_array(ids, offsets),
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _compress_tokens(tokens: np.ndarray) -> dict:
    grammar = compress(tokens)
    arrays = {name: compress_ints(getattr(grammar, name)) for name in _ARRAYS}
    return {"n_tokens": len(tokens), "first_rule": grammar.first_rule, **arrays}


def _deserialize_grammar(serialized: dict) -> Grammar:
    return Grammar(
        serialized["first_rule"],
        *(decompress_ints(serialized[name], np.int32) for name in _ARRAYS),
    )
