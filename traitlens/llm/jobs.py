"""Jobs that apply each operator to a full table in a data directory.

Most jobs return reports with large results replaced by hashes, so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.llm import byte_bpe, packing, token_store
from traitlens.llm.collocations import mine_collocations
from traitlens.llm.conversation_repair import repair_report, repaired_turns
from traitlens.llm.decontamination import with_contamination
from traitlens.llm.embedding_dedup import embedding_groups
from traitlens.llm.html_text import with_main_text
from traitlens.llm.phrase_counts import MIN_COUNT
from traitlens.llm.quality import rate_quality
from traitlens.llm.repeats import with_repeats_removed
from traitlens.llm.rows import sanitize_text
from traitlens.llm.secret_scan import with_secrets
from traitlens.llm.simhash import near_duplicate_groups
from traitlens.llm.spans import covered_length
from traitlens.llm.tables import read_table, trusted_documents
from traitlens.llm.token_counts import with_token_counts
from traitlens.llm.tokenizer import vocabulary_path
from traitlens.runtime.sizing import use_all_cores
from traitlens.runtime.storage import new_staging_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2_048
END_ID = 2
PACKING_END_ID = 0


def count_tokens(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    documents = use_all_cores(_load_texts(spark, data), "doc_id")
    counts_df = with_token_counts(
        documents, vocabulary_path(WORD_TOKENIZER, tokenizers)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def encode_and_decode(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path(BYTE_RANKS, tokenizers))
    return byte_bpe.encode(_load_texts(spark, data), ranks, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(_load_texts(spark, data)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def scan_for_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts per known pattern."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_secrets_expr = "filter(secrets, s -> s.kind != 'random')"
    count_exprs = (
        f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("assign", "access", "hex")
    )
    return with_secrets(_load_texts(spark, data)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql(known_secrets_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def remove_repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and report removal counts and a hash per document."""
    return with_repeats_removed(_load_texts(spark, data)).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def classify_quality(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model fit on trusted documents."""
    documents = read_table(spark, data, "documents")
    return rate_quality(documents, trusted_documents(spark, data)).drop("row_key")


def extract_main_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data, "pages").select("page_id", "url", "html")
    return with_main_text(use_all_cores(pages, "page_id")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def store_tokens(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store, then read it back for per-document checksums.

    If ``output`` is omitted, the store is temporary and lasts only as long as the application.
    """
    store_path = output or new_staging_path(spark)
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizers)
    token_store.write_tokens(
        _load_texts(spark, data), tokenizer_path, store_path, END_ID
    )
    return token_store.read_checksums(spark, store_path)


def group_similar_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep per group."""
    return embedding_groups(read_table(spark, data, "embeddings"))


def find_benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    contamination_df = with_contamination(
        _load_texts(spark, data), read_table(spark, data, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def pack_documents(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Bin-pack document chunks into training sequences and return each chunk's placement.

    The number of sequences is minimized on a best-effort basis.
    """
    chunks = _load_document_chunks(spark, data, tokenizers)
    checksums_df = chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return packing.pack(checksums_df, CONTEXT_TOKENS).pieces


def build_training_sequences(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Build packed training sequences with their token ids and document boundaries."""
    packed = packing.pack(
        _load_document_chunks(spark, data, tokenizers), CONTEXT_TOKENS
    )
    return packing.assemble_sequences(packed.pieces)


def rank_collocations(
    spark: SparkSession, data: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Rank each language's frequent phrases by word association score."""
    return mine_collocations(read_table(spark, data, "documents"), min_count=min_count)


def audit_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make roles alternate."""
    return repair_report(read_table(spark, data, "conversations"))


def repair_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return repaired_turns(read_table(spark, data, "conversations"))


def _load_document_chunks(
    spark: SparkSession, data: str, tokenizers: str | None
) -> DataFrame:
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizers)
    return packing.tokenize_and_chunk(
        _load_texts(spark, data), tokenizer_path, PACKING_END_ID, CONTEXT_TOKENS
    )


def _load_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents").select("doc_id", "text")
