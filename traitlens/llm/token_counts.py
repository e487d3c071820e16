"""Count tokens within each partition, without shuffling or storing token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrays import slice_by_bytes
from traitlens.llm.rows import sanitize_text
from traitlens.llm.tokenizer import BATCH_BYTES, distribute_tokenizer


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, replacing them if they already exist.

    Texts are encoded in batches of about ``batch_bytes``, regardless of row count, and are split
    only at tokenizer-safe boundaries, so counts are exact even for very long texts. Both counts
    are 0 for null or empty text. Duplicate rows are preserved, and empty input gives empty output.
    """
    tokenizer = distribute_tokenizer(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = map(tokenizer.get().lengths, slice_by_bytes(texts, batch_bytes))
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    n_bytes = F.octet_length(sanitize_text(text)).cast("bigint")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(sanitize_text(text))}
    )
