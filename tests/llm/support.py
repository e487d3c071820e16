"""Synthetic texts, small DataFrames and assertion helpers for the corpus operator tests."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.data import Data
from traitlens.runtime.literals import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two   WORDS\n\n\nand more  \n",
    "It's what we'll do: don'T pay 1234.50 €!!",
    "Café café ́x ΟΔΟΣ ΑΣ.Β İı ß nbsp em\u0085nel \x1c\x1f \x00 ﻿bom",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧 عربى",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s></s>",
    "x" * 3_000,
    "ab " * 700,
)

# Column names that the operators use internally, with lowercase and uppercase variants.
CONFLICTING_COLUMNS = (
    "row_key ROW_KEY_ id hash words data node root start end kind token hidden block rank spans"
    " language n _page _words length_before model _metadata"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel no pi dé".split()
    word_ids = (int(10 ** (3 * rng.random())) for _ in range(n_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).rstrip()


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts plus a very long text, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 40_000)], first_id))
    duplicate_row = (first_id + 100, generate_text(9_001, 80))
    id_cases = [
        (first_id + 100, generate_text(9_002, 80)),
        (None, generate_text(9_003, 80)),
        (None, None),
    ]
    return [*rows, duplicate_row, duplicate_row, *id_cases]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_table_rows(dataset: Data, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset's Parquet table as row tuples."""
    arrow_table = pq.read_table(
        dataset.folder / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including array and struct values."""

    def freeze(value: object) -> object:
        if isinstance(value, list | tuple):
            return tuple(map(freeze, value))
        return bytes(value) if isinstance(value, bytearray) else value

    actual_rows = Counter(map(freeze, actual.collect()))
    expected_rows = Counter(map(freeze, expected))
    diffs = [
        repr(list(diff)[:3])[:600]
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    ]
    assert diffs == ["[]", "[]"], "unexpected rows, then missing rows"


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert_rows(
        df.select(*CONFLICTING_COLUMNS).distinct(),
        [["extra"] * len(CONFLICTING_COLUMNS)],
    )
