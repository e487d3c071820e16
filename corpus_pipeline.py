"""Turn raw documents into token ids for training: filter, deduplicate, redact and encode them.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the reference tables. Documents require ``doc_id``, ``text`` and ``lang``, and all stages but the
last preserve the input columns, including any extras. Null and duplicate ids get no special
handling, texts are processed in full, and empty input produces empty output.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import unused_name
from traitlens.llm import byte_bpe
from traitlens.llm.decontamination import drop_contaminated
from traitlens.llm.jobs import BYTE_RANKS
from traitlens.llm.quality import drop_low_quality
from traitlens.llm.resuming import load_or_compute_table
from traitlens.llm.secret_scan import redact_secrets
from traitlens.llm.simhash import drop_near_duplicates
from traitlens.llm.staging import stage
from traitlens.llm.tables import read_table, trusted_documents
from traitlens.llm.tokenizer import vocabulary_path
from traitlens.runtime.session import build_session
from traitlens.runtime.storage import (
    new_shared_path,
    new_staging_path,
    temporary_stages,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are perplexity outliers relative to trusted text."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. Update ``n_chars``, if present, where length changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = unused_name("length_before", docs.columns)
    redacted_df = redact_secrets(docs.withColumn(old_length_col, F.length("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.length("text") != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(old_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE ``ids``, token count and SHA-256 of the decoded text."""
    ranks = byte_bpe.read_ranks(vocabulary_path(BYTE_RANKS))
    return byte_bpe.encode(docs, ranks, round_trip=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_level_bpe", tokenize),
]

# Reference tables that each stage reads from the data directory in addition to its documents.
SIDE_TABLES = {
    "quality_classifier": ["labels"],
    "benchmark_decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    Writes one table per stage to ``output``, from ``1_quality_classifier`` to ``5_byte_level_bpe``.
    Rerunning with the same ``output`` resumes from the first stage that is incomplete or whose
    input has changed. Without ``output``, only the final table is kept, in a new directory in
    shared storage.
    """
    if output is None:
        return _materialize_stages(
            spark, sf_dir, len(STAGES), new_shared_path(spark, "output")
        )
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage_fn) in enumerate(STAGES, 1):
        sources = [
            docs,
            *(read_table(spark, sf_dir, table) for table in SIDE_TABLES.get(name, ())),
        ]
        path = f"{output.rstrip('/')}/{stage_number}_{name}"
        docs = load_or_compute_table(
            path, sources, partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


def _materialize_stages(
    spark: SparkSession, sf_dir: str, n_stages: int, folder: str
) -> DataFrame:
    """Materialize the first ``n_stages`` stages, deleting each table once the next is written."""
    if not n_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage_fn = STAGES[n_stages - 1]
    with temporary_stages(spark):
        docs = _materialize_stages(spark, sf_dir, n_stages - 1, new_staging_path(spark))
        return stage(stage_fn(spark, docs, sf_dir), folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="data", help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="gets a table per stage; name it again to resume a run"
    )
    arguments = vars(parser.parse_args())
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("traitlens").setLevel(logging.INFO)
    run(build_session(), **arguments)
