"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding,
label) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read all columns of the named table from the ``data`` directory."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def trusted_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
