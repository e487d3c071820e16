"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from traitlens.operators.lexicons import WordLists
from traitlens.runtime.storage import glob_paths
from traitlens.schema import TABLE_SCHEMAS

# Approximate micro-batch size when a stream is processing a backlog.
MICRO_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Tables:
    """Reads tables from a data directory with their declared schemas: ``tables["vloggers"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: str) -> bool:
        return bool(glob_paths(self.spark, f"{self.folder}/{name}.parquet"))

    def word_lists(self) -> WordLists:
        """Read the stop words and the emotion and polarity lexicons."""
        return WordLists(
            self["stop_words"], self["emotion_lexicon"], self["polarity_lexicon"]
        )

    def stream(self, name: str, batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Read a table's existing and newly added Parquet files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The streaming file source rejects a single-file path, but accepts a glob that matches one.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
