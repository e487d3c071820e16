"""Staging of intermediate tables with shuffle cleanup, and per-worker singletons."""

import pickle
import uuid
from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from traitlens.runtime.storage import freeing_shuffles, materialize, new_staging_path

Built = TypeVar("Built")

MAX_BUCKETS = 100_000

# Parquet options for large, already compressed rows. Writers and readers buffer a whole row group,
# and by default its size is first checked only after 100 rows.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Bit width of each field in a bucketed row's key: partition id, row index and salt.
_KEY_BITS = 20

# With this many candidate salts per bucket, about 1 in 3,000 rows misses its target bucket.
_CHOICES_PER_BUCKET = 8


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame and immediately clean up its shuffle files.

    A chain of stages then only needs enough scratch space for its largest step.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df, path)


def stage_in_buckets(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage a few large rows per task, bucketed by a new unique ``key`` for shuffle-free joins.

    Keys are salted so that tasks map to buckets round-robin. With arbitrary keys, some buckets
    would receive rows from several tasks and many would be empty.
    """
    spark = df.sparkSession
    row_index = f"monotonically_increasing_id() & {2**_KEY_BITS - 1}"
    candidates = f"sequence(_first, _first + {_CHOICES_PER_BUCKET * n_buckets})"
    matching_keys = f"filter({candidates}, choice -> pmod(hash(choice), {n_buckets}) = _task % {n_buckets})"
    keyed = (
        df.selectExpr(
            "*", "bigint(spark_partition_id()) AS _task", f"{row_index} AS _place"
        )
        .selectExpr("*", f"(_task << {_KEY_BITS} | _place) << {_KEY_BITS} AS _first")
        .selectExpr(f"coalesce(get({matching_keys}, 0), _first) AS {key}", *df.columns)
    )
    return stage_by_keys(
        keyed, [key], n_buckets, new_staging_path(spark), compression="zstd"
    )


def stage_by_keys(
    df: DataFrame, keys: Sequence[str], n_buckets: int, path: str, **options: str
) -> DataFrame:
    """Stage a DataFrame bucketed by ``keys``, so that joins on those columns avoid a shuffle."""
    spark = df.sparkSession
    name = f"traitlens_stage_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, *keys).format("parquet").saveAsTable(
        name, path=path, **options
    )
    bucketed = spark.table(name)
    # The resolved plan retains the files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {name}")
    return bucketed


class WorkerSingleton(Generic[Built]):
    """An object of bounded size, built lazily once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Built]) -> None:
        self._holder = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._holder.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]
