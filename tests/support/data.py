"""Test datasets and assertion helpers."""

import csv
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from traitlens.plans.features import feature_table
from traitlens.plans.features_sql import FEATURE_TABLE
from traitlens.runtime.storage import new_shared_path
from traitlens.schema import TABLE_SCHEMAS

# Simulate large inputs: disable automatic broadcast joins, since unbounded tables must not be
# broadcast, and keep partitions from coalescing. Also use a session time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Data:
    """A folder of Parquet tables that can be queried with Spark or DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder

    def run(self, job: Callable[..., DataFrame], *args, **options) -> DataFrame:
        return job(self.spark, str(self.folder), *args, **options)

    def run_together(
        self, jobs: Sequence[Callable[..., DataFrame]]
    ) -> dict[Callable, Future]:
        """Run jobs concurrently, as small jobs are mostly idle, and return a future for each."""
        with ThreadPoolExecutor(4) as pool:
            return {
                job: pool.submit(lambda job: self.run(job).toArrow(), job)
                for job in jobs
            }

    def run_on_features(
        self, job: Callable[..., DataFrame], *args, **options
    ) -> DataFrame:
        """Run a job on the stored feature table, which is built only once."""
        return job(self.spark, self._feature_folder, *args, **options)

    @cached_property
    def _feature_folder(self) -> str:
        folder = new_shared_path(self.spark, "test-features")
        self.run(feature_table, folder)
        return folder

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect(config={"threads": 2}) as connection:
            for path in self.folder.glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
            return pa.table(connection.sql(query))

    @cached_property
    def features(self) -> pd.DataFrame:
        """The reference feature table computed in DuckDB, indexed by ID, with nulls as NaN."""
        return self.sql(FEATURE_TABLE).to_pandas().set_index("vlog_id").astype(float)


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], part: str = "first"
) -> Path:
    """Write one Parquet part file for each given table under the data folder."""
    for name, rows in tables.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(name, rows), table_folder / f"{part}.parquet")
    return folder


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def selected_jobs(request: pytest.FixtureRequest) -> list[Callable[..., DataFrame]]:
    """Return the distinct ``job`` parameters of selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params["job"] for item in test_items))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a query and count the records written by shuffles that include ``column``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return total


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame | Sequence[tuple],
    rel: float = 1e-8,
    tolerance: float = 1e-11,
) -> None:
    """Assert that rows match, ignoring order. NaN in pandas DataFrames and tuples means null."""
    result = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    elif not isinstance(expected, pa.Table):
        columns = list(zip(*expected, strict=True)) or [()] * result.num_columns
        arrays = [pa.array(column, from_pandas=True) for column in columns]
        expected = pa.Table.from_arrays(arrays, result.column_names)
    assert result.column_names == expected.column_names
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows, not {expected.num_rows}"
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in result.schema])
    )

    float_cols = [
        field.name for field in result.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in result.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not result[name].equals(expected[name]):
            np.testing.assert_equal(
                result[name].to_pylist(), expected[name].to_pylist(), name
            )
    for name in float_cols:
        np.testing.assert_allclose(
            result[name], expected[name], rel, tolerance, err_msg=name
        )
        assert (
            result[name].is_null().equals(expected[name].is_null())
        ), f"NaN or null in {name}"


def assert_submission(
    output: Path, header: str, expected: Sequence[tuple[str, float]]
) -> None:
    """Assert that the submission CSV, a file or folder of parts, has the expected rows in order."""
    rows = []
    path = output / "predictions.csv"
    for part in [path] if path.is_file() else sorted(path.rglob("*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            header_row, *data_rows = csv.reader(file)
        assert header_row == ["Id", header]
        rows += data_rows
    assert [row_id for row_id, _ in rows] == [row_id for row_id, _ in expected]
    assert [text == "NA" for _, text in rows] == [
        np.isnan(score) for _, score in expected
    ]
    scores = [float(text.replace("NA", "nan")) for _, text in rows]
    np.testing.assert_allclose(scores, [score for _, score in expected], rtol=1e-8)
