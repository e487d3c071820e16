"""Tests for joins, ordering and reshaping, with a focus on skewed keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.data import assert_same_rows, to_pandas_df, settings
from traitlens.operators import joins, ordering, reshape
from traitlens.runtime.literals import create_small_dataframe

ROWS = 9000
TASKS = 12


@pytest.fixture
def skewed(spark, cluster_like):
    """Yield a skewed DataFrame with duplicate values, where key 0 has a third of the rows."""
    with settings(spark, {"spark.sql.shuffle.partitions": str(TASKS)}):
        yield spark.range(ROWS).selectExpr(
            "id",
            "if(id % 3 = 0, 0, id % 500) AS key",
            "1 + pmod(hash(id), 40) AS value",
        )


def largest_task_share(df):
    sizes = to_pandas_df(
        df.withColumn("task", F.spark_partition_id())
    ).task.value_counts()
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.withColumn("key", F.expr("nullif(key, 1)"))
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id AS found")

    salted_df = joins.salted_join(df, lookup_df, ["key"], how, spread_by=["id"])

    assert_same_rows(salted_df, df.join(lookup_df, "key", how).toArrow())


def test_lookup_join_distributes_skewed_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")

    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], "inner", spread_by=["id"])

    assert largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert largest_task_share(joined_df) < 2 / TASKS


def test_group_totals_are_exact_and_avoid_partition_skew(skewed):
    totals_df = joins.with_group_total(skewed, ["key"], "value", spread_by=["id"])

    expected_df = skewed.selectExpr(
        "key", "id", "value", "sum(value) OVER (PARTITION BY key) AS total"
    )
    assert_same_rows(totals_df, expected_df.toArrow())
    assert largest_task_share(totals_df) < 2 / TASKS


def test_salted_join_preserves_rows_when_skewed_keys_exceed_limit(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", 2)
    df = skewed.withColumn("key", F.expr("id % 5"))
    lookup_df = df.select("key").distinct()

    assert (
        joins.salted_join(df, lookup_df, ["key"], "inner", spread_by=["id"]).count()
        == ROWS
    )


def test_positions_are_consecutive_across_range_partitions(skewed):
    numbered_df = ordering.with_position(skewed, [F.desc("value"), "id"])

    expected_pdf = to_pandas_df(skewed).sort_values(
        ["value", "id"], ascending=[False, True]
    )
    assert_same_rows(numbered_df, expected_pdf.assign(position=range(1, ROWS + 1)))
    assert len(numbered_df.inputFiles()) == TASKS


def test_running_totals_accumulate_across_range_partitions(skewed):
    expected_pdf = to_pandas_df(skewed)
    values = expected_pdf.groupby("key").value
    assert_same_rows(
        ordering.with_running_totals(skewed, ["key"], "id", ["value"]),
        expected_pdf.assign(
            running_value=values.cumsum(), total_value=values.transform("sum")
        ),
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
@pytest.mark.parametrize("value", ["sqrt(nullif(value, 3))", "sin(id)"])
def test_exact_quantiles(skewed, value, accuracy):
    quantiles = {"lowest": 0, "odd": 0.37, "median": 0.5, "highest": 1}
    df = skewed.selectExpr("key", f"{value} AS value")

    expected = [
        (key, *np.nanquantile(values, list(quantiles.values())))
        for key, values in to_pandas_df(df).groupby("key").value
    ]
    assert_same_rows(
        ordering.exact_quantiles(df, ["key"], "value", quantiles, accuracy), expected
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_rows_per_group(skewed, count):
    sorted_pdf = to_pandas_df(skewed).sort_values(
        ["value", "id"], ascending=[False, True]
    )
    ranked_pdf = sorted_pdf.assign(rank=sorted_pdf.groupby("key").cumcount() + 1)

    top_df = ordering.top_per_group(skewed, ["key"], "value DESC, id", count)

    assert_same_rows(top_df, ranked_pdf[ranked_pdf["rank"] <= count])


def test_natural_and_full_joins(spark):
    left_df = create_small_dataframe(
        spark, [(1, "a", 10), (2, "b", 20)], "key int, tag string, x int"
    )
    right_rows = [(1, "a", 5), (2, "c", 6), (3, "d", 7)]
    right_df = create_small_dataframe(spark, right_rows, "key int, tag string, y int")

    assert_same_rows(
        joins.natural_join(left_df, right_df), [(1, "a", 10, 5), (2, "b", 20, None)]
    )
    full_join_df = joins.full_join(left_df, right_df, "key").select(
        "key", "tag_x", "tag_y"
    )
    assert_same_rows(full_join_df, [(1, "a", "a"), (2, "b", "c"), (3, None, "d")])
    with pytest.raises(ValueError, match="no column is shared"):
        joins.natural_join(left_df.select("x"), right_df)


def test_pivot_longer_and_wider_round_trip(spark):
    wide_df = create_small_dataframe(
        spark, [(1, 0.5, None), (2, 1.5, 3)], "key int, `a.b` double, c double"
    )
    names = ["a.b", "c"]

    long_df = reshape.pivot_longer(wide_df, ["key"], names, "name")

    assert_same_rows(
        long_df, [(1, "a.b", 0.5), (1, "c", None), (2, "a.b", 1.5), (2, "c", 3)]
    )
    assert_same_rows(
        reshape.pivot_wider(long_df, ["key"], "name", "value", names), wide_df.toArrow()
    )
    assert reshape.distinct_values(long_df, "name") == names
    assert reshape.distinct_values(spark.range(1_500), "id") == list(range(1_500))


def test_distinct_values_raises_above_pivot_max_values(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert reshape.distinct_values(spark.range(3), "id") == [0, 1, 2]
        with pytest.raises(ValueError, match="pivotMaxValues"):
            reshape.distinct_values(spark.range(4), "id")


def test_column_ranges(spark):
    df = create_small_dataframe(spark, [], "a int, b int, c int, d int")

    assert reshape.column_range(df, "b", "d") == ["b", "c", "d"]
    assert reshape.column_range(df, 1, "b") == ["a", "b"]
    with pytest.raises(ValueError, match="no columns"):
        reshape.column_range(df, "c", 2)
