"""Measure the reliability of features across repeated observations of the same speaker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from traitlens.operators.reshape import aggregate, pivot_longer
from traitlens.runtime.literals import create_small_dataframe
from traitlens.schema import ID


def intraclass_correlations(
    df: DataFrame, features: Sequence[str], key: str = ID
) -> DataFrame:
    """Compute each feature's intraclass correlation from a one-way ANOVA by speaker.

    ``df`` has one row per observation. Each feature uses only the non-null values of speakers who
    have at least two. With fewer than two such speakers the statistics are null; if all values
    are equal, the mean squares are 0 and ``icc`` is null.
    """
    long_df = pivot_longer(df, [key], features, "feature").filter("value IS NOT NULL")
    speaker_stats = aggregate(
        long_df,
        ["feature", key],
        m="count(*)",
        mean="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )
    anova_sums = aggregate(
        speaker_stats.filter("m >= 2"),
        ["feature"],
        k="count(*)",
        n="sum(m)",
        varies="min(low) < max(high)",
        within="sum(m * variance)",
        between="greatest(sum(m * pow(mean, 2)) - pow(sum(m * mean), 2) / sum(m), 0D)",
        squared_sizes="sum(pow(m, 2))",
    )
    features_df = create_small_dataframe(
        df.sparkSession, zip(features), "feature string"
    )
    adjusted_size = "try_divide(n - squared_sizes / n, k - 1)"
    return features_df.join(anova_sums, "feature", "left").selectExpr(
        "feature",
        "coalesce(k, 0) AS n_vloggers",
        "coalesce(n, 0) AS n_texts",
        "try_divide(if(varies, between, 0D), k - 1) AS ms_between",
        "if(k > 1, if(varies, within, 0D) / (n - k), NULL) AS ms_within",
        f"try_divide(ms_between - ms_within, ms_between + ({adjusted_size} - 1) * ms_within) AS icc",
    )
