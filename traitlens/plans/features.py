"""Jobs that build, validate and profile the vlogger feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.sql import quote
from traitlens.functions.values import count_missing
from traitlens.models.spec import TRAIT_SPEC
from traitlens.operators import profiling
from traitlens.operators.features import (
    assemble_features,
    audit_ids,
    build_entity_table,
    features_per_text,
)
from traitlens.operators.joins import natural_join
from traitlens.operators.reliability import intraclass_correlations
from traitlens.operators.reshape import column_range
from traitlens.operators.words import filter_by_speakers
from traitlens.runtime.storage import materialize, resolve_output_folder
from traitlens.schema import FEATURES, ID, SCORES, TEXT_FEATURES
from traitlens.sources.outputs import has_output, read_table, replace_table
from traitlens.sources.tables import Tables

_STORED_FEATURES = "feature_table"
_SPLIT = f"if({TRAIT_SPEC.rated}, 'train', 'test') AS split"


def vlogger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trait scores and audiovisual measurements to every vlogger in the population."""
    tables = Tables(spark, data_dir)
    return build_entity_table(
        tables["vloggers"], tables["trait_scores"], tables["audiovisual"]
    )


def modelling_table(
    spark: SparkSession, data_dir: str, having: str | None = None
) -> DataFrame:
    """Build or load the feature table used by all downstream feature jobs.

    Features are computed from the input tables. If ``data_dir`` has no transcripts but contains the
    output of ``feature_table``, that is read instead, so jobs can share one transcript scan.

    ``having`` filters to vloggers with a non-null value in that column. Unless it is a text
    feature, the filter is applied before tokenization.
    """
    predicate = "true" if having is None else f"{quote(having)} IS NOT NULL"
    tables = Tables(spark, data_dir)
    features_path = f"{data_dir}/{_STORED_FEATURES}"
    if "transcripts" not in tables and has_output(spark, features_path):
        return read_table(spark, features_path).filter(predicate)
    vloggers = vlogger_table(spark, data_dir)
    transcripts = tables["transcripts"]
    if having in vloggers.columns:
        vloggers = materialize(vloggers.filter(predicate))
        transcripts = filter_by_speakers(transcripts, vloggers)
    return assemble_features(vloggers, transcripts, tables.word_lists()).filter(
        predicate
    )


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``feature_table``: gender, scores, measurements and text features per vlogger."""
    output_dir = resolve_output_folder(spark, output)
    return replace_table(
        modelling_table(spark, data_dir), f"{output_dir}/{_STORED_FEATURES}"
    )


def split_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``train`` (rated) and ``test`` (unrated), and return null counts per vlogger."""
    output_dir = resolve_output_folder(spark, output)
    features_df = feature_table(spark, data_dir, output_dir)
    replace_table(features_df.filter(TRAIT_SPEC.rated), f"{output_dir}/train")
    replace_table(
        features_df.filter(TRAIT_SPEC.unrated).drop(*SCORES), f"{output_dir}/test"
    )
    null_counts = features_df.selectExpr(
        ID,
        _SPLIT,
        f"{count_missing(SCORES)} AS n_missing_scores",
        f"{count_missing(FEATURES)} AS n_missing_features",
    )
    return null_counts.selectExpr("*", "n_missing_features = 0 AS complete")


def filled_feature_table(
    spark: SparkSession, data_dir: str, fill: float = 0.0
) -> DataFrame:
    """Return the feature table with null text features filled, for tools that reject nulls.

    A null text feature means the vlogger used no words in that category. Missing scores and
    measurements are unknown rather than zero, so they stay null.
    """
    features_df = modelling_table(spark, data_dir)
    return features_df.fillna(fill, column_range(features_df, "sum_i", "prop_positive"))


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used for feature selection: rated vloggers with no missing features."""
    return (
        modelling_table(spark, data_dir)
        .filter(TRAIT_SPEC.rated)
        .dropna(subset=FEATURES)
    )


def natural_join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join vloggers to their scores on all shared columns, preserving duplicates."""
    tables = Tables(spark, data_dir)
    return natural_join(tables["vloggers"], tables["trait_scores"])


def audit_vlogger_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four input tables for unknown, missing and duplicate IDs."""
    tables = Tables(spark, data_dir)
    return audit_ids(
        tables["vloggers"],
        tables["trait_scores"],
        tables["audiovisual"],
        tables["transcripts"],
    )


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count and range in the train and test splits."""
    features_df = modelling_table(spark, data_dir)
    return profiling.describe_columns(features_df.selectExpr("*", _SPLIT), "split")


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles for every feature."""
    return profiling.approximate_quantiles(
        modelling_table(spark, data_dir), FEATURES, percents
    )


def gender_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score and feature means between the two gender groups of rated vloggers."""
    rated_df = modelling_table(spark, data_dir).filter(TRAIT_SPEC.rated)
    value_columns = [name for name in rated_df.columns if name not in (ID, "gender")]
    return profiling.compare_group_means(rated_df, "gender", value_columns)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between rated and unrated vloggers."""
    return profiling.compute_train_test_shift(
        modelling_table(spark, data_dir), TRAIT_SPEC.rated, FEATURES
    )


def text_feature_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent each text feature is across a vlogger's transcripts.

    An intraclass correlation (``icc``) near 1 indicates a stable feature; near 0 indicates noise.
    """
    tables = Tables(spark, data_dir)
    transcripts = filter_by_speakers(tables["transcripts"], tables["vloggers"])
    return intraclass_correlations(
        features_per_text(transcripts, tables.word_lists()), TEXT_FEATURES
    )
