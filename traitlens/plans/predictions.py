"""Jobs that score unlabelled vloggers from tables, and write and evaluate the submission."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.models import scoring
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import load_models, save_models
from traitlens.models.validation import grade_predictions
from traitlens.operators.ordering import latest_per_key
from traitlens.operators.reshape import pivot_longer
from traitlens.plans.features import modelling_table
from traitlens.plans.ingest import DELIVERY_ORDER, score_lines
from traitlens.plans.regression import build_features_and_models
from traitlens.runtime.storage import resolve_output_folder
from traitlens.schema import ID, SCORE_FILE, TRAITS
from traitlens.sources.deliveries import to_typed_records
from traitlens.sources.submission import (
    FILE_NAME,
    read_submission,
    submission_id_expr,
    write_submission,
)
from traitlens.sources.tables import Tables


def score_unlabelled_vloggers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Train and save the trait ``models``, then reload them to score every unlabelled vlogger."""
    features_df, models = build_features_and_models(spark, data_dir, spec)
    path = f"{resolve_output_folder(spark, output)}/models"
    save_models(spark, models, path)
    return scoring.predict(
        features_df.filter(spec.unrated), load_models(spark, path), spec
    )


def score_with_stored_models(
    spark: SparkSession, data_dir: str, models_dir: str
) -> DataFrame:
    """Score every unlabelled vlogger with the ``models`` from a previous run, without refitting."""
    unlabelled_df = modelling_table(spark, data_dir).filter(TRAIT_SPEC.unrated)
    return scoring.predict(unlabelled_df, load_models(spark, models_dir))


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TRAIT_SPEC,
    level: float = 0.95,
) -> DataFrame:
    """Return each predicted score with its prediction interval."""
    features_df, models = build_features_and_models(spark, data_dir, spec)
    return scoring.predict_with_intervals(
        features_df.filter(spec.unrated), models, spec, level
    )


def explain_trait_predictions(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return feature contributions for each unlabelled vlogger, relative to the training mean."""
    features_df, models = build_features_and_models(spark, data_dir, spec)
    return scoring.explain(features_df.filter(spec.unrated), models, spec)


def predict_with_imputed_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Write a complete submission by imputing missing features with their training means."""
    features_df, models = build_features_and_models(spark, data_dir, spec)
    predictions = scoring.predict_with_imputation(
        features_df.filter(spec.unrated), models, spec
    )
    write_submission(predictions, f"{resolve_output_folder(spark, output)}/{FILE_NAME}")
    return predictions.selectExpr(
        f"{submission_id_expr()} AS id", "expected", "n_filled"
    )


def write_submission_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, parts: int = 0
) -> DataFrame:
    """Unpivot ``trait_scores``, write it as a submission, and read it back with row positions.

    ``parts`` sets the number of output files; with 1, ``predictions.csv`` is a single file.
    """
    wide_df = Tables(spark, data_dir)["trait_scores"].dropDuplicates([ID])
    path = f"{resolve_output_folder(spark, output)}/{FILE_NAME}"
    write_submission(
        pivot_longer(wide_df, [ID], TRAITS, "trait", "expected"), path, parts=parts
    )
    return read_submission(spark, path, numbered=True)


def evaluate_on_late_scores(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Evaluate the predictions against each vlogger's most recent late-arriving scores."""
    features_df, models = build_features_and_models(spark, data_dir, spec)
    lines = score_lines(Tables(spark, data_dir)["side_files"])
    late_scores = to_typed_records(lines, SCORE_FILE, keep=["modified_at"])
    predictions = scoring.predict(features_df.filter(spec.unrated), models, spec)
    return grade_predictions(
        predictions, latest_per_key(late_scores, [ID], DELIVERY_ORDER), spec
    )
