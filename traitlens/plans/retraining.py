"""Job that updates the tables, models and predictions from all delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from traitlens.models.scoring import predict
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import TraitModels, save_models, train
from traitlens.operators.features import (
    encode_gender,
    build_entity_table,
    text_features,
)
from traitlens.operators.joins import left_join_all
from traitlens.operators.ordering import latest_per_key
from traitlens.operators.reshape import pivot_longer
from traitlens.plans.ingest import (
    DELIVERY_ORDER,
    gender_lines,
    measurement_lines,
    score_lines,
)
from traitlens.runtime.storage import (
    materialize,
    resolve_output_folder,
    temporary_stages,
)
from traitlens.schema import (
    GENDER_FILE,
    ID,
    SCORE_FILE,
    FileColumn,
    measurement_file_columns,
)
from traitlens.sources.deliveries import (
    get_rejected_lines,
    materialize_parsed_lines,
    to_typed_records,
)
from traitlens.sources.outputs import replace_table
from traitlens.sources.submission import FILE_NAME, write_submission
from traitlens.sources.tables import Tables

# Maps each table that deliveries update to its line parser and file columns, population first.
_DELIVERED = {
    "vloggers": (gender_lines, GENDER_FILE),
    "trait_scores": (score_lines, SCORE_FILE),
    "audiovisual": (measurement_lines, measurement_file_columns()),
}


def retrain_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
    parts: int = 0,
) -> DataFrame:
    """Upsert all delivered records, retrain, and return new and ``previous`` predictions.

    The latest valid line per id replaces the entire row or inserts a new one. The job writes to
    ``output`` the updated ``vloggers``, ``trait_scores`` and ``audiovisual``, each with a
    quarantine table, then the ``models``, and finally ``predictions.csv``, which is a single file
    if ``parts`` is 1. The data folder is not modified, so an interrupted run is safe to retry.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    updated_tables = [
        _upsert_valid_lines(
            tables[name],
            parse_lines(tables["side_files"]),
            columns,
            f"{output_dir}/{name}",
        )
        for name, (parse_lines, columns) in _DELIVERED.items()
    ]
    # Deliveries don't modify transcripts, so the old and new models share one pass over the corpus.
    text_features_df = materialize(
        text_features(tables["transcripts"], tables.word_lists())
    )
    _, previous_df = _fit_and_predict(
        [tables[name] for name in _DELIVERED], text_features_df, spec
    )
    models, current_df = _fit_and_predict(updated_tables, text_features_df, spec)
    save_models(spark, models, f"{output_dir}/models")
    write_submission(current_df, f"{output_dir}/{FILE_NAME}", parts=parts)
    return current_df.join(
        previous_df.withColumnRenamed("expected", "previous"), [ID, "trait"], "left"
    )


def _upsert_valid_lines(
    table: DataFrame, lines: DataFrame, columns: Sequence[FileColumn], path: str
) -> DataFrame:
    """Upsert valid lines into the table, write the result, and quarantine rejected lines.

    Existing rows have no source file metadata, so any valid line takes precedence.
    """
    with temporary_stages(table.sparkSession):
        lines = materialize_parsed_lines(lines)
        replace_table(get_rejected_lines(lines), f"{path}_quarantine")
        updates_df = to_typed_records(lines, columns, keep=["modified_at"])
        combined_df = updates_df.unionByName(table, allowMissingColumns=True)
        latest_df = latest_per_key(combined_df, [ID], DELIVERY_ORDER)
        return replace_table(latest_df.select(*table.columns), path)


def _fit_and_predict(
    side_tables: Sequence[DataFrame], text_features_df: DataFrame, spec: ModelSpec
) -> tuple[TraitModels, DataFrame]:
    features_df = materialize(
        left_join_all(
            encode_gender(build_entity_table(*side_tables)), ID, text_features_df
        )
    )
    _, models = train(features_df, spec)
    wide_df = predict(features_df.filter(spec.unrated), models, spec)
    return models, pivot_longer(wide_df, [ID], spec.targets, "trait", "expected")
