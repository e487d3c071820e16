"""End-to-end jobs that read raw files and write a submission of predicted trait scores."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.sql import unused_names
from traitlens.models import reports
from traitlens.models.scoring import predict
from traitlens.models.selection import PRUNING_RESULT_SCHEMA, FeatureSelection
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import TraitModels, fit_jointly, save_models, train
from traitlens.operators.features import assemble_features, build_entity_table
from traitlens.operators.lexicons import WordLists
from traitlens.operators.reshape import pivot_longer
from traitlens.operators.sentiment import get_emotion_categories
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize
from traitlens.schema import (
    EMOTIONS,
    GENDER_FILE,
    ID,
    ID_COLUMN,
    MEASUREMENTS,
    POLARITY_FEATURES,
    SCORE_FILE,
    STYLE_FEATURES,
    FileColumn,
    measurement_file_columns,
)
from traitlens.sources.delimited import read_delimited, read_header, read_word_lists
from traitlens.sources.outputs import replace_table
from traitlens.sources.submission import FILE_NAME, read_submission, write_submission
from traitlens.sources.text_folder import read_corpus

log = logging.getLogger(__name__)

# Input directory layout: a transcript directory and three space-delimited files.
TRANSCRIPT_FOLDER = "transcripts"
GENDER_NAME = "gender.csv"
SCORES_NAME = "scores.csv"
MEASUREMENTS_NAME = "audiovisual.csv"

# Columns derived from user-supplied headers or lexicons must not use these names.
_RESERVED = ("", ID, "gender", "n_files", *STYLE_FEATURES, *POLARITY_FEATURES)


def predict_traits_from_files(
    spark: SparkSession,
    input_dir: str,
    word_lists_dir: str,
    output: str,
    cutoff: float = TRAIT_SPEC.cutoff,
    threshold: float = TRAIT_SPEC.threshold,
    missing: str = "NA",
    parts: int = 0,
) -> DataFrame:
    """Predict the traits of all unrated vloggers from their transcripts and side files.

    ``input_dir`` contains ``transcripts/``, searched recursively for ``<id>.txt`` files, and the
    space-delimited ``gender.csv`` (the population), ``scores.csv`` and ``audiovisual.csv``, which
    use ``missing`` as the null marker. Every column of ``audiovisual.csv`` except ``vlogId`` is
    treated as a measurement. ``word_lists_dir`` contains ``stop_words.csv``,
    ``emotion_lexicon.csv`` and ``polarity_lexicon.csv``. Features are pruned above ``cutoff`` and
    screened at ``threshold``.

    Writes ``models``, the ``pruned_features``, ``coefficients`` and ``model_summary`` reports, and
    finally ``predictions.csv`` to ``output``, then returns the predictions. Each output replaces
    its previous version only once fully written, so an interrupted run is safe to retry.
    ``parts`` sets the number of part files in ``predictions.csv``; 1 writes a single plain file.
    """
    source = _RawFolder(spark, input_dir, missing)
    emotions = {name: name for name in EMOTIONS}
    features_df, spec = source.modelling_table(
        SCORE_FILE, read_word_lists(spark, word_lists_dir), emotions
    )
    return _fit_and_write_submission(
        features_df, replace(spec, cutoff=cutoff, threshold=threshold), output, parts
    )


def predict_custom_targets_with_custom_lexicon(
    spark: SparkSession,
    input_dir: str,
    word_lists_dir: str,
    output: str,
    cutoff: float = TRAIT_SPEC.cutoff,
    threshold: float = TRAIT_SPEC.threshold,
    missing: str = "NA",
    parts: int = 0,
) -> DataFrame:
    """Predict the targets in the score file, with one feature per emotion lexicon category.

    Files, options and outputs match ``predict_traits_from_files``, but every column of
    ``scores.csv`` except ``vlogId`` is a target and keeps its header name in the outputs. A vlogger
    is rated if the first target is non-null. Every category of ``emotion_lexicon.csv`` except ``0``
    becomes a share feature, with non-alphanumeric characters in its name replaced by underscores.
    """
    source = _RawFolder(spark, input_dir, missing)
    word_lists = read_word_lists(spark, word_lists_dir)
    categories = get_emotion_categories(word_lists.emotion)
    emotions = dict(zip(_sanitize_column_names(categories), categories, strict=True))
    score_columns = source.numeric_columns(SCORES_NAME, taken=emotions)
    targets = [column.header for column in score_columns[1:]]
    if not targets or len(set(targets)) < len(targets):
        raise ValueError(
            f"{SCORES_NAME} needs one or more different targets, but has {targets}"
        )
    features_df, spec = source.modelling_table(score_columns, word_lists, emotions)
    return _fit_and_write_submission(
        features_df, replace(spec, cutoff=cutoff, threshold=threshold), output, parts
    )


def predict_traits_from_audiovisual(
    spark: SparkSession,
    audiovisual_file: str,
    scores_file: str,
    output: str,
    features: Sequence[str] = MEASUREMENTS,
    missing: str = "NA",
    parts: int = 0,
) -> DataFrame:
    """Predict traits for the unrated vloggers in ``audiovisual_file`` from measurements alone.

    All traits use the same ``features`` and training rows. Writes ``predictions.csv`` with the
    header ``Id,value`` to ``output`` and returns its rows. ``parts`` sets the number of part
    files; 1 writes a single plain file.
    """
    spec = replace(TRAIT_SPEC, features=tuple(features))
    columns = measurement_file_columns(spec.features)
    measurements = read_delimited(spark, audiovisual_file, columns, missing=missing)
    scores = read_delimited(spark, scores_file, SCORE_FILE, missing=missing)
    features_df = materialize(build_entity_table(measurements, scores))
    return _write_predictions(
        features_df,
        fit_jointly(features_df, spec),
        spec,
        f"{output}/{FILE_NAME}",
        "value",
        parts,
    )


@dataclass(frozen=True)
class _RawFolder:
    """Reader for an input directory whose delimited files use ``missing`` as the null marker."""

    spark: SparkSession
    path: str
    missing: str

    def numeric_columns(self, file_name: str, taken: Iterable[str]) -> list[FileColumn]:
        """Return the ID column, then other header fields as doubles with unique sanitized names."""
        header = read_header(self.spark, f"{self.path}/{file_name}")
        fields = [field for field in header if field != ID_COLUMN.header]
        name_pairs = zip(fields, _sanitize_column_names(fields, taken), strict=True)
        return [
            ID_COLUMN,
            *(FileColumn(field, name, "double") for field, name in name_pairs),
        ]

    def modelling_table(
        self,
        score_columns: Sequence[FileColumn],
        word_lists: WordLists,
        emotions: Mapping[str, str],
    ) -> tuple[DataFrame, ModelSpec]:
        """Return the materialized feature table and a spec of its feature and target columns."""
        targets = {column.header: column.name for column in score_columns[1:]}
        side_tables = [
            self._read(GENDER_NAME, GENDER_FILE),
            self._read(SCORES_NAME, score_columns),
        ]
        measurement_columns = self.numeric_columns(
            MEASUREMENTS_NAME, taken=[*emotions, *targets.values()]
        )
        vloggers = build_entity_table(
            *side_tables, self._read(MEASUREMENTS_NAME, measurement_columns)
        )
        corpus = read_corpus(self.spark, f"{self.path}/{TRANSCRIPT_FOLDER}")
        features_df = materialize(
            assemble_features(vloggers, corpus, word_lists, emotions)
        )
        feature_columns = tuple(
            name for name in features_df.columns if name not in (ID, *targets.values())
        )
        return features_df, ModelSpec(
            feature_columns, targets, label=score_columns[1].name
        )

    def _read(self, file_name: str, columns: Sequence[FileColumn]) -> DataFrame:
        return read_delimited(
            self.spark, f"{self.path}/{file_name}", columns, missing=self.missing
        )


def _sanitize_column_names(
    wanted: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    return unused_names(
        (re.sub(r"\W", "_", name) for name in wanted), [*_RESERVED, *taken]
    )


def _fit_and_write_submission(
    table: DataFrame, spec: ModelSpec, output: str, parts: int
) -> DataFrame:
    selection, models = train(table, spec)
    save_models(table.sparkSession, models, f"{output}/models")
    _report_models(table, selection, models, spec, output)
    return _write_predictions(
        table, models, spec, f"{output}/{FILE_NAME}", "Expected", parts
    )


def _report_models(
    table: DataFrame,
    selection: FeatureSelection,
    models: TraitModels,
    spec: ModelSpec,
    output: str,
) -> None:
    spark = table.sparkSession
    pruning_results = create_small_dataframe(
        spark, selection.verdicts, PRUNING_RESULT_SCHEMA
    )
    replace_table(pruning_results, f"{output}/pruned_features")
    replace_table(reports.coefficient_table(spark, models), f"{output}/coefficients")
    replace_table(reports.summary_table(table, models, spec), f"{output}/model_summary")
    log.info(
        "Pruned: %s",
        [result.feature for result in selection.verdicts if result.status != "kept"],
    )
    for trait, model in models.items():
        log.info(
            "%s: R² %.4f on %d rows with %s",
            trait,
            model.r2,
            model.n_rows,
            model.estimated,
        )


def _write_predictions(
    table: DataFrame,
    models: TraitModels,
    spec: ModelSpec,
    path: str,
    header: str,
    parts: int,
) -> DataFrame:
    wide_df = predict(table.filter(spec.unrated), models, spec)
    long_df = pivot_longer(wide_df, [spec.key], spec.targets, "trait", "expected")
    write_submission(long_df, path, header, parts=parts)
    return read_submission(table.sparkSession, path, header)
