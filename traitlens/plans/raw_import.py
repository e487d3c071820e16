"""Import raw files into the data folder that the other jobs read."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.plans.from_files import (
    GENDER_NAME,
    MEASUREMENTS_NAME,
    SCORES_NAME,
    TRANSCRIPT_FOLDER,
)
from traitlens.runtime.storage import exists
from traitlens.schema import (
    GENDER_FILE,
    SCORE_FILE,
    WORD_LIST_TABLES,
    measurement_file_columns,
)
from traitlens.sources.delimited import read_delimited, read_word_list
from traitlens.sources.folder_sync import sync_folder
from traitlens.sources.outputs import replace_table

_SIDE_FILES = {
    "vloggers": (GENDER_NAME, GENDER_FILE),
    "trait_scores": (SCORES_NAME, SCORE_FILE),
    "audiovisual": (MEASUREMENTS_NAME, measurement_file_columns()),
}


def import_raw_folder(
    spark: SparkSession,
    input_dir: str,
    word_lists_dir: str,
    data_dir: str,
    missing: str = "NA",
) -> DataFrame:
    """Create or update a data folder from raw files, and report each transcript's import status.

    The inputs match those of ``predict_traits_from_files``, with the standard 13 measurements and
    an optional ``valence_lexicon.csv``. A file with a missing column fails the job before anything
    is written. Transcripts are loaded incrementally: only new files and those whose size or
    modification time changed since the last import are read, so an interrupted run is safe to retry.

    The report is saved as ``import_report``. It contains each file's path, id and size, and its
    ``change``: ``added``, ``changed``, ``removed``, ``unchanged`` or ``unreadable``.

    Downstream merges and streams pick up added files. They cannot retract a processed transcript,
    so use a new output location after files are changed or removed.
    """
    tables = {
        name: read_delimited(
            spark, f"{input_dir}/{file_name}", columns, missing=missing
        )
        for name, (file_name, columns) in _SIDE_FILES.items()
    }
    for kind, name in WORD_LIST_TABLES.items():
        if kind != "valence" or exists(spark, f"{word_lists_dir}/{name}.csv"):
            tables[name] = read_word_list(spark, word_lists_dir, name)
    for name, df in tables.items():
        replace_table(df, f"{data_dir}/{name}.parquet")
    source_dir = f"{input_dir}/{TRANSCRIPT_FOLDER}"
    target_path = f"{data_dir}/transcripts.parquet"
    return replace_table(
        sync_folder(spark, source_dir, target_path), f"{data_dir}/import_report"
    )
