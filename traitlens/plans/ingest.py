"""Jobs that ingest raw files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.values import encode_binary
from traitlens.operators.lexicons import deduplicate_entries, union_word_lists
from traitlens.operators.ordering import latest_per_key
from traitlens.operators.reshape import pivot_wider
from traitlens.runtime.storage import resolve_output_folder
from traitlens.schema import (
    BASE_GENDER,
    GENDER_FILE,
    ID,
    MEASUREMENTS,
    SCORE_FILE,
    WORD_LIST_TABLES,
)
from traitlens.sources import deliveries
from traitlens.sources.delimited import read_word_list
from traitlens.sources.outputs import replace_table
from traitlens.sources.tables import Tables
from traitlens.sources.text_folder import read_corpus

# Ordering columns for deduplication: the record with the highest values is kept for each key.
DELIVERY_ORDER = ("modified_at", "file_path", "line_no")


def gender_lines(side_files: DataFrame) -> DataFrame:
    """Parse the gender files into lines and validate their structure."""
    return deliveries.validate_lines(side_files.filter("kind = 'gender'"))


def score_lines(side_files: DataFrame) -> DataFrame:
    """Parse the score files into lines and validate their structure and schema."""
    lines = deliveries.validate_lines(side_files.filter("kind = 'scores'"))
    return deliveries.validate_numeric_fields(lines, SCORE_FILE)


def measurement_lines(side_files: DataFrame) -> DataFrame:
    """Parse the measurement files into lines and validate their structure and numeric values."""
    lines = deliveries.validate_lines(side_files.filter("kind = 'audiovisual'"))
    return deliveries.validate_numeric_fields(lines)


def ingest_transcript_folder(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write the path, ID and text of every file under ``root`` to ``corpus``."""
    return replace_table(
        read_corpus(spark, root), f"{resolve_output_folder(spark, output)}/corpus"
    )


def ingest_lexicons(
    spark: SparkSession, word_lists_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stop-word, emotion, polarity and valence files to one ``word_lists`` table."""
    word_lists = {
        kind: read_word_list(spark, word_lists_dir, name)
        for kind, name in WORD_LIST_TABLES.items()
    }
    entries = deduplicate_entries(union_word_lists(**word_lists))
    return replace_table(entries, f"{resolve_output_folder(spark, output)}/word_lists")


def ingest_score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid score records to ``scores`` and quarantine invalid lines."""
    lines = deliveries.materialize_parsed_lines(
        score_lines(Tables(spark, data_dir)["side_files"])
    )
    records = deliveries.to_typed_records(lines, SCORE_FILE)
    return _write_with_quarantine(
        lines, records, f"{resolve_output_folder(spark, output)}/scores"
    )


def ingest_gender_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write gender records with a binary encoding to ``gender`` and quarantine invalid lines."""
    lines = deliveries.materialize_parsed_lines(
        gender_lines(Tables(spark, data_dir)["side_files"])
    )
    gender_code_expr = f"{encode_binary('gender', BASE_GENDER)} AS gender_code"
    records = deliveries.to_typed_records(lines, GENDER_FILE).selectExpr(
        "*", gender_code_expr
    )
    return _write_with_quarantine(
        lines, records, f"{resolve_output_folder(spark, output)}/gender"
    )


def ingest_audiovisual_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write measurements to ``readings`` in long format and quarantine invalid lines."""
    lines = deliveries.materialize_parsed_lines(
        measurement_lines(Tables(spark, data_dir)["side_files"])
    )
    readings = deliveries.unpivot_measurements(lines)
    return _write_with_quarantine(
        lines, readings, f"{resolve_output_folder(spark, output)}/readings"
    )


def latest_delivered_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per ID and measurement, pivoted to the ``audiovisual`` schema.

    A missing measurement does not overwrite an earlier reading.
    """
    lines = measurement_lines(Tables(spark, data_dir)["side_files"])
    readings = deliveries.unpivot_measurements(lines, keep=["modified_at"]).filter(
        "reading IS NOT NULL"
    )
    latest_readings = latest_per_key(
        readings, [ID, "measure"], [*DELIVERY_ORDER, "position"]
    )
    return pivot_wider(latest_readings, [ID], "measure", "reading", MEASUREMENTS)


def read_gender_skipping_lines(
    spark: SparkSession,
    data_dir: str,
    skip: int = 2,
    names: Sequence[str] = (ID, "gender"),
) -> DataFrame:
    """Read the gender files without a header: skip leading lines and name fields by position."""
    files = Tables(spark, data_dir)["side_files"].filter("kind = 'gender'")
    return deliveries.parse_positional_records(files, names, skip)


def infer_side_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each side file's column types from all its values to detect schema drift."""
    return deliveries.infer_schemas(
        deliveries.validate_lines(Tables(spark, data_dir)["side_files"])
    )


def _write_with_quarantine(
    lines: DataFrame, records: DataFrame, path: str
) -> DataFrame:
    """Write rejected lines, then valid records, so a table never exists without its quarantine."""
    replace_table(deliveries.get_rejected_lines(lines), f"{path}_quarantine")
    return replace_table(records, path)
