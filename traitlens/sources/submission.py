"""Read and write the submission CSV: one ``Id,Expected`` row per vlogger and trait."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.sql import quote
from traitlens.functions.text import concat_with_na
from traitlens.operators.ordering import with_position
from traitlens.schema import ID
from traitlens.sources.outputs import current_path, publish

FILE_NAME = "predictions.csv"

_FORMAT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def submission_id_expr(id_col: str = ID) -> str:
    """Return the SQL expression for a submission row's ID, such as ``VLOG8_Agr``."""
    return concat_with_na(quote(id_col), "trait")


def write_submission(
    scores_df: DataFrame,
    path: str,
    score_col: str = "Expected",
    id_col: str = ID,
    parts: int = 0,
) -> None:
    """Write rows of ``id_col``, ``trait`` and ``expected``, replacing any previous submission.

    Rows are sorted by vlogger, then trait, and missing scores are written as ``NA``. The output is
    a directory of part files in that order, each with a header. Spark chooses the partition count
    unless ``parts`` is set. ``parts=1`` writes a single file and is meant for small submissions.
    """
    sort_cols = (id_col, "trait")
    if parts:
        partitioned_df = scores_df.repartitionByRange(parts, *sort_cols)
    else:
        partitioned_df = scores_df.repartitionByRange(*sort_cols)
    submission_df = partitioned_df.sortWithinPartitions(*sort_cols).selectExpr(
        f"{submission_id_expr(id_col)} AS Id",
        f"nanvl(expected, NULL) AS {quote(score_col)}",
    )
    writer = submission_df.write.format("csv").options(**_FORMAT)
    publish(scores_df.sparkSession, writer, path, single_file=parts == 1)


def read_submission(
    spark: SparkSession, path: str, score_col: str = "Expected", numbered: bool = False
) -> DataFrame:
    """Read a submission with lowercase column names.

    ``numbered`` adds ``position``, the 1-based row number across all part files.
    """
    cols = ["id", quote(score_col.lower())]
    reader = spark.read.schema(f"{cols[0]} string, {cols[1]} double").options(**_FORMAT)
    submission_df = reader.csv(
        current_path(spark, path), multiLine=True, mode="FAILFAST"
    )
    if not numbered:
        return submission_df
    # A multi-line read never splits a file, so ``serial`` follows row order within each part file.
    indexed_df = submission_df.selectExpr(
        *cols,
        "length(_metadata.file_name) AS name_length",
        "_metadata.file_name AS part",
        "monotonically_increasing_id() AS serial",
    )
    return with_position(indexed_df, ["name_length", "part", "serial"]).select(
        *cols, "position"
    )
