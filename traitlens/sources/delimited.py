"""Read well-formed delimited files of any size. Use ``deliveries`` for possibly malformed files."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from traitlens.functions.sql import alias_all, quote
from traitlens.operators.lexicons import WordLists
from traitlens.schema import TABLE_SCHEMAS, FileColumn


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[FileColumn] | None = None,
    separator: str = " ",
    missing: str = "NA",
    multi_line: bool = False,
) -> DataFrame:
    """Read a delimited file with a header, or a directory of such files.

    ``columns`` are matched by header name, in any order, and other fields are ignored.
    A missing column, a type mismatch or a file with a different header fails the read.
    Without ``columns``, types are inferred in an extra pass and dots in names become underscores.
    ``multi_line`` allows newlines in quoted fields, but limits parallelism to one task per file.
    """
    reader = _create_csv_reader(spark, separator, multi_line).options(
        header=True, nullValue=missing
    )
    if columns is None:
        df = reader.csv(path, inferSchema=True)
        return df.toDF(*(name.replace(".", "_") for name in df.columns))
    source_cols = reader.csv(path).columns
    by_position = _has_renamed_fields(source_cols)
    header = (
        read_header(spark, path, separator, multi_line) if by_position else source_cols
    )
    missing_cols = [column.header for column in columns if column.header not in header]
    if missing_cols:
        raise ValueError(
            f"{path} lacks the columns {missing_cols}; its header has {header}"
        )
    # Match duplicate header names to their occurrences from left to right.
    cols_by_header = {
        field: compress(source_cols, map(field.__eq__, header)) for field in header
    }
    mapping = {next(cols_by_header[column.header]): column for column in columns}
    ddl_fields = (
        f"{quote(c)} {mapping[c].type if c in mapping else 'string'}"
        for c in source_cols
    )
    df = reader.schema(", ".join(ddl_fields)).csv(path, enforceSchema=by_position)
    return df.selectExpr(
        *alias_all({column.name: quote(src) for src, column in mapping.items()})
    )


def read_header(
    spark: SparkSession, path: str, separator: str = " ", multi_line: bool = False
) -> list[str]:
    """Return a file's raw header fields, including blanks and duplicates."""
    return [
        field or ""
        for field in _create_csv_reader(spark, separator, multi_line).csv(path).first()
        or ()
    ]


def read_word_list(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read the comma-separated ``<directory>/<table_name>.csv`` with that table's schema.

    No token is treated as null, so entries such as ``NA`` and ``null`` are preserved as words.
    """
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    columns = [FileColumn(column, column, data_type) for column, data_type in fields]
    path = f"{directory}/{table_name}.csv"
    return read_delimited(
        spark, path, columns, ",", missing="", multi_line=True
    ).fillna("")


def read_word_lists(spark: SparkSession, directory: str) -> WordLists:
    """Read the three word lists required for the text features."""
    table_names = ("stop_words", "emotion_lexicon", "polarity_lexicon")
    return WordLists(*(read_word_list(spark, directory, name) for name in table_names))


def _create_csv_reader(
    spark: SparkSession, separator: str, multi_line: bool
) -> DataFrameReader:
    return spark.read.options(
        sep=separator,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _has_renamed_fields(header: Sequence[str]) -> bool:
    """Return whether Spark added index suffixes to blank or case-insensitive duplicate headers.

    Such columns must be resolved by position.
    """
    base_names = [
        field.removesuffix(str(index)).lower() for index, field in enumerate(header)
    ]
    return "_c" in base_names or len(set(base_names)) < len(base_names)
