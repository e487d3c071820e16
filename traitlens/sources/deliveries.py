"""Validate and parse raw space-delimited files, given as rows of ``file_path`` and ``body``.

Every file has its own header and any line may be malformed, so lines are validated individually
and invalid ones are retained with a rejection reason. Lines end with LF or CRLF. Fields are
separated by single spaces, double-quoted fields may contain spaces, and ``NA`` and empty fields
are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all, is_in, quote
from traitlens.functions.values import replace_where
from traitlens.operators.reshape import aggregate
from traitlens.runtime.sizing import use_all_cores
from traitlens.runtime.storage import materialize
from traitlens.schema import ID, ID_COLUMN, FileColumn

QUARANTINE_SCHEMA = "file_path string, line_no int, reason string, line string"
CHECK_LOG_SCHEMA = (
    "file_path string, kind string, n_good bigint, n_bad bigint, first_bad_line int"
)

NULL_VALUES = ("NA", "")

_VALID_QUOTING_PATTERN = literal(r'\A(?:"[^"]*+"|[^ "]*+)(?: (?:"[^"]*+"|[^ "]*+))*+\z')
_FIELD_PATTERN = literal(r'"?((?<=")[^"]*+|[^ "]*+)"? ')
_LINE_END_PATTERN = literal(r"\r?\n")
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Return one validated row per non-empty data line, keeping the file's other columns.

    Adds ``line_no``, ``line``, the arrays ``header`` and ``fields``, and ``reason``, which
    describes the line's structural error and is null for a valid line.
    """
    first_line = f"split(body, {_LINE_END_PATTERN}, 2)[0]"
    with_header_df = files_df.selectExpr("*", f"{_split_fields(first_line)} AS header")
    reason_expr = f"""CASE
        WHEN header IS NULL THEN 'stray quote in header'
        WHEN size(array_distinct(header)) < size(header) THEN 'repeated column name'
        WHEN NOT array_contains(header, {literal(ID_COLUMN.header)}) THEN 'no id column'
        WHEN fields IS NULL THEN 'stray quote'
        WHEN size(fields) <> size(header) THEN 'wrong number of fields'
        WHEN {_field_by_name(ID_COLUMN.header)} IS NULL THEN 'missing id'
    END"""
    lines_df = _split_lines(with_header_df).filter("line_no > 1 AND line <> ''")
    return lines_df.selectExpr("*", f"{reason_expr} AS reason")


def validate_numeric_fields(
    df: DataFrame, columns: Sequence[FileColumn] | None = None
) -> DataFrame:
    """Set ``reason`` on otherwise valid lines with a non-numeric value in a numeric column.

    Checks the non-string entries of ``columns``, or by default every column except the ID.
    """
    if columns is None:
        is_numeric = f"name <> {literal(ID_COLUMN.header)}"
    else:
        is_numeric = is_in("name", [c.header for c in columns if c.type != "string"])
    is_text = f"{_field_at_index('place')} NOT RLIKE {_DECIMAL_PATTERN}"
    first_invalid_col = (
        f"get(filter(header, (name, place) -> {is_numeric} AND {is_text}), 0)"
    )
    reason_expr = f"coalesce(reason, 'not a number in column ' || {first_invalid_col})"
    return df.withColumn("reason", F.expr(reason_expr))


def materialize_parsed_lines(df: DataFrame) -> DataFrame:
    """Materialize lines for reuse, keeping parsed fields if valid and raw text if invalid."""
    is_valid = F.isnull("reason")
    pruned = {
        "line": F.when(~is_valid, F.col("line")),
        "fields": F.when(is_valid, F.col("fields")),
    }
    return materialize(df.withColumns(pruned))


def get_rejected_lines(df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line"
    )


def to_typed_records(
    df: DataFrame, columns: Sequence[FileColumn], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the fields of valid lines to typed columns. Columns missing from a file are null."""
    casts = {
        c.name: f"try_cast({_field_by_name(c.header)} AS {c.type})" for c in columns
    }
    return df.filter("reason IS NULL").selectExpr(
        "file_path", "line_no", *keep, *alias_all(casts)
    )


def unpivot_measurements(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot valid lines to one row per measurement, to support files with different schemas."""
    fields_df = _explode_valid_fields(
        df.selectExpr("*", f"{_field_by_name(ID_COLUMN.header)} AS {ID}")
    )
    return fields_df.filter(f"column_name <> {literal(ID_COLUMN.header)}").selectExpr(
        "file_path",
        "line_no",
        *keep,
        "position",
        ID,
        "replace(column_name, '.', '_') AS measure",
        "try_cast(field AS double) AS reading",
    )


def infer_schemas(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in the valid lines, per file and column."""
    type_expr = f"""CASE
        WHEN count(field) = 0 THEN 'unknown'
        WHEN bool_and(field RLIKE {_INTEGER_PATTERN}) THEN 'integer'
        WHEN bool_and(field RLIKE {_DECIMAL_PATTERN}) THEN 'double'
        ELSE 'string'
    END"""
    return aggregate(
        _explode_valid_fields(df),
        ["file_path", "position", "column_name"],
        inferred_type=type_expr,
        n_values="count(field)",
        n_missing="count_if(field IS NULL)",
    )


def build_check_log(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count valid and invalid lines per file, including files with no data lines."""
    keys = ["file_path", "kind"]
    validation_df = lines_df.select(*keys, "line_no", "reason")
    return aggregate(
        validation_df.unionByName(files_df.select(*keys), allowMissingColumns=True),
        keys,
        n_good="count(line_no) - count(reason)",
        n_bad="count(reason)",
        first_bad_line="min(line_no) FILTER (WHERE reason IS NOT NULL)",
    )


def parse_positional_records(
    files_df: DataFrame, names: Sequence[str], skip: int = 0
) -> DataFrame:
    """Parse headerless files, skipping ``skip`` leading lines and naming fields by position.

    Lines with malformed quoting or the wrong number of fields are dropped.
    """
    lines_df = _split_lines(files_df).filter(
        f"line_no > {skip} AND size(fields) = {len(names)}"
    )
    field_exprs = {name: _field_at_index(index) for index, name in enumerate(names)}
    return lines_df.selectExpr("file_path", "line_no", *alias_all(field_exprs))


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per line, with its ``line_no`` and ``fields``."""
    other_cols = [quote(name) for name in files_df.columns if name != "body"]
    lines_expr = f"posexplode(split(body, {_LINE_END_PATTERN})) AS (place, line)"
    lines_df = use_all_cores(files_df, "file_path").selectExpr(*other_cols, lines_expr)
    # Wrap the split in a generator so it is not re-evaluated by every filter on the fields.
    fields_expr = f"explode(array({_split_fields('line')})) AS fields"
    return lines_df.selectExpr(*other_cols, "place + 1 AS line_no", "line", fields_expr)


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, or yields null for malformed quoting."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ' ')
        WHEN {line} RLIKE {_VALID_QUOTING_PATTERN} THEN regexp_extract_all({line} || ' ', {_FIELD_PATTERN})
    END"""


def _field_at_index(index: int | str) -> str:
    return replace_where(f"get(fields, {index})", NULL_VALUES, None)


def _field_by_name(header_name: str) -> str:
    return _field_at_index(f"int(array_position(header, {literal(header_name)})) - 1")


def _explode_valid_fields(df: DataFrame) -> DataFrame:
    valid_df = df.filter("reason IS NULL")
    fields_df = valid_df.selectExpr("*", "posexplode(header) AS (place, column_name)")
    return fields_df.selectExpr(
        "*", "place + 1 AS position", f"{_field_at_index('place')} AS field"
    )
