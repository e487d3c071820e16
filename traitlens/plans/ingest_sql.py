"""DuckDB SQL equivalents of the ``ingest`` jobs, using views named after the input tables."""

from traitlens.schema import MEASUREMENTS, TRAITS

_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_LINES = r"""
SELECT *, [nullif(nullif(field, 'NA'), '') FOR field IN written] AS fields
FROM (
    SELECT *, regexp_full_match(line, '("[^"]*"|[^ "]*)( ("[^"]*"|[^ "]*))*') AS well_quoted,
           [trim(field, '"') FOR field IN regexp_extract_all(' ' || line, ' ("[^"]*"|[^ ]*)', 1)]
               AS written
    FROM (
        SELECT file_path, kind, modified_at,
               generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM side_files)
    )
)
"""

# All non-empty lines after the header, with a flag for structural validity.
CHECKED_LINES = f"""
WITH lines AS ({_LINES})
SELECT line.*, head.written AS header,
       line.fields[list_position(head.written, 'vlogId')] AS vlog_id,
       line.well_quoted AND head.well_quoted AND len(line.fields) = len(head.written)
           AND list_unique(head.written) = len(head.written) AND vlog_id IS NOT NULL AS good
FROM lines AS line JOIN lines AS head ON head.file_path = line.file_path AND head.line_no = 1
WHERE line.line_no > 1 AND line.line <> ''
"""

_CELLS = f"""
SELECT *, field IS NULL OR regexp_full_match(field, {_DECIMAL}) AS fits_number
FROM (
    SELECT file_path, kind, line_no, vlog_id, generate_subscripts(header, 1)::INT AS "position",
           unnest(header) AS name, unnest(fields) AS field
    FROM ({CHECKED_LINES}) WHERE good
)
"""

_SCORE_COLUMNS = ", ".join(
    f"max(try_cast(field AS DOUBLE)) FILTER (name = '{trait}') AS {column}"
    for trait, column in TRAITS.items()
)

INGEST_SCORE_FILES = f"""
SELECT file_path, line_no, vlog_id, {_SCORE_COLUMNS}
FROM ({_CELLS}) WHERE kind = 'scores'
GROUP BY file_path, line_no, vlog_id HAVING bool_and(fits_number OR name NOT IN {tuple(TRAITS)})
"""

INGEST_GENDER_FILES = f"""
SELECT file_path, line_no, vlog_id, fields[list_position(header, 'gender')] AS gender,
       (gender <> 'Male')::INT AS gender_code
FROM ({CHECKED_LINES}) WHERE kind = 'gender' AND good
"""

INGEST_AUDIOVISUAL_FILES = f"""
SELECT file_path, line_no, "position", vlog_id, replace(name, '.', '_') AS measure,
       try_cast(field AS DOUBLE) AS reading
FROM ({_CELLS}) WHERE kind = 'audiovisual' AND name <> 'vlogId'
QUALIFY bool_and(fits_number) OVER (PARTITION BY file_path, line_no)
"""

_LATEST_READINGS = ", ".join(
    f"""last(reading ORDER BY modified_at, file_path, line_no, "position")
        FILTER (measure = '{name}') AS {name}""" for name in MEASUREMENTS
)

LATEST_DELIVERED_MEASUREMENTS = f"""
SELECT vlog_id, {_LATEST_READINGS}
FROM ({INGEST_AUDIOVISUAL_FILES}) JOIN side_files USING (file_path)
WHERE reading IS NOT NULL GROUP BY vlog_id
"""

READ_GENDER_SKIPPING_LINES = f"""
SELECT file_path, line_no, fields[1] AS vlog_id, fields[2] AS gender
FROM ({_LINES}) WHERE kind = 'gender' AND line_no > 2 AND well_quoted AND len(fields) = 2
"""

INFER_SIDE_FILE_SCHEMAS = f"""
SELECT file_path, "position", name AS column_name,
       CASE WHEN count(field) = 0 THEN 'unknown'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(fits_number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_missing
FROM ({_CELLS}) GROUP BY file_path, "position", name
"""
