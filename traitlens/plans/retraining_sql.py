"""DuckDB SQL for the tables that ``retraining`` writes, over views named after the input tables."""

from traitlens.plans.ingest_sql import (
    INGEST_AUDIOVISUAL_FILES,
    INGEST_GENDER_FILES,
    INGEST_SCORE_FILES,
)
from traitlens.schema import MEASUREMENTS

_UPSERT_TEMPLATE = """
WITH winners AS (
    SELECT records.* EXCLUDE (file_path, line_no)
    FROM ({records}) records JOIN side_files USING (file_path)
    QUALIFY row_number() OVER (
        PARTITION BY vlog_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
    ) = 1
)
FROM winners UNION ALL SELECT DISTINCT * FROM {table} ANTI JOIN winners USING (vlog_id)
"""

_MEASUREMENT_RECORDS = f"""
SELECT file_path, line_no, vlog_id,
       {", ".join(f"max(reading) FILTER (measure = '{name}') AS {name}" for name in MEASUREMENTS)}
FROM ({INGEST_AUDIOVISUAL_FILES}) GROUP BY file_path, line_no, vlog_id
"""

UPDATED_VLOGGERS = _UPSERT_TEMPLATE.format(
    table="vloggers",
    records=f"SELECT * EXCLUDE (gender_code) FROM ({INGEST_GENDER_FILES})",
)
UPDATED_TRAIT_SCORES = _UPSERT_TEMPLATE.format(
    table="trait_scores", records=INGEST_SCORE_FILES
)
UPDATED_AUDIOVISUAL = _UPSERT_TEMPLATE.format(
    table="audiovisual", records=_MEASUREMENT_RECORDS
)
