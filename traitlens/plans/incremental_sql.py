"""DuckDB SQL for the final state of the ``incremental`` jobs, using views named after tables."""

from traitlens.plans.ingest_sql import INGEST_SCORE_FILES
from traitlens.plans.sentiment_sql import EMOTION_SHARES, HITS
from traitlens.schema import SCORES

UPSERT_TRAIT_SCORES = f"""
WITH winners AS (
    SELECT vlog_id, {", ".join(SCORES)}, file_path AS source_file, line_no AS source_line
    FROM ({INGEST_SCORE_FILES}) JOIN side_files USING (file_path)
    QUALIFY row_number() OVER (
        PARTITION BY vlog_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT DISTINCT *, NULL, NULL FROM trait_scores WHERE vlog_id NOT IN (SELECT vlog_id FROM winners)
"""

UPSERT_LATEST_TRANSCRIPTS = """
SELECT vlog_id, file_path, modified_at, text FROM transcripts WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vlog_id ORDER BY modified_at DESC, file_path DESC) = 1
"""

REFRESH_EMOTION_PROFILES = f"""
SELECT vlog_id, count(*) AS n_hits, {EMOTION_SHARES} FROM ({HITS}) GROUP BY vlog_id
"""
