"""DuckDB SQL for the streaming jobs' final results, over views named after the source tables."""

from traitlens.plans.corpus_sql import (
    REMOVE_STOP_WORDS,
    STYLE_FEATURES,
    TOKENIZE_TRANSCRIPTS,
)
from traitlens.plans.ingest_sql import CHECKED_LINES
from traitlens.plans.sentiment_sql import HITS

STREAM_FREQUENT_WORDS = f"""
SELECT word, count(*) AS n, count(DISTINCT file_path) AS n_files
FROM ({REMOVE_STOP_WORDS}) GROUP BY word HAVING count(*) >= 370
"""

STREAM_DAILY_EMOTIONS = f"""
SELECT *, n_hits / sum(n_hits) OVER (PARTITION BY day) AS share
FROM (
    SELECT make_timestamp(epoch_us(modified_at))::DATE AS day, sentiment, count(*) AS n_hits
    FROM ({HITS}) JOIN transcripts USING (file_path) GROUP BY ALL
)
"""

STREAM_STYLE_FEATURES = f"""
SELECT * FROM (SELECT vlog_id, count(*) AS n_tokens FROM ({TOKENIZE_TRANSCRIPTS}) GROUP BY vlog_id)
JOIN ({STYLE_FEATURES}) USING (vlog_id)
"""

STREAM_SIDE_FILE_CHECKS = f"""
SELECT file_path, kind, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
       min(line_no) FILTER (NOT good) AS first_bad_line
FROM side_files LEFT JOIN ({CHECKED_LINES}) USING (file_path, kind) GROUP BY file_path, kind
"""
