"""DuckDB equivalents of the SQL-expressible ``predictions`` jobs, over views of the tables."""

from traitlens.plans.selection_sql import SCORE_CELLS

WRITE_SUBMISSION_CSV = f"""
SELECT vlog_id || '_' || trait AS id, if(isnan(score), NULL, score) AS expected,
       row_number() OVER (ORDER BY vlog_id, trait) AS "position"
FROM ({SCORE_CELLS})
"""
