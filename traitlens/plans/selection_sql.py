"""DuckDB equivalents of SQL-expressible ``selection`` jobs, over views named after the tables."""

from traitlens.plans.corpus_sql import TERM_FREQUENCY
from traitlens.plans.features_sql import FEATURE_CELLS
from traitlens.schema import MEASUREMENTS, SCORES, TRAITS

# Trait scores in long format, with one row per vlogger and trait.
SCORE_CELLS = f"""
SELECT vlog_id, unnest({list(TRAITS)}) AS trait, unnest([{", ".join(SCORES)}]) AS score
FROM (SELECT DISTINCT * FROM trait_scores)
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT vlog_id, name, if(split = 'train' AND complete, value, NULL) AS value
    FROM ({FEATURE_CELLS}) WHERE name NOT IN {SCORES}
)
SELECT a.name AS x, b.name AS y,
       CASE WHEN a.name = b.name THEN 1
            WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS r,
       count(a.value) AS n
FROM cells AS a JOIN cells AS b USING (vlog_id) GROUP BY a.name, b.name
"""

MEASUREMENT_TRAIT_CORRELATIONS = f"""
WITH readings AS (
    SELECT vlog_id, unnest({list(MEASUREMENTS)}) AS measurement,
           unnest([{", ".join(MEASUREMENTS)}]) AS reading
    FROM (SELECT DISTINCT * FROM audiovisual)
),
pairs AS (
    SELECT measurement, trait, isfinite(reading) AND isfinite(score) AS usable,
           if(usable, reading, NULL) AS x, if(usable, score, NULL) AS y
    FROM readings JOIN ({SCORE_CELLS}) USING (vlog_id)
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(x) OVER by_x) / 2 AS x_rank,
              (rank() OVER by_y + count(y) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY measurement, trait ORDER BY x NULLS LAST),
           by_y AS (PARTITION BY measurement, trait ORDER BY y NULLS LAST)
)
SELECT measurement, trait, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NOT NULL, corr(x_rank, y_rank) FILTER (usable), NULL) AS spearman
FROM ranked GROUP BY measurement, trait
"""

WORD_TRAIT_CORRELATIONS = f"""
WITH shares AS (SELECT vlog_id, word, prop_word_vlog AS share FROM ({TERM_FREQUENCY})),
speakers AS (
    SELECT vlog_id, trait, count(*) OVER same AS n_vloggers,
           (score - avg(score) OVER same) / nullif(stddev_pop(score) OVER same, 0) AS z
    FROM ({SCORE_CELLS}) WHERE isfinite(score) AND vlog_id IN (SELECT vlog_id FROM shares)
    WINDOW same AS (PARTITION BY trait)
)
SELECT trait, word, covariance / sqrt(greatest(variance, 1e-300)) AS r, n_users, n_vloggers
FROM (
    SELECT trait, word, n_vloggers, count(*) AS n_users,
           sum(share * z) / n_vloggers AS covariance,
           sum(share * share) / n_vloggers - (sum(share) / n_vloggers) ** 2 AS variance,
           min(share) < max(share) OR count(*) < n_vloggers AS varies
    FROM shares JOIN speakers USING (vlog_id) GROUP BY trait, word, n_vloggers
)
WHERE varies AND n_users >= 20 AND abs(r) >= 0.1
"""
