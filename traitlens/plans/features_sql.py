"""DuckDB SQL equivalents of the ``features`` jobs, using views named after the input tables."""

from traitlens.plans.corpus_sql import STYLE_FEATURES
from traitlens.plans.sentiment_sql import EMOTION_PROFILE
from traitlens.schema import FEATURE_GROUPS, FEATURES, MEASUREMENTS, SCORES

_FINITE = ", ".join(
    f"if(isfinite({c}), {c}, NULL) AS {c}" for c in SCORES + MEASUREMENTS
)
_NUMBERS = ["gender", *SCORES, *FEATURES[1:]]
_TEXT_FEATURES = FEATURE_GROUPS["style"] + FEATURE_GROUPS["sentiment"]

VLOGGER_TABLE = f"""
SELECT vlog_id, gender, {_FINITE}
FROM (SELECT DISTINCT * FROM vloggers)
LEFT JOIN (SELECT DISTINCT * FROM trait_scores) USING (vlog_id)
LEFT JOIN (SELECT DISTINCT * FROM audiovisual) USING (vlog_id)
"""

FEATURE_TABLE = f"""
SELECT * REPLACE ((gender <> 'Male')::INT AS gender)
FROM ({VLOGGER_TABLE})
LEFT JOIN ({STYLE_FEATURES}) USING (vlog_id)
LEFT JOIN ({EMOTION_PROFILE}) USING (vlog_id)
"""

FILLED_FEATURE_TABLE = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in _TEXT_FEATURES)})
FROM ({FEATURE_TABLE})
"""

COMPLETE_TRAINING_ROWS = f"""
SELECT * FROM ({FEATURE_TABLE})
WHERE extr IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
"""

SPLIT_TRAIN_TEST = f"""
SELECT vlog_id, if(extr IS NULL, 'test', 'train') AS split,
       ({len(SCORES)} - list_count([{", ".join(SCORES)}]))::INT AS n_missing_scores,
       ({len(FEATURES)} - list_count([{", ".join(FEATURES)}]))::INT AS n_missing_features,
       n_missing_features = 0 AS complete
FROM ({FEATURE_TABLE})
"""

# The feature table unpivoted to one row per vlogger and numeric column.
FEATURE_CELLS = f"""
SELECT vlog_id, gender, if(extr IS NULL, 'test', 'train') AS split,
       list_count([{", ".join(FEATURES)}]) = {len(FEATURES)} AS complete,
       unnest({_NUMBERS}) AS name, unnest([{", ".join(_NUMBERS)}]::DOUBLE[]) AS value
FROM ({FEATURE_TABLE})
"""

NATURAL_JOIN_SCORES = "SELECT * FROM vloggers NATURAL LEFT JOIN trait_scores"

AUDIT_VLOGGER_IDS = """
SELECT *, CASE
    WHEN n_vlogger_rows = 0 THEN 'unknown'
    WHEN n_files = n_empty_files THEN 'no_text'
    WHEN n_audiovisual_rows = 0 THEN 'no_audiovisual'
    WHEN n_vlogger_rows > 1 OR n_score_rows > 1 OR n_audiovisual_rows > 1 THEN 'repeated'
    ELSE 'ok'
END AS status
FROM (
    SELECT id AS vlog_id,
           (SELECT count(*) FROM vloggers WHERE vlog_id = id) AS n_vlogger_rows,
           (SELECT count(*) FROM trait_scores WHERE vlog_id = id) AS n_score_rows,
           (SELECT count(*) FROM audiovisual WHERE vlog_id = id) AS n_audiovisual_rows,
           (SELECT count(*) FROM transcripts WHERE vlog_id = id) AS n_files,
           (SELECT count(*) FROM transcripts WHERE vlog_id = id AND coalesce(text, '') = '')
               AS n_empty_files
    FROM (
        SELECT vlog_id AS id FROM vloggers UNION SELECT vlog_id FROM trait_scores
        UNION SELECT vlog_id FROM audiovisual UNION SELECT vlog_id FROM transcripts
    )
)
"""

PROFILE_FEATURE_TABLE = f"""
WITH cells AS ({FEATURE_CELLS})
SELECT split, name AS column_name, list_position({_NUMBERS}, name) + 1 AS "position",
       CASE WHEN name = 'gender' THEN 'int'
            WHEN name IN ('sum_i', 'sum_you', 'num_neg', 'num_pos') THEN 'bigint'
            ELSE 'double' END AS data_type,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       stddev_samp(value) AS sd
FROM cells GROUP BY split, name
UNION ALL
SELECT split, 'vlog_id', 1, 'string', count(DISTINCT vlog_id), 0, NULL, NULL, NULL, NULL
FROM cells GROUP BY split
"""

GENDER_FEATURE_GAPS = f"""
SELECT * EXCLUDE (v_0, v_1), (mean_1 - mean_0) / nullif(sqrt(v_0 / n_0 + v_1 / n_1), 0) AS t_value
FROM (
    SELECT name AS column_name,
           count(zero) AS n_0, avg(zero) AS mean_0, var_samp(zero) AS v_0,
           count(one) AS n_1, avg(one) AS mean_1, var_samp(one) AS v_1
    FROM (
        SELECT name, if(split = 'train' AND gender = 0, value, NULL) AS zero,
               if(split = 'train' AND gender = 1, value, NULL) AS one
        FROM ({FEATURE_CELLS}) WHERE name <> 'gender'
    )
    GROUP BY name
)
"""

TRAIN_TEST_SHIFT = f"""
SELECT name AS feature, count(train) AS n_train, count(test) AS n_test,
       avg(train) AS mean_train, avg(test) AS mean_test, max(abs(gap)) AS ks
FROM (
    SELECT name, train, test,
           count(train) OVER up_to / nullif(count(train) OVER (PARTITION BY name), 0)
           - count(test) OVER up_to / nullif(count(test) OVER (PARTITION BY name), 0) AS gap
    FROM (
        SELECT *, if(split = 'train', value, NULL) AS train, if(split = 'test', value, NULL) AS test
        FROM ({FEATURE_CELLS}) WHERE name NOT IN {SCORES}
    )
    WINDOW up_to AS (PARTITION BY name ORDER BY round(value, 9))
)
GROUP BY name
"""
