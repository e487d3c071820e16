"""DuckDB SQL reference queries for the ``charts`` jobs, over views named after the input tables."""

from traitlens.plans.features_sql import FEATURE_TABLE

CHART_POINTS = f"""
SELECT * FROM (
    SELECT unnest(['prop_sw', 'anger', 'time_speaking', 'npos_to_npsng']) AS feature,
           unnest(['Extr', 'Open', 'Cons', 'Agr']) AS trait,
           coalesce(gender::VARCHAR, 'NA') AS gender, vlog_id,
           unnest([prop_sw, anger, time_speaking, npos_to_npsng]) AS x,
           unnest([extr, opn, cons, agr]) AS y
    FROM ({FEATURE_TABLE}) WHERE extr IS NOT NULL
)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

GENDER_TREND_LINES = f"""
SELECT feature, trait, gender, count(*) AS n, min(x) AS x_min, max(x) AS x_max,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM ({CHART_POINTS}) GROUP BY feature, trait, gender
"""

FREQUENCY_SCATTER = f"""
SELECT feature, trait, gender, floor(50 * x + 1e-9)::BIGINT AS x_bin,
       floor(4 * y + 1e-9)::BIGINT AS y_bin, count(*) AS n
FROM ({CHART_POINTS}) GROUP BY ALL
"""
