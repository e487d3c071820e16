"""DuckDB SQL equivalents of the ``sentiment`` jobs, run against views named after the tables."""

from traitlens.plans.corpus_sql import REMOVE_STOP_WORDS, TOKENIZE_TRANSCRIPTS
from traitlens.schema import EMOTIONS

MERGE_LEXICONS = """
SELECT word, coalesce(e.sentiment, '0') AS sentiment, coalesce(p.sentiment, '0') AS polarity
FROM emotion_lexicon AS e FULL JOIN polarity_lexicon AS p USING (word)
"""

HITS = f"SELECT * FROM ({REMOVE_STOP_WORDS}) JOIN ({MERGE_LEXICONS}) USING (word)"

EMOTION_SHARES = ", ".join(
    f"avg((sentiment = '{name}')::INT) AS {name}" for name in EMOTIONS
)

EMOTION_CATEGORIES = """
SELECT sentiment, count(*) AS n_rows, count(DISTINCT word) AS n_words
FROM emotion_lexicon GROUP BY sentiment
"""

LEXICON_COVERAGE = f"""
WITH counts AS (SELECT word, count(*) AS n FROM ({TOKENIZE_TRANSCRIPTS}) GROUP BY word),
entries AS (
    SELECT 'stop' AS source, lexicon AS tag, word FROM stop_words
    UNION SELECT 'emotion', sentiment, word FROM emotion_lexicon
    UNION SELECT 'polarity', sentiment, word FROM polarity_lexicon
    UNION SELECT 'valence', 'all', word FROM valence_lexicon
)
SELECT *, n_tokens / (SELECT sum(n) FROM counts) AS token_share
FROM (
    SELECT source, tag, count(*) AS n_words, count(n) AS n_words_seen,
           coalesce(sum(n), 0)::BIGINT AS n_tokens
    FROM entries LEFT JOIN counts USING (word) GROUP BY source, tag
)
"""

_TONES = """
    SELECT word, if(count(DISTINCT sentiment) = 2, 'both', min(sentiment)) AS tone
    FROM {lexicon} WHERE sentiment IN ('positive', 'negative') GROUP BY word
"""

LEXICON_AGREEMENT = f"""
SELECT coalesce(e.tone, 'none') AS emotion_tone, coalesce(p.tone, 'none') AS polarity_tone,
       CASE WHEN valence > 0 THEN 'positive' WHEN valence < 0 THEN 'negative' ELSE 'none' END
           AS valence_tone,
       count(DISTINCT word) AS n_words, count(*) AS n_tokens
FROM ({REMOVE_STOP_WORDS})
LEFT JOIN ({_TONES.format(lexicon="emotion_lexicon")}) AS e USING (word)
LEFT JOIN ({_TONES.format(lexicon="polarity_lexicon")}) AS p USING (word)
LEFT JOIN valence_lexicon USING (word)
GROUP BY ALL
"""

LEXICON_HITS = f"""
SELECT vlog_id, word, sentiment, polarity, count(*) AS n FROM ({HITS}) GROUP BY ALL
"""

# Assumes the lexicon contains exactly the ten standard emotion categories.
USUAL_EMOTION_HIT_MATRIX = f"""
SELECT vlog_id, {", ".join(f"count(*) FILTER (sentiment = '{e}') AS {e}" for e in EMOTIONS)},
       count(*) FILTER (sentiment = '0') AS no_emotion
FROM ({HITS}) GROUP BY vlog_id
"""

TOP_WORDS_PER_EMOTION = f"""
SELECT sentiment,
       (row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word))::INT AS rank,
       word, n, n / sum(n) OVER (PARTITION BY sentiment) AS share
FROM (SELECT sentiment, word, count(*) AS n FROM ({HITS}) WHERE sentiment <> '0' GROUP BY ALL)
QUALIFY rank <= 10
"""

POLARITY_FEATURES = f"""
SELECT vlog_id,
       count(*) FILTER (polarity = 'negative') AS num_neg,
       count(*) FILTER (polarity = 'positive') AS num_pos,
       num_pos / count(*) AS npos_to_npsng,
       num_neg / count(*) AS prop_negative,
       num_pos / count(*) AS prop_positive
FROM ({HITS}) WHERE polarity IN ('negative', 'positive') GROUP BY vlog_id
"""

EMOTION_PROFILE = f"""
SELECT * FROM (SELECT vlog_id, {EMOTION_SHARES} FROM ({HITS}) GROUP BY vlog_id)
LEFT JOIN ({POLARITY_FEATURES}) USING (vlog_id)
"""

POLARITY_BY_TOKEN = f"""
SELECT vlog_id,
       count(*) FILTER (sentiment = 'negative') AS num_neg,
       count(*) FILTER (sentiment = 'positive') AS num_pos,
       num_neg / count(*) AS prop_negative,
       num_pos / count(*) AS prop_positive
FROM ({REMOVE_STOP_WORDS}) JOIN (SELECT DISTINCT * FROM polarity_lexicon) USING (word)
WHERE sentiment IN ('negative', 'positive') GROUP BY vlog_id
"""

VALENCE_FEATURES = f"""
SELECT vlog_id, count(*) AS n_scored, sum(valence)::BIGINT AS valence_sum,
       avg(valence) AS valence_mean, min(valence) AS valence_min, max(valence) AS valence_max
FROM ({REMOVE_STOP_WORDS}) JOIN valence_lexicon USING (word) GROUP BY vlog_id
"""
