"""DuckDB SQL equivalents of the ``corpus`` jobs, using views named after the input tables."""

_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*')"

TOKENIZE_TRANSCRIPTS = f"""
SELECT file_path, generate_subscripts(words, 1)::INT AS "position", vlog_id, unnest(words) AS word
FROM (
    SELECT file_path, vlog_id, {_WORDS} AS words
    FROM transcripts WHERE vlog_id IN (SELECT vlog_id FROM vloggers)
)
"""

REMOVE_STOP_WORDS = f"""
SELECT * FROM ({TOKENIZE_TRANSCRIPTS}) WHERE word NOT IN (SELECT word FROM stop_words)
"""

WORD_COUNTS = (
    f"SELECT vlog_id, word, count(*) AS n FROM ({TOKENIZE_TRANSCRIPTS}) GROUP BY ALL"
)

PREVIEW_TRANSCRIPTS = """
SELECT (row_number() OVER (ORDER BY file_path))::INT AS "position", file_path, vlog_id, text
FROM transcripts ORDER BY file_path LIMIT 6
"""

UNLABELLED_TRANSCRIPTS = """
SELECT file_path, vlog_id, text FROM transcripts
WHERE vlog_id IN (SELECT vlog_id FROM vloggers)
  AND vlog_id NOT IN (SELECT vlog_id FROM trait_scores WHERE isfinite(extr))
"""

SORTED_WORD_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, vlog_id, word) AS "position" FROM ({WORD_COUNTS})
"""

TOP_WORDS_PER_VLOGGER = f"""
SELECT vlog_id,
       (row_number() OVER (PARTITION BY vlog_id ORDER BY n DESC, word))::INT AS rank, word, n
FROM (SELECT vlog_id, word, count(*) AS n FROM ({REMOVE_STOP_WORDS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

TERM_FREQUENCY = f"""
SELECT *, n / sum(n) OVER (PARTITION BY vlog_id) AS prop_word_vlog FROM ({WORD_COUNTS})
"""

FREQUENT_WORDS = f"""
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*), word) AS bar_position
FROM ({REMOVE_STOP_WORDS}) GROUP BY word HAVING count(*) >= 370
"""

FREQUENT_WORDS_KEEPING_I = f"""
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*), word) AS bar_position
FROM ({TOKENIZE_TRANSCRIPTS}) WHERE word = 'i' OR word NOT IN (SELECT word FROM stop_words)
GROUP BY word HAVING count(*) >= 370
"""

PRONOUN_USAGE = f"""
SELECT vlog_id,
       count(*) FILTER (word = 'i') AS sum_i, sum_i / count(*) AS prop_i,
       count(*) FILTER (word = 'you') AS sum_you, sum_you / count(*) AS prop_you,
       coalesce(sum_i / nullif(sum_i + sum_you, 0), 0) AS prop_you_i
FROM ({TOKENIZE_TRANSCRIPTS}) GROUP BY vlog_id
"""

STOP_WORD_SHARE = f"""
SELECT vlog_id, count(*) AS n_tokens, count(*) FILTER (is_stop) AS n_stop,
       n_stop / n_tokens AS prop_sw
FROM (SELECT *, word IN (SELECT word FROM stop_words) AS is_stop FROM ({TOKENIZE_TRANSCRIPTS}))
GROUP BY vlog_id HAVING n_stop > 0
"""

STYLE_FEATURES = f"""
SELECT pronouns.*, prop_sw
FROM ({PRONOUN_USAGE}) AS pronouns LEFT JOIN ({STOP_WORD_SHARE}) USING (vlog_id)
"""

STYLE_FEATURES_OTHER_CORPUS = f"""
SELECT doc_id, count(*) AS n_tokens,
       count(*) FILTER (word = 'it') AS sum_it, sum_it / n_tokens AS prop_it,
       count(*) FILTER (word = 'he') AS sum_he, sum_he / n_tokens AS prop_he,
       coalesce(sum_it / nullif(sum_it + sum_he, 0), 0) AS balance,
       nullif(count(*) FILTER (is_stop), 0) / n_tokens AS prop_sw
FROM (
    SELECT *, word IN (SELECT word FROM stop_words) AS is_stop
    FROM (SELECT doc_id, unnest({_WORDS}) AS word FROM documents)
)
GROUP BY doc_id
"""
