"""DuckDB reference queries for the ``jobs`` whose results can be computed independently in SQL."""

FIND_BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS n, unnest(range(1, len(words) - n + 2)) AS i
    FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id AS item_id, n, words[i:i + n - 1] AS passage FROM item_starts
), sized AS (
    SELECT serial, words, unnest((SELECT list(DISTINCT n) FROM windows)) AS n
    FROM worded WHERE NOT is_item
), passages AS (
    SELECT serial, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([words[j:j + n - 1] FOR j IN range(1, len(words) - n + 2)]) AS passage
    FROM sized
), hits AS (
    SELECT serial, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + n)) AS word
    FROM passages JOIN windows USING (passage)
), leaks AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    leaks.serial IS NOT NULL AS contaminated
FROM worded LEFT JOIN leaks USING (serial) WHERE NOT is_item
"""

RANK_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([
        array_to_string(words[start : start + size - 1], ' ')
        FOR start IN range(1, len(words) - size + 2)
    ]) AS spelled
    FROM pieces, range(1, 6) AS sizes(size)
), frequent AS MATERIALIZED (
    SELECT lang, spelled, string_split(spelled, ' ') AS phrase, count(*) AS f
    FROM occurrences GROUP BY lang, spelled HAVING f >= 100
), cuts AS (
    SELECT lang, spelled, phrase, f AS a, unnest(range(1, len(phrase))) AS cut
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND len(longer.phrase) > len(own.phrase) AND longer.f >= own.f
            AND contains(' ' || longer.spelled || ' ', ' ' || own.spelled || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.spelled AS phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[: cut]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
