"""Detect benchmark contamination with a prefix-filtered join, using only DataFrame functions.

A window of a benchmark item occurs in a document only if all of its shingles occur at the matching
offsets. With shingles ordered by ascending corpus frequency, the prefix filter therefore needs only
the rarest shingle of each window. Matches on that shingle are filtered by length and position so
that the window fits in the document, and the remaining candidates are verified by exact comparison.

The first pass only counts shingle matches, per shingle and per document. The second pass joins the
prefixes to the documents with enough matches to contain a window, so no other occurrence is stored.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import quote
from traitlens.llm.rows import join_findings, select_keyed_texts, row_key, sanitize_text
from traitlens.llm.spans import covered_length, merge_spans
from traitlens.llm.staging import stage
from traitlens.operators.joins import lookup_join, salted_join
from traitlens.operators.reshape import aggregate
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import word_list_fits_broadcast
from traitlens.runtime.storage import new_staging_path, temporary_stages

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Matches runs of ASCII letters, digits and non-ASCII characters. Excluded characters are listed
# individually because Java uses a lookup table for those but tests ranges sequentially.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word offsets), ``n_hit`` and sorted ``item_ids`` to each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII case.
    Null or empty texts and items have no words, and long ones are not truncated. Item ids are
    deduplicated, and an item with a null id produces hits but is omitted from ``item_ids``.

    Null keys and duplicate rows are treated like any other row. Existing columns with the four
    output names are overwritten, and empty input produces empty output.
    """
    findings = _find_contaminated_rows(
        select_keyed_texts(documents, key, text), benchmark, window_words
    )
    base_documents = documents.drop("hit_spans", "item_ids")
    spans = F.coalesce("hit_spans", F.array())
    return join_findings(
        base_documents, row_key(key, text), findings, "left"
    ).withColumns(
        {
            "n_words": F.regexp_count(sanitize_text(text), F.lit(_WORD)).cast("bigint"),
            "hit_spans": spans,
            "n_hit": covered_length(spans),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the rows in which ``with_contamination`` finds no hit, unchanged."""
    findings = _find_contaminated_rows(
        select_keyed_texts(documents, key, text), benchmark, window_words
    )
    return join_findings(
        documents, row_key(key, text), findings.select("row_key"), "left_anti"
    )


def _find_contaminated_rows(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return a staged table of ``row_key``, ``hit_spans`` and ``item_ids`` for rows with a hit."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    spark = texts.sparkSession
    result_path = new_staging_path(spark)
    with temporary_stages(spark):
        item_windows = stage(_item_windows(benchmark, window_words))
        shingles = stage(_window_shingles(item_windows))
        widths = [width for (width,) in shingles.select("width").distinct().collect()]
        frequencies, candidate_keys = _count_occurrences(texts, shingles, widths)
        prefixes = stage(_select_rarest_shingles(shingles, frequencies))
        candidate_texts = join_findings(
            texts, F.col("row_key"), candidate_keys, "left_semi"
        )
        candidates = stage(
            _find_candidates(_explode_shingles(candidate_texts, widths), prefixes)
        )
        passages = stage(_extract_candidate_passages(texts, candidates))
        hits = stage(
            lookup_join(
                passages, prefixes, ["passage"], "left_semi", ["row_key", "start"]
            )
        )
        matched_passages = hits.select("row_key", "passage").distinct()
        items = lookup_join(
            matched_passages, item_windows, ["passage"], "inner", ["row_key"]
        )
        item_ids = aggregate(
            items, ["row_key"], item_ids="sort_array(collect_set(item_id))"
        )
        spans = merge_spans(hits).toDF("row_key", "hit_spans")
        return stage(spans.join(item_ids, "row_key"), result_path)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    ).alias("words")


def _passage_expr(start: str, length: str) -> str:
    """Build SQL that joins a slice of ``words`` with spaces in O(``length``) time."""
    return f"array_join(transform(sequence({start}, {start} + {length} - 1), i -> words[i]), ' ')"


def _shingle_hashes(width: int) -> str:
    """Build SQL that hashes every shingle of ``width`` consecutive ``words``."""
    shingle = ", ".join(f"words[at + {offset}]" for offset in range(width))
    hashes = f"transform(sequence(0, size(words) - {width}), at -> xxhash64({shingle}))"
    return f"if(size(words) < {width}, array(), {hashes})"


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(quote("item_id"), _words(sanitize_text("text"))).filter(
        "size(words) > 0"
    )
    length = f"least(size(words), {window_words})"
    passages = f"transform(sequence(0, size(words) - {length}), at -> {_passage_expr('at', length)})"
    return items.selectExpr("item_id", f"explode({passages}) AS passage").distinct()


def _window_shingles(item_windows: DataFrame) -> DataFrame:
    """Explode distinct windows into shingles. A window shorter than a shingle is hashed whole."""
    passages = item_windows.select("passage").distinct()
    windows = passages.selectExpr(
        "passage",
        "split(passage, ' ') AS words",
        "size(words) AS length",
        f"least(length, {SHINGLE_WORDS}) AS width",
    )
    cases = " ".join(
        f"WHEN {w} THEN {_shingle_hashes(w)}" for w in range(1, SHINGLE_WORDS + 1)
    )
    shingles = f"posexplode(CASE width {cases} END) AS (offset, shingle)"
    return windows.selectExpr("passage", "length", "width", shingles)


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per ``shingle`` of each text, with its ``position`` and ``n_words``."""
    hash_exprs = ", ".join(map(_shingle_hashes, widths or [SHINGLE_WORDS]))
    return (
        texts.select("row_key", _words(F.col("text")))
        .selectExpr(
            "row_key",
            "size(words) AS n_words",
            f"explode(array({hash_exprs})) AS hashes",
        )
        .selectExpr("row_key", "n_words", "posexplode(hashes) AS (position, shingle)")
    )


def _join_shingles(text_shingles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join text shingles to a staged lookup table.

    The lookup is broadcast if it fits. Otherwise, a Bloom filter drops almost all non-matching
    shingles before the shuffle.
    """
    if word_list_fits_broadcast(lookup):
        return text_shingles.join(F.broadcast(lookup), "shingle")
    prefiltered = stage(
        split_by_bloom_filter(text_shingles, lookup, "shingle").maybe_listed
    )
    return salted_join(
        prefiltered, lookup, ["shingle"], "inner", ["row_key", "position"]
    )


def _count_occurrences(
    texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Count the occurrences of benchmark shingles in the corpus.

    Return each shingle's ``frequency`` and the keys of the rows with enough matches for a window.
    """
    spark = texts.sparkSession
    lookup = stage(aggregate(shingles, ["shingle"], needed="min(length - width + 1)"))
    result_paths = new_staging_path(spark), new_staging_path(spark)
    with temporary_stages(spark):
        occurrences = _join_shingles(_explode_shingles(texts, widths), lookup)
        grouped = occurrences.groupingSets(
            [["shingle"], ["row_key"]], "shingle", "row_key"
        )
        all_counts = grouped.agg(
            F.expr("count(*) AS frequency"), F.expr("min(needed) AS fewest")
        )
        counts = stage(all_counts.filter("shingle IS NOT NULL OR frequency >= fewest"))
        frequencies = counts.filter("shingle IS NOT NULL").select(
            "shingle", "frequency"
        )
        candidate_keys = counts.filter("shingle IS NULL").select("row_key")
        return stage(frequencies, result_paths[0]), stage(
            candidate_keys, result_paths[1]
        )


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select the rarest shingle of each window whose shingles all occur in the corpus."""
    joined = lookup_join(shingles, frequencies, ["shingle"], "left", ["passage"])
    rarest = "min((coalesce(frequency, 0) AS frequency, shingle, offset))"
    prefixes = aggregate(joined, ["passage", "length"], rarest=rarest).filter(
        "rarest.frequency > 0"
    )
    return prefixes.select("passage", "length", "rarest.shingle", "rarest.offset")


def _find_candidates(text_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each row's candidate windows as distinct ``(start, length)`` pairs."""
    matches = _join_shingles(text_shingles, prefixes).selectExpr(
        "*", "position - offset AS start"
    )
    in_bounds = matches.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    return aggregate(in_bounds, ["row_key"], candidates="collect_set((start, length))")


def _extract_candidate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``passage`` of each candidate window, with its ``start`` and ``end`` offsets."""
    struct = f"({_passage_expr('c.start', 'c.length')} AS passage, c.start AS start, c.length AS n)"
    return (
        join_findings(texts, F.col("row_key"), candidates, "inner")
        .select("row_key", "candidates", _words(F.col("text")))
        .selectExpr("row_key", f"inline(transform(candidates, c -> {struct}))")
        .selectExpr("row_key", "passage", "start", "start + n AS end")
    )
