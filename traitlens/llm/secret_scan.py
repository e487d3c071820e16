"""Detect and redact credentials using only DataFrame functions.

Three regular expressions match known secret formats. Every other long token is scored with the
tests in ``randomness``, and reported as a span of kind ``random`` if it passes. Long substrings in
a single encoding are tested too, which detects keys embedded in paths or names.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all, quote, unused_name
from traitlens.llm.randomness import (
    ENCODINGS,
    apply_benjamini_hochberg,
    with_fitted_null,
    with_test_results,
)
from traitlens.llm.rows import join_findings, select_keyed_texts, row_key, sanitize_text
from traitlens.llm.spans import replace_spans, merge_spans
from traitlens.llm.staging import stage
from traitlens.operators.reshape import aggregate

FALSE_DISCOVERY_RATE = 0.05
MIN_RANDOM_CHARS = 20
MARKER = "[REDACTED]"

_ASSIGNMENT_HEAD = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_MIN_VALUE_CHARS = 8

# Regular expression for each known kind of secret.
PATTERNS = {
    "assign": _ASSIGNMENT_HEAD + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}

# Sort order for spans with the same start offset.
KINDS = (*PATTERNS, "random")

_ANY_ENCODING = "[A-Za-z0-9+/_-]"


def with_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_random_chars: int = MIN_RANDOM_CHARS,
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and ``end``, in code points.

    Tokens of ``min_random_chars`` or more, which must be at least 8, are tested for randomness.
    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. An
    assignment's span covers its name and value. Null and empty texts get an empty array, and long
    texts are scanned in full. Null keys and duplicate rows are handled like any other row, an
    existing ``secrets`` column is replaced, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents, key, text)
    spans = _merge_random(_find_spans(texts, false_discovery_rate, min_random_chars))
    rank = f"array_position(array{KINDS}, kind)"
    sorted_spans = (
        f"sort_array(collect_list((start, {rank}, (kind, start, end) AS span))).span"
    )
    findings = stage(aggregate(spans, ["row_key"], secrets=sorted_spans))
    scanned = join_findings(
        documents.drop("secrets"), row_key(key, text), findings, "left"
    )
    return scanned.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    marker: str = MARKER,
    min_random_chars: int = MIN_RANDOM_CHARS,
) -> DataFrame:
    """Replace every secret that ``with_secrets`` detects with ``marker``.

    Only the value of an assignment is redacted, and overlapping secrets share one marker. All rows
    are preserved. Null texts, texts without secrets and all other columns are unchanged.
    """
    spans = _find_spans(
        select_keyed_texts(documents, key, text), false_discovery_rate, min_random_chars
    )
    value_spans = spans.selectExpr(
        "row_key", "byte_end - value_length AS start", "byte_end AS end"
    )
    spans_col = unused_name("hidden", documents.columns)
    findings = stage(merge_spans(value_spans).toDF("row_key", spans_col))
    redacted = F.when(F.isnull(spans_col), F.col(quote(text))).otherwise(
        replace_spans(sanitize_text(text), F.col(spans_col), marker)
    )
    scanned = join_findings(documents, row_key(key, text), findings, "left")
    return scanned.withColumn(text, redacted).drop(spans_col)


def _find_spans(
    texts: DataFrame, false_discovery_rate: float, min_random_chars: int
) -> DataFrame:
    """Return one row per finding. Only offsets and test results are staged, never the secrets."""
    if min_random_chars < _MIN_VALUE_CHARS:
        raise ValueError(f"a secret has at least {_MIN_VALUE_CHARS} characters")
    value = f"if(kind = 'assign', regexp_replace(hit, {literal('^' + _ASSIGNMENT_HEAD)}, ''), hit)"
    raw_matches = _locate_matches(texts, min_random_chars)
    matches = raw_matches.selectExpr("*", f"length({value}) AS value_length")
    max_known_end = (
        "max(if(kind = 'random', 0, end)) OVER (PARTITION BY row_key ORDER BY start)"
    )
    candidates = matches.filter(f"value_length >= {_MIN_VALUE_CHARS}").selectExpr(
        "* EXCEPT (hit)",
        f"if(kind = 'random' AND end > {max_known_end}, replace(hit, '='), NULL) AS token",
    )
    scored = with_test_results(candidates.distinct())
    scored = stage(
        scored.selectExpr("* EXCEPT (token)", "xxhash64(token) AS token_hash")
    )
    random_spans = apply_benjamini_hochberg(
        with_fitted_null(scored.filter("kind = 'random'")), false_discovery_rate
    )
    return scored.filter("kind != 'random'").unionByName(random_spans)


def _merge_random(spans: DataFrame) -> DataFrame:
    """Return ``row_key``, ``kind``, ``start`` and ``end``, merging overlapping random spans."""
    # Trim the last code point so that adjacent spans are not merged.
    trimmed = spans.filter("kind = 'random'").selectExpr(
        "row_key", "start", "end - 1 AS end"
    )
    merged = merge_spans(trimmed).selectExpr("row_key", "inline(spans)")
    known_spans = spans.filter("kind != 'random'").select(
        "row_key", "kind", "start", "end"
    )
    return known_spans.union(
        merged.selectExpr("row_key", "'random'", "start", "end + 1")
    )


def _locate_matches(texts: DataFrame, min_random_chars: int) -> DataFrame:
    """Return every match of every pattern as ``hit``, with its code point and byte offsets.

    Splitting a text on a pattern gives the gaps between its matches, so a running sum of gap and
    match lengths gives all offsets in linear time. Only the matches are shuffled. Matches of kind
    ``random`` are the maximal substrings in each encoding, which may overlap or be identical.
    """
    token_suffix = f"{{{min_random_chars},}}={{0,2}}"
    encoding_patterns = {
        f"in_{e.name}": f"[{re.escape(e.alphabet)}]{token_suffix}" for e in ENCODINGS
    }
    patterns = PATTERNS | encoding_patterns

    def matches_sql(name: str) -> str:
        kind = "random" if name in encoding_patterns else name
        gaps = f"slice(split(text, {literal(patterns[name])}), 1, size({name}_hits))"
        match_struct = (
            f"('{kind}' AS kind, '{name}' AS pattern, i AS ordinal, {name}_hits[i] AS hit,"
            " length(gap) AS gap_chars, octet_length(gap) AS gap_bytes)"
        )
        return f"transform(if(size({name}_hits) = 0, array(), {gaps}), (gap, i) -> {match_struct})"

    text_patterns = PATTERNS | {"random": _ANY_ENCODING + token_suffix}
    hits = {
        f"{k}_hits": f"regexp_extract_all(text, {literal(p)}, 0)"
        for k, p in text_patterns.items()
    }
    encoding_hits = {
        f"{name}_hits": f"regexp_extract_all(array_join(random_hits, ' '), {literal(pattern)}, 0)"
        for name, pattern in encoding_patterns.items()
    }
    matched = texts.selectExpr("*", *alias_all(hits)).selectExpr(
        "*", *alias_all(encoding_hits)
    )
    exploded = matched.selectExpr(
        "row_key", f"inline(concat({', '.join(map(matches_sql, patterns))}))"
    )
    window = (
        "OVER (PARTITION BY row_key, pattern ORDER BY ordinal ROWS UNBOUNDED PRECEDING)"
    )
    with_offsets = exploded.distinct().selectExpr(
        "row_key",
        "kind",
        "hit",
        f"int(sum(gap_chars + length(hit)) {window}) AS end",
        f"int(sum(gap_bytes + length(hit)) {window}) AS byte_end",
    )
    return with_offsets.selectExpr("*", "end - length(hit) AS start")
