"""Operations on text spans: zero-based, half-open ``[start, end)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.operators.reshape import aggregate


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``row_key``."""
    window_prefix = (
        "PARTITION BY row_key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    longest = aggregate(spans, ["row_key", "start"], end="max(end)")
    is_run_start = (
        f"coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true) AS opens"
    )
    with_run_ids = longest.selectExpr("*", is_run_start).selectExpr(
        "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS run"
    )
    merged = aggregate(
        with_run_ids, ["row_key", "run"], start="min(start)", end="max(end)"
    )
    return aggregate(
        merged, ["row_key"], spans="sort_array(collect_list((start, end)))"
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each merged byte span in ``text`` with ``replacement``."""

    def replace_in_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.concat(spans["start"], F.array(F.length(data)))
        segments = F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return F.array_join(segments.cast("array<string>"), replacement)

    # Bind the bytes to a lambda argument so they are computed once, not once per span.
    return F.transform(F.array(text.cast("binary")), replace_in_bytes)[0]
