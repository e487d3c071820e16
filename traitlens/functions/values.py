"""Expressions that clean, encode and relate single values."""

from collections.abc import Iterable

from traitlens.functions.sql import literal, is_in, quote


def finite_or_null(number: str) -> str:
    """The number, or null where it is NaN or infinite."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def share_of_total(first: str, second: str) -> str:
    """The first count's share of both, and 0 where both are 0."""
    return f"if({first} + {second} = 0, 0D, {first} / ({first} + {second}))"


def encode_binary(category: str, base: str) -> str:
    """0 for the base level and 1 for any other; a missing value stays missing."""
    return f"int({category} <> {literal(base)})"


def replace_where(
    value: str, matches: Iterable[str | float], replacement: str | None
) -> str:
    """The value, or the replacement where it equals one of the matches."""
    return f"if({is_in(value, matches)}, {literal(replacement)}, {value})"


def count_missing(columns: Iterable[str]) -> str:
    """How many of a row's columns are null."""
    gaps = " + ".join(f"int({quote(name)} IS NULL)" for name in columns)
    return f"({gaps or 0})"


def assign_fold(key: str, folds: int) -> str:
    """A stable fold number for a key: the CRC-32 of its UTF-8 bytes, modulo the fold count."""
    return f"int(crc32(binary(string({key}))) % {folds})"


def utc_day(moment: str) -> str:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return f"date_from_unix_date(int(floor(unix_seconds({moment}) / 86400)))"


def correlation(x: str, y: str) -> str:
    """Aggregate: Pearson's r of two non-null values, or null if either is constant."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({both_vary}, sign({ratio}) * least(abs({ratio}), 1D), NULL)"
