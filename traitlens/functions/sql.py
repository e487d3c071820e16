"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

NULL_DOUBLE = "CAST(NULL AS double)"

# Escape dollar signs to prevent Spark's variable substitution of ${name}.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote, names))


def unused_name(candidate: str, taken: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``taken``, ignoring case."""
    taken_lower = {name.lower() for name in taken}
    while candidate.lower() in taken_lower:
        candidate += "_"
    return candidate


def unused_names(candidates: Iterable[str], taken: Sequence[str]) -> list[str]:
    """Apply ``unused_name`` to each candidate, also avoiding collisions among the results."""
    names = list(taken)
    for name in candidates:
        names.append(unused_name(name, names))
    return names[len(taken) :]


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_in(value: str, choices: Iterable[str | float]) -> str:
    """Build an ``IN`` predicate over literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def alias_all(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def stack(rows: Sequence[Mapping[str, str]]) -> str:
    """Build a ``stack`` call that expands each input row to one row per name-to-expression map."""
    names = list(rows[0])
    exprs = ", ".join(row[name] for row in rows for name in names)
    return f"stack({len(rows)}, {exprs}) AS ({quote_all(names)})"
