"""Distinguish random tokens from words and names in SQL, controlling the false discovery rate.

Each token is assigned the smallest encoding whose alphabet covers it, then scored with three tests:
chi-squared for symbol uniformity, a runs test on digits, uppercase and lowercase letters, and
serial correlation of adjacent symbols. Its deviation (the ``departure`` column) is the Euclidean
norm of the three z-scores. This stays small for random tokens of any length, but grows at least
with the square root of the length for natural language, giving each token a p-value under the null
hypothesis that it is natural language. The null distribution is fitted to the corpus, and the fit
gets more weight as the token count grows.
"""

import math
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all
from traitlens.operators.reshape import aggregate


class Encoding(NamedTuple):
    """An alphabet and the expected deviation of natural language in it, per sqrt(token length)."""

    name: str
    alphabet: str
    language_departure: float


_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("hex", digits + "abcdef", 0.8),
    Encoding("upper_hex", digits + "ABCDEF", 0.8),
    Encoding("base32", "234567" + ascii_uppercase, 0.8),
    Encoding("base36", digits + ascii_lowercase, 0.8),
    Encoding("upper_base36", digits + ascii_uppercase, 0.8),
    Encoding("base62", _BASE62, 0.9),
    Encoding("base64", _BASE62 + "+/", 0.9),
    Encoding("base64url", _BASE62 + "-_", 0.9),
)

# Exceeded by 1 in 1,000 random tokens: the 0.999 quantile of chi with three degrees of freedom.
_MAX_DEVIATION = math.sqrt(16.27)

# P-values are clamped to _SMALLEST_P and rounded up to a grid with this many levels per halving.
_LEVELS_PER_HALVING = 4
_SMALLEST_P = 1e-15

# Median deviation of random tokens: the median of chi with three degrees of freedom.
_MEDIAN_DEVIATION = math.sqrt(2.366)

# Weight of an encoding's prior, as a pseudocount of natural-language tokens.
_PRIOR_TOKENS = 100

# Quartiles of the natural-language tokens are estimated from a histogram with this resolution.
_STEPS_PER_UNIT = 512
_NORMAL_QUARTILE = 0.6745


def with_test_results(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, ``length_class``, the z-scores, ``departure``, ``step`` and ``p_value``.

    All are computed from ``token``, and are null if no encoding covers it. ``step`` is the binned
    deviation, rescaled to be approximately normal for natural language of any length.
    ``language_z`` and the p-value compare the deviation with the encoding's prior.
    """
    cases = " ".join(
        f"WHEN btrim(token, {literal(encoding.alphabet)}) = '' THEN {_encoding_struct_sql(encoding)}"
        for encoding in ENCODINGS
    )
    decoded = tokens.selectExpr(
        "*",
        f"CASE WHEN length(token) < 3 THEN NULL {cases} END AS code",
        "length(token) AS n",
    ).selectExpr(
        "*",
        "double(length(code.alphabet)) AS k",
        "transform(split(token, ''), symbol -> instr(code.alphabet, symbol) - 1) AS symbols",
    )

    def sum_adjacent(term: str) -> str:
        return f"aggregate(sequence(1, n - 1), 0D, (total, i) -> total + {term})"

    freq = "octet_length(token) - octet_length(replace(token, symbol))"
    sum_sq = f"aggregate(split(code.alphabet, ''), 0D, (total, symbol) -> total + pow({freq}, 2))"
    n_same_class = sum_adjacent(
        "int(code.classes[symbols[i]] = code.classes[symbols[i - 1]])"
    )
    runs_variance = (
        "(n - 1) * code.stay * (1 - code.stay) + 2 * (n - 2) * code.stay_covariance"
    )
    lag_products = sum_adjacent(
        "(symbols[i] - (k - 1) / 2) * (symbols[i - 1] - (k - 1) / 2)"
    )
    z_scores = {
        "uniformity_z": f"(k / n * {sum_sq} - n - (k - 1)) / sqrt(2 * (k - 1) * (1 - 1 / n))",
        "runs_z": f"((n - 1) * code.stay - {n_same_class}) / sqrt({runs_variance})",
        "serial_z": f"{lag_products} / ((k * k - 1) / 12 * sqrt(n - 1))",
    }
    results = {
        "encoding": "code.name",
        "length_class": "floor(2 * log2(n))",
        **z_scores,
    }
    scored = decoded.selectExpr(
        *tokens.columns,
        *alias_all(
            {
                name: f"if(code IS NULL, NULL, {value})"
                for name, value in results.items()
            }
        ),
        "hypot(uniformity_z, hypot(runs_z, serial_z)) AS departure",
        f"ceil(sqrt(departure / sqrt(n)) * {_STEPS_PER_UNIT}) AS step",
        "departure - code.language_departure * sqrt(n) AS language_z",
    )
    return scored.withColumn("p_value", _p_value(_normal_cdf_sql("language_z")))


def with_fitted_null(scored: DataFrame) -> DataFrame:
    """Recompute ``p_value`` from an empirical null fitted per encoding and length class.

    Among distinct ``token_hash`` values, the number of random tokens is estimated as twice the
    count below their known median. A normal distribution is fitted to the ``step`` quartiles of the
    remaining tokens. As their count grows, the null shifts from the encoding's prior to this fit.

    A mixture of text types has a heavier tail than a single normal, so any excess over the random
    tokens in the tail is also treated as natural language. This can only increase a p-value.
    """
    group_keys = ["encoding", "length_class"]
    is_low = f"departure < {literal(_MEDIAN_DEVIATION)} AS is_low"
    tokens = scored.filter("p_value IS NOT NULL").selectExpr(
        *group_keys, "step", is_low, "token_hash"
    )
    counts = aggregate(
        tokens.distinct(), [*group_keys, "step"], n="count(*)", low="count_if(is_low)"
    )
    window = "PARTITION BY encoding, length_class"
    ranked = counts.selectExpr(
        "*",
        f"sum(n) OVER ({window} ORDER BY step) AS rank",
        f"sum(n) OVER ({window}) AS total",
        f"least(2 * sum(low) OVER ({window}), sum(n) OVER ({window})) AS n_random",
    ).selectExpr("*", "total - n_random AS n_language")

    def quantile(q: float) -> str:
        return (
            f"min(if(rank - n_random >= {q} * n_language, step, NULL)) OVER ({window})"
        )

    iqr = f"greatest({quantile(0.75)} - {quantile(0.25)}, 2) AS width"
    fitted = ranked.selectExpr("*", f"{quantile(0.5)} AS middle", iqr).selectExpr(
        *group_keys,
        "step",
        f"n_language / (n_language + {_PRIOR_TOKENS}) AS trust",
        f"(step - middle) * {literal(2 * _NORMAL_QUARTILE)} / width AS fitted_z",
        "trust * (rank - n_random) / total AS excess",
    )
    z = "(trust * fitted_z + (1 - trust) * language_z)"
    joined = scored.join(F.broadcast(fitted), [*group_keys, "step"], "left")
    p_value = _p_value(f"greatest({_normal_cdf_sql(z)}, excess)")
    return joined.withColumn("p_value", p_value).select(*scored.columns)


def apply_benjamini_hochberg(
    scored: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the rows that the Benjamini-Hochberg procedure classifies as random.

    It runs over distinct ``token_hash`` values, separately for each encoding and length class, so
    that large numbers of short words cannot mask long keys. Only the token count per p-value level
    is needed, so the table that is sorted and broadcast has a fixed size.
    """
    level = f"floor(-log2(greatest(p_value, {literal(_SMALLEST_P)})) * {_LEVELS_PER_HALVING})"
    binned = scored.filter("p_value IS NOT NULL").selectExpr("*", f"{level} AS level")
    group_keys = ["encoding", "length_class"]
    counts = aggregate(binned, [*group_keys, "level"], n="count(DISTINCT token_hash)")
    window = "PARTITION BY encoding, length_class"
    ecdf = (
        f"sum(n) OVER ({window} ORDER BY level DESC) / sum(n) OVER ({window}) AS share"
    )
    is_significant = f"pow(2, -level / {_LEVELS_PER_HALVING}) <= {literal(false_discovery_rate)} * share"
    cutoffs = aggregate(
        counts.selectExpr("*", ecdf).filter(is_significant),
        group_keys,
        cutoff="min(level)",
    )
    significant = binned.join(F.broadcast(cutoffs), group_keys).filter(
        "level >= cutoff"
    )
    return significant.select(*scored.columns)


def _p_value(null_cdf: str) -> Column:
    """Return the lower-tail p-value under the null, or 1 if the token is clearly not random."""
    return F.expr(f"if(departure > {literal(_MAX_DEVIATION)}, 1D, {null_cdf})")


def _normal_cdf_sql(z: str) -> str:
    """Build SQL for the standard normal CDF, accurate to 0.0002 (Bowling et al., 2009)."""
    return f"1 / (1 + exp(-1.5976D * {z} - 0.07056D * pow({z}, 3)))"


def _encoding_struct_sql(encoding: Encoding) -> str:
    """Build an encoding's SQL struct, with the probability two random symbols share a class."""
    classes = [
        s.isdigit() + 2 * s.isupper() + 3 * s.islower() for s in encoding.alphabet
    ]
    class_probs = [size / len(classes) for size in Counter(classes).values()]
    same_class_prob = sum(p**2 for p in class_probs)
    covariance = sum(p**3 for p in class_probs) - same_class_prob**2
    values = {
        **encoding._asdict(),
        "stay": same_class_prob,
        "stay_covariance": covariance,
    }
    fields = {name: literal(value) for name, value in values.items()}
    return f"struct({', '.join(alias_all(fields))}, array{tuple(classes)} AS classes)"
