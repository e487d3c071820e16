"""Tail probabilities of the t and F distributions, evaluated once per model term or trend line."""

import math

# Probabilities below this are reported as 0.
MIN_PROBABILITY = 1e-300

_MAX_FRACTION_TERMS = 100_000
_STIRLING_THRESHOLD = 1_000


def f_tail(f: float, df_model: int, df_error: int) -> float:
    """Return the upper-tail probability (survival function) of the F distribution at ``f``."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    total = df_error + df_model * f
    a = df_error / 2
    b = df_model / 2
    x = df_error / total
    one_minus_x = df_model * f / total
    if one_minus_x < (b + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    tail = _incomplete_beta(a, b, x, one_minus_x)
    return tail if tail >= MIN_PROBABILITY else 0.0


def t_two_sided(t: float, df: int) -> float:
    """Return the two-sided p-value of a t-statistic with ``df`` degrees of freedom."""
    return f_tail(t * t, 1, df)


def t_critical(level: float, df: int) -> float:
    """Return the two-sided critical value of Student's t distribution for a confidence level."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie strictly between 0 and 1, not {level}")
    low, high = 0.0, 1.0
    while t_two_sided(high, df) > 1 - level:
        low, high = high, 2 * high
    while low < (mid := (low + high) / 2) < high:
        if t_two_sided(mid, df) > 1 - level:
            low = mid
        else:
            high = mid
    return high


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function as a continued fraction (DLMF 8.17.22).

    ``one_minus_x`` is passed separately because, with billions of degrees of freedom,
    computing ``1 - x`` would cause catastrophic cancellation.
    """
    log_x = math.log1p(-one_minus_x) if one_minus_x < 0.5 else math.log(x)
    log_one_minus_x = math.log1p(-x) if x < 0.5 else math.log(one_minus_x)
    fraction, c, d = 1.0, 1.0, 0.0
    for index in range(1, _MAX_FRACTION_TERMS):
        m = index // 2
        numerator = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = numerator * x / ((a + index - 1) * (a + index))
        c, d = 1 + term / c, 1 / (1 + term * d)
        fraction *= c * d
        if index % 2 and abs(c * d - 1) < 1e-15:
            break
    return math.exp(
        a * log_x + b * log_one_minus_x - _log_beta(a, b) - math.log(a * fraction)
    )


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for lgamma(a + b) - lgamma(large) to avoid catastrophic cancellation.
    lgamma_diff = (a + b - 0.5) * math.log1p(small / large) + small * (
        math.log(large) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (a + b))
