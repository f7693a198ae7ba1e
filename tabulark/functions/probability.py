"""Tail probabilities (p-values) for test statistics aggregated in Spark."""

from __future__ import annotations

import math

_NEGLIGIBLE_DEVIATIONS = 40


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability of ``statistic`` with ``dof`` degrees of freedom.

    For integer ``dof`` this is a finite sum of Poisson-like terms (Abramowitz and Stegun, 26.4.4
    and 26.4.5). Terms far from the peak are negligible in floating point and are skipped.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    rate, shift = statistic / 2, dof % 2 / 2
    radius = int(_NEGLIGIBLE_DEVIATIONS * (math.sqrt(rate) + 1))
    term_indices = range(max(0, int(rate) - radius), min(dof // 2, int(rate) + radius))
    terms = (
        math.exp((k + shift) * math.log(rate) - rate - math.lgamma(k + shift + 1))
        for k in term_indices
    )
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(rate)) if shift else 0.0))
