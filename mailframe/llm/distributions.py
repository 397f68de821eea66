"""Probability functions used by the models and randomness tests."""

import math

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def normal_two_sided_p_value(z: float) -> float:
    """Return the probability that a standard normal variable is further from 0 than `z`."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_tail(value: float, dof: int) -> float:
    """Return the probability that a chi-squared variable exceeds `value` (survival function)."""
    if value <= 0:
        return 1.0
    half, is_odd = value / 2, dof % 2
    powers = (k + is_odd / 2 for k in range(dof // 2))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half)) + sum(terms))


def chi_squared_critical_value(alpha: float, dof: int) -> float:
    """Return the value that a chi-squared variable exceeds with probability `alpha`."""
    low, high = 0.0, 2000.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_squared_tail(mid, dof) > alpha else (low, mid)
    return high
