"""Vectorised tail probabilities that Spark has no built-in functions for."""

import math
from collections.abc import Callable

import numpy as np

from coatcast.settings import P_FLOOR

_MAX_TERMS_PER_BATCH = 100_000
_LOG_PROBABILITY_TOLERANCE = math.log1p(1e-9)
_FRACTION_TERMS = 10_000

# With t = 2 / (2 + x), erfc(x) = t * exp(f(t) - x^2) for a smooth f, approximated by a short Chebyshev series.
# Beyond this argument, erfc is below the smallest reported p-value.
_MAX_ERFC_ARGUMENT = 26.4
_ERFC_CORRECTION = np.polynomial.Chebyshev.interpolate(
    np.vectorize(lambda t: math.log(math.erfc(2 / t - 2) / t) + (2 / t - 2) ** 2),
    deg=24,
    domain=[2 / (2 + _MAX_ERFC_ARGUMENT), 1],
)


def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values for z-scores, with a relative error below 1e-12."""
    x = np.minimum(np.abs(z) / math.sqrt(2), _MAX_ERFC_ARGUMENT)
    t = 2 / (2 + x)
    return np.where(
        x == 0, 1, np.clip(t * np.exp(_ERFC_CORRECTION(t) - x * x), P_FLOOR, 1)
    )


def student_t_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided t-test p-values using the regularised incomplete beta function I(x; dof / 2, 1 / 2)."""
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    half_dof = dof / 2
    use_symmetry = x > (half_dof + 1) / (half_dof + 2.5)
    a = np.where(use_symmetry, 0.5, half_dof)
    b = np.where(use_symmetry, half_dof, 0.5)
    log_beta = (
        _apply_elementwise(math.lgamma, half_dof)
        + math.lgamma(0.5)
        - _apply_elementwise(math.lgamma, half_dof + 0.5)
    )
    prefactor = np.exp(half_dof * np.log(x) - log_beta) * np.sqrt(one_minus_x) / a
    incomplete_beta = prefactor * _beta_continued_fraction(
        np.where(use_symmetry, one_minus_x, x), a, b
    )
    return np.maximum(
        np.where(use_symmetry, 1 - incomplete_beta, incomplete_beta), P_FLOOR
    )


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by successive convergents."""
    prev_numerator = np.zeros_like(x)
    prev_denominator = np.ones_like(x)
    value = np.ones_like(x)
    for index in range(1, _FRACTION_TERMS):
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = factor * x / ((a + index - 1) * (a + index))
        denominator = 1 + term * prev_denominator
        next_value = (value + term * prev_numerator) / denominator
        if index % 2 and np.all(
            np.abs(next_value - value) <= 1e-13 * np.abs(next_value)
        ):
            return next_value
        prev_numerator = value / denominator
        prev_denominator = 1 / denominator
        value = next_value
    raise ArithmeticError(
        f"The incomplete beta function did not converge in {_FRACTION_TERMS} terms."
    )


def hardy_weinberg_exact_p(counts: np.ndarray) -> np.ndarray:
    """Compute Hardy-Weinberg exact test p-values for rows of (hom_ref, het, hom_alt), without mid-p correction.

    Given the allele counts, the test sums the probabilities of all heterozygote counts that are no more
    likely than the observed one. Rows are processed in small batches so that their terms fit in CPU cache.
    """
    call_counts = counts.sum(axis=1)
    max_calls = int(call_counts.max(initial=0))
    log_factorial = _apply_elementwise(math.lgamma, np.arange(1, 2 * max_calls + 2))
    batch_size = max(1, 2 * _MAX_TERMS_PER_BATCH // (max_calls + 1))
    p = np.empty(len(counts))
    for start in range(0, len(counts), batch_size):
        p[start : start + batch_size] = _sum_tail_probabilities(
            counts[start : start + batch_size], log_factorial
        )
    return np.maximum(p, P_FLOOR)


def _apply_elementwise(
    function: Callable[[float], float], values: np.ndarray
) -> np.ndarray:
    return np.fromiter(map(function, values.tolist()), float, len(values))


def _sum_tail_probabilities(
    counts: np.ndarray, log_factorial: np.ndarray
) -> np.ndarray:
    n_calls = counts.sum(axis=1)
    observed_hom_minor = np.minimum(counts[:, 0], counts[:, 2])
    n_minor = counts[:, 1] + 2 * observed_hom_minor
    n_outcomes = n_minor // 2 + 1
    starts = n_outcomes.cumsum() - n_outcomes

    hom_minor = np.arange(n_outcomes.sum()) - starts.repeat(n_outcomes)
    het = n_minor.repeat(n_outcomes) - 2 * hom_minor
    hom_major = n_calls.repeat(n_outcomes) - het - hom_minor
    log_weight = (
        het * math.log(2)
        - log_factorial[hom_minor]
        - log_factorial[het]
        - log_factorial[hom_major]
    )
    log_total = log_factorial[2 * n_calls] - log_factorial[
        [n_calls, n_minor, 2 * n_calls - n_minor]
    ].sum(axis=0)

    probability = np.exp(log_weight - log_total.repeat(n_outcomes))
    in_tail = log_weight <= (
        log_weight[starts + observed_hom_minor] + _LOG_PROBABILITY_TOLERANCE
    ).repeat(n_outcomes)
    return np.add.reduceat(probability * in_tail, starts) / np.add.reduceat(
        probability, starts
    )


def uniform_hash(*keys: np.ndarray | int) -> np.ndarray:
    """Hash integer ``keys`` to deterministic pseudorandom floats in [0, 1), using NumPy broadcasting across keys."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        # The mixing steps of the SplitMix64 generator.
        state = (
            state + np.asarray(key).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 11) / (1 << 53)
