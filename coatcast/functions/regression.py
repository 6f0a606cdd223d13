"""Single-variant regressions of a trait on dosage, vectorised over a batch of variants.

Without covariates, the sums per dosage level are sufficient statistics, so the arrays here have
one row per level and one column per variant, regardless of the number of dogs.
"""

import numpy as np
import pyarrow as pa

from coatcast.functions.distributions import normal_two_sided_p, student_t_two_sided_p

_DOSAGES = np.arange(3.0)[:, None]
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-11

# A Newton step that changes each log-odds by at most this much always increases the logistic likelihood.
_MAX_SAFE_STEP = 1.5

# A residual sum of squares below this fraction of the sum of squares is floating-point noise.
_RESIDUAL_TOLERANCE = 1e-13


def run_logistic_tests(controls: np.ndarray, cases: np.ndarray) -> dict[str, pa.Array]:
    """Run Wald tests on control and case counts, returning ``fit``, ``odds_ratio``, ``se`` and ``p``.

    Falls back to Firth regression when dosage separates the labels, since the likelihood then has no maximum.
    """
    totals = controls + cases
    testable = controls.any(axis=0) & cases.any(axis=0) & ((totals > 0).sum(axis=0) > 1)
    use_firth = testable & (
        _is_separated_below(controls, cases) | _is_separated_below(cases, controls)
    )
    use_mle = testable & ~use_firth

    log_odds = np.zeros(totals.shape)
    log_odds[:, use_mle] = _fit_unpenalised(cases[:, use_mle], totals[:, use_mle])
    log_odds[:, use_firth] = _fit_firth(cases[:, use_firth], totals[:, use_firth])

    slope = log_odds[1] - log_odds[0]
    weights = np.where(testable, totals, 1) * _bernoulli_variance(log_odds)
    se = np.sqrt(weights.sum(axis=0) / _pair_information(weights).sum(axis=0))
    estimates = {
        "odds_ratio": np.exp(slope),
        "se": se,
        "p": normal_two_sided_p(slope / se),
    }
    fit = pa.array(["none", "plain", "firth"]).take(use_mle + 2 * use_firth)
    return {"fit": fit} | {
        name: pa.array(values, mask=~testable) for name, values in estimates.items()
    }


def run_linear_tests(
    counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> dict[str, pa.Array]:
    """Run least-squares tests on the count, sum and sum of squares of a measurement per dosage level."""
    n = counts.sum(axis=0)
    dosage_sum = (counts * _DOSAGES).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        centred = _DOSAGES - dosage_sum / n
        sxx = (counts * centred**2).sum(axis=0)
        beta = (sums * centred).sum(axis=0) / sxx
        rss = sum_squares.sum(axis=0) - sums.sum(axis=0) ** 2 / n - beta**2 * sxx
        se = np.sqrt(rss / (n - 2) / sxx)
    testable = (
        (n > 2) & (sxx > 0) & (rss > _RESIDUAL_TOLERANCE * sum_squares.sum(axis=0))
    )
    p = np.ones(len(n))
    p[testable] = student_t_two_sided_p(beta[testable] / se[testable], n[testable] - 2)
    estimates = {"beta": beta, "se": se, "p": p}
    return {"obs_ct": pa.array(n.astype(np.int64))} | {
        name: pa.array(values, mask=~testable) for name, values in estimates.items()
    }


def _is_separated_below(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Check whether the highest dosage observed in ``low`` is at most the lowest observed in ``high``."""
    return 2 - (low[::-1] > 0).argmax(axis=0) <= (high > 0).argmax(axis=0)


def _bernoulli_variance(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 / (1 + np.cosh(log_odds))


def _pair_information(weights: np.ndarray) -> np.ndarray:
    """Return the three pairwise terms of the Fisher information determinant; term k excludes dosage level k."""
    return np.stack(
        [weights[1] * weights[2], 4 * weights[0] * weights[2], weights[0] * weights[1]]
    )


def _fit_unpenalised(cases: np.ndarray, totals: np.ndarray) -> np.ndarray:
    pooled_log_odds = np.log(cases.sum(axis=0) / (totals - cases).sum(axis=0))
    return _run_newton_raphson(
        np.tile(pooled_log_odds, (3, 1)), cases, totals, penalised=False
    )


def _fit_firth(cases: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit Firth regression from three starting points and return the best fit.

    The penalised likelihood can have a local maximum for each pair of dosage levels.
    """
    fits, log_likelihoods = [], []
    for excluded_level in range(3):
        prior = _DOSAGES != excluded_level
        fit = _run_newton_raphson(
            _fit_unpenalised(cases + prior / 2, totals + prior),
            cases,
            totals,
            penalised=True,
        )
        information = _pair_information(totals * _bernoulli_variance(fit)).sum(axis=0)
        log_likelihoods.append(
            (cases * fit - totals * np.logaddexp(0, fit)).sum(axis=0)
            + np.log(information) / 2
        )
        fits.append(fit)
    return np.choose(np.argmax(log_likelihoods, axis=0), fits)


def _run_newton_raphson(
    log_odds: np.ndarray, cases: np.ndarray, totals: np.ndarray, penalised: bool
) -> np.ndarray:
    """Run Newton-Raphson iterations on each column until it converges."""
    unconverged = np.arange(log_odds.shape[1])
    for _ in range(_MAX_ITERATIONS):
        if not len(unconverged):
            return log_odds
        current = log_odds[:, unconverged]
        successes = cases[:, unconverged]
        trials = totals[:, unconverged]
        variance = _bernoulli_variance(current)
        if penalised:
            terms = _pair_information(trials * variance)
            leverage = 1 - terms / terms.sum(axis=0)
            successes = successes + leverage / 2
            trials = trials + leverage
        weights = trials * variance
        residuals = successes - trials / (1 + np.exp(-current))
        centred = _DOSAGES - (weights * _DOSAGES).sum(axis=0) / weights.sum(axis=0)
        slope_step = (residuals * centred).sum(axis=0) / (weights * centred**2).sum(
            axis=0
        )
        step = residuals.sum(axis=0) / weights.sum(axis=0) + slope_step * centred
        step_size = np.abs(step).max(axis=0)
        log_odds[:, unconverged] = current + step * (
            _MAX_SAFE_STEP / np.maximum(step_size, _MAX_SAFE_STEP)
        )
        unconverged = unconverged[step_size > _TOLERANCE]
    raise ArithmeticError(
        f"A logistic test did not converge in {_MAX_ITERATIONS} iterations."
    )
