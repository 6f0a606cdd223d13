"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np

from coatcast.settings import COLOURS
from tests.support import read_rows, snp_id


def get_dosage(variant: dict, slot: int) -> int | None:
    dosage = variant["dosages"][slot] if 0 <= slot < len(variant["dosages"]) else None
    return dosage if dosage in (0, 1, 2) else None


def hwe_p_value(hom_ref: int, het: int, hom_alt: int) -> float:
    """Compute the Hardy-Weinberg exact test p-value using integer arithmetic."""
    n = hom_ref + het + hom_alt
    alt_count = het + 2 * hom_alt
    possible_het_counts = range(alt_count % 2, min(alt_count, 2 * n - alt_count) + 1, 2)
    weights = {
        h: 2**h * math.comb(n, h) * math.comb(n - h, (alt_count - h) // 2)
        for h in possible_het_counts
    }
    return max(
        sum(weight for weight in weights.values() if weight <= weights[het])
        / sum(weights.values()),
        1e-300,
    )


@cache
def variants(study: str) -> list[dict]:
    """Return all variants with their ``snp_id``, genotype ``counts``, ``maf`` and ``calls`` (-1 where missing)."""
    annotated = []
    for row in read_rows(study, "variants"):
        calls = np.array(
            [dosage if dosage in (0, 1, 2) else -1 for dosage in row["dosages"]], int
        )
        counts = [int((calls == dosage).sum()) for dosage in range(3)]
        minor_allele_count = counts[1] + 2 * min(counts[0], counts[2])
        maf = minor_allele_count / (2 * sum(counts)) if sum(counts) else None
        annotated.append(
            row | {"snp_id": snp_id(row), "counts": counts, "maf": maf, "calls": calls}
        )
    return sorted(annotated, key=lambda variant: variant["variant_no"])


def snps(study: str, min_maf: float | None = None) -> list[dict]:
    all_snps = [
        variant
        for variant in variants(study)
        if len(variant["ref_allele"]) == len(variant["alt_allele"]) == 1
    ]
    return [
        v
        for v in all_snps
        if min_maf is None or (v["maf"] is not None and v["maf"] >= min_maf)
    ]


@cache
def sound_snps(study: str) -> list[dict]:
    return [
        variant
        for variant in snps(study, 0.0016)
        if hwe_p_value(*variant["counts"]) >= 1e-6
    ]


def r_squared(first: dict, second: dict) -> float:
    """Return the squared correlation between two variants' dosages, or NaN if undefined."""
    x, y = (
        first["calls"][: len(second["calls"])],
        second["calls"][: len(first["calls"])],
    )
    x, y = x[(x >= 0) & (y >= 0)], y[(x >= 0) & (y >= 0)]
    xy, xx, yy = (
        int(len(x) * (a @ b) - a.sum() * b.sum()) for a, b in ((x, y), (x, x), (y, y))
    )
    return xy**2 / (xx * yy) if xx * yy else math.nan


def find_ld_links(
    candidates: list[dict], window: int = 1_000_000, max_r2: float = 0.1
) -> dict[int, dict[int, float]]:
    """Map each variant number to its LD neighbours and their r² values."""
    ld_links = defaultdict(dict)
    for a, b in combinations(candidates, 2):
        if (
            a["chrom"] == b["chrom"]
            and abs(a["pos"] - b["pos"]) <= window
            and (r2 := r_squared(a, b)) > max_r2
        ):
            ld_links[a["variant_no"]][b["variant_no"]] = ld_links[b["variant_no"]][
                a["variant_no"]
            ] = r2
    return ld_links


def by_frequency(variant: dict) -> tuple:
    return -variant["maf"], variant["pos"], variant["variant_no"]


def prune(
    candidates: list[dict], ld_links: dict[int, dict], sort_key: Callable = by_frequency
) -> set[int]:
    retained = set()
    for variant in sorted(candidates, key=sort_key):
        if retained.isdisjoint(ld_links[variant["variant_no"]]):
            retained.add(variant["variant_no"])
    return retained


@cache
def kept_snps(study: str) -> list[dict]:
    retained = prune(sound_snps(study), find_ld_links(sound_snps(study)))
    return [
        variant for variant in sound_snps(study) if variant["variant_no"] in retained
    ]


@cache
def labelled_dogs(study: str) -> dict[str, list[dict]]:
    """Return the labelled dogs for each colour, with ``label`` and ``is_test`` added."""
    cohort = {}
    for colour in COLOURS:
        labels_by_iid = defaultdict(set)
        for row in read_rows(study, "phenotypes"):
            labels_by_iid[row["iid"]] |= {row[f"q243_{colour}_coat_color"]} & {0, 1}
        dogs = [
            dog
            for dog in read_rows(study, "dogs")
            if len(labels_by_iid[dog["iid"]]) == 1
        ]
        dogs.sort(key=lambda dog: hashlib.md5(f"{dog['iid']}:42".encode()).hexdigest())
        cohort[colour] = [
            dog
            | {"label": max(labels_by_iid[dog["iid"]]), "is_test": 5 * rank < len(dogs)}
            for rank, dog in enumerate(dogs)
        ]
    return cohort


def observations(
    variant: dict, dogs: list[dict], outcome_key: str = "label"
) -> list[tuple]:
    return [
        (dosage, dog[outcome_key])
        for dog in dogs
        if (dosage := get_dosage(variant, dog["slot"])) is not None
    ]


def logistic_test(samples: list[tuple[int, int]]) -> dict:
    """Run a logistic association test on (dosage, label) pairs using Fisher scoring with full matrices.

    Firth fits are initialised with a grid search for the global maximum of the penalised likelihood.
    """
    controls, cases = (
        [dosage for dosage, label in samples if label == value] for value in (0, 1)
    )
    if not controls or not cases or len(set(controls + cases)) < 2:
        return {
            "obs_ct": len(samples),
            "fit": "none",
            "odds_ratio": None,
            "se": None,
            "p": None,
        }
    use_firth = max(controls) <= min(cases) or max(cases) <= min(controls)
    cell_counts = Counter(samples)
    design = np.array([[1.0, dosage] for dosage, _ in cell_counts])
    y = np.array([label for _, label in cell_counts])
    n = np.array(list(cell_counts.values()))

    def compute_mean_and_information(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = 1 / (1 + np.exp(-beta @ design.T))
        return mean, np.einsum(
            "...k,ki,kj->...ij", n * mean * (1 - mean), design, design
        )

    beta = np.zeros(2)
    if use_firth:
        grid = np.mgrid[-16:16:0.2, -12:12:0.2].reshape(2, -1).T
        log_likelihood = (
            n * (y * (grid @ design.T) - np.logaddexp(0, grid @ design.T))
        ).sum(axis=1)
        beta = grid[
            np.argmax(
                log_likelihood
                + np.log(
                    np.linalg.det(compute_mean_and_information(grid)[1]).clip(1e-300)
                )
                / 2
            )
        ]
    for _ in range(20_000):
        mean, information = compute_mean_and_information(beta)
        covariance = np.linalg.inv(information)
        leverage = (
            n * mean * (1 - mean) * np.einsum("ki,ij,kj->k", design, covariance, design)
        )
        step = (
            covariance
            @ design.T
            @ (n * (y - mean) + use_firth * leverage * (0.5 - mean))
        )
        beta = beta + step * (0.4 if use_firth else 1) / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    se = math.sqrt(covariance[1, 1])
    p = max(math.erfc(abs(beta[1]) / se / math.sqrt(2)), 1e-300)
    fit = "firth" if use_firth else "plain"
    return {
        "obs_ct": len(samples),
        "fit": fit,
        "odds_ratio": math.exp(beta[1]),
        "se": se,
        "p": p,
    }


@cache
def colour_tests(
    study: str, training_only: bool = False
) -> dict[tuple[str, int], dict]:
    """Return logistic test results keyed by colour and variant number."""
    results = {}
    for colour, dogs in labelled_dogs(study).items():
        included_dogs = [dog for dog in dogs if not (training_only and dog["is_test"])]
        results |= {
            (colour, v["variant_no"]): logistic_test(observations(v, included_dogs))
            for v in variants(study)
        }
    return results


def is_significant(result: dict, threshold: float = 0.05) -> bool:
    return result["p"] is not None and result["p"] < threshold


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by numerically integrating the t density after a trigonometric substitution."""
    nodes, weights = _quadrature()
    max_angle = math.atan2(math.sqrt(dof), abs(t))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return max(
        scale
        * max_angle
        * float(weights @ np.sin(max_angle * (nodes + 1) / 2) ** (dof - 1)),
        1e-300,
    )


@cache
def _quadrature() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(400)


def linear_test(samples: list[tuple[int, float]]) -> dict:
    result = {"obs_ct": len(samples), "beta": None, "se": None, "p": None}
    if len(samples) < 3 or len({dosage for dosage, _ in samples}) < 2:
        return result
    x, y = np.array(samples).T
    beta, intercept = np.polyfit(x, y, 1)
    rss = ((y - intercept - beta * x) ** 2).sum()
    if rss < 1e-20:
        return result
    se = math.sqrt(rss / (len(x) - 2) / (len(x) * x.var()))
    return result | {
        "beta": float(beta),
        "se": se,
        "p": student_t_p_value(beta / se, len(x) - 2),
    }


def fit_scaler(train_rows: list[list]) -> Callable[[list[list]], np.ndarray]:
    """Return a function that mode-imputes and standardises rows using statistics from the training set."""
    modes = [max(range(3), key=column.count) for column in zip(*train_rows)]

    def impute(rows: list[list]) -> np.ndarray:
        return np.array(
            [
                [mode if value is None else value for value, mode in zip(row, modes)]
                for row in rows
            ],
            float,
        )

    mean = impute(train_rows).mean(axis=0)
    std = impute(train_rows).std(axis=0)
    return lambda rows: (impute(rows) - mean) / np.where(std == 0, 1, std)


def fit_logistic_weights(features: np.ndarray, labels: list[int]) -> np.ndarray:
    """Fit L2-regularised logistic regression with C = 1 and return the weights, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights, step = np.zeros(design.shape[1]), 1
    while np.abs(step).max() > 1e-11:
        mean = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (mean * (1 - mean)) @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (labels - mean) - penalty @ weights)
        weights += step
    return weights


def hinge_cost_lower_bound(features: np.ndarray, labels: list[int]) -> float:
    """Return a guaranteed lower bound on the SVM objective with C = 1, using SMO on the dual problem."""
    sign = 2.0 * np.array(labels) - 1
    low = np.minimum(sign, 0)
    high = np.maximum(sign, 0)
    dual = np.zeros(len(sign))
    weights = np.zeros(features.shape[1])
    for _ in range(200_000):
        gradient = sign - features @ weights
        i = np.where(dual < high, gradient, -np.inf).argmax()
        j = np.where(dual > low, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-2:
            break
        direction = features[i] - features[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(direction @ direction, 1e-9)
        step = min(unclipped_step, high[i] - dual[i], dual[j] - low[j])
        dual[[i, j]] += step, -step
        weights += step * direction
    return dual @ sign - weights @ weights / 2


def weighted_f1(labels: list[int], predictions: list[int]) -> float:
    total = 0.0
    for value in set(labels):
        true_positives = sum(
            label == prediction == value
            for label, prediction in zip(labels, predictions)
        )
        total += (
            labels.count(value)
            * 2
            * true_positives
            / (labels.count(value) + predictions.count(value))
        )
    return total / len(labels)


def predict_majority_class(rows: list[dict]) -> tuple[list[int], list[int]]:
    """Return the test labels and baseline predictions that use the majority class of the training set."""
    train_labels, test_labels = (
        [row["label"] for row in rows if row["is_test"] == is_test]
        for is_test in (False, True)
    )
    return test_labels, [int(2 * sum(train_labels) > len(train_labels))] * len(
        test_labels
    )


def tree_gains(
    calls: dict[int, np.ndarray], labels: np.ndarray, max_depth: int = 32
) -> Counter:
    """Grow a decision tree recursively and sum the information gain per variant number. Ties use the first split."""

    def entropy(node_labels: np.ndarray) -> float:
        return -sum(
            count * math.log(count / len(node_labels))
            for count in (node_labels.sum(), len(node_labels) - node_labels.sum())
            if count
        )

    splits = [
        (variant_no, values > threshold)
        for variant_no, values in calls.items()
        for threshold in (0, 1)
    ]
    valid_splits = [
        (variant_no, mask)
        for variant_no, mask in splits
        if 0 < mask.sum() < len(labels)
    ]
    if not max_depth or not valid_splits or not entropy(labels):
        return Counter()
    gains = [
        round(entropy(labels) - entropy(labels[mask]) - entropy(labels[~mask]), 10)
        for _, mask in valid_splits
    ]
    best_variant_no, mask = valid_splits[int(np.argmax(gains))]
    total_gains = Counter({best_variant_no: max(gains)})
    for child_mask in (mask, ~mask):
        total_gains += tree_gains(
            {variant_no: values[child_mask] for variant_no, values in calls.items()},
            labels[child_mask],
            max_depth - 1,
        )
    return total_gains
