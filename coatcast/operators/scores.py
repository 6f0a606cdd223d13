"""Feature selection scores for variants, computed from label-by-dosage contingency tables."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bool_and, col, expr, floor, greatest, lit

from coatcast.functions.distributions import uniform_hash
from coatcast.operators.association import CELL_COLUMNS, LABEL_NAMES
from coatcast.operators.ranking import with_rank, with_top_n_flag
from coatcast.settings import SEED

_POINTS_PER_BATCH = 1 << 17

# Decimal places used to compare scores. Anything smaller is treated as floating-point noise around zero.
_DECIMALS = 10

# Added to every dosage proportion to keep the KL divergence finite when a count is zero.
_SMOOTHING = 1e-9


def _chi_square() -> str:
    """Build the SQL for the chi-square of observed vs. expected dosage sums per label; null if the total is 0."""
    total = "double(control_1 + case_1 + 2 * (control_2 + case_2))"
    terms = []
    for label in LABEL_NAMES:
        expected = f"({total} * n_{label}s / n_dogs)"
        terms.append(
            f"try_divide(pow({label}_1 + 2 * {label}_2 - {expected}, 2), {expected})"
        )
    return " + ".join(terms)


def _mutual_information() -> str:
    """Build the SQL for the mutual information between dosage and label in nats, skipping empty cells."""
    terms = []
    for label in LABEL_NAMES:
        for dosage in range(3):
            cell = f"double({label}_{dosage})"
            dosage_total = f"double(control_{dosage} + case_{dosage})"
            terms.append(
                f"if({cell} > 0, {cell} * ln({cell} * n_dogs / ({dosage_total} * n_{label}s)), 0)"
            )
    return f"({' + '.join(terms)}) / n_dogs"


def _kl_divergence() -> str:
    """Build the SQL for the Kullback-Leibler divergence of the controls' dosage distribution from the cases'."""
    terms = []
    for dosage in range(3):
        p, q = (
            f"({label}_{dosage} / n_{label}s + {_SMOOTHING})" for label in LABEL_NAMES
        )
        terms.append(f"{p} * ln({p} / {q})")
    return f"({' + '.join(terms)}) / (1 + 3 * {_SMOOTHING})"


SCORES = {"chi2": _chi_square(), "mi": _mutual_information(), "kl": _kl_divergence()}


def impute_counts(counts: DataFrame, extra_groups: Sequence[str] = ()) -> DataFrame:
    """Add missing calls to the count of ``fill_value``, the most common dosage (the smallest on ties).

    This is equivalent to imputing the individual calls. ``extra_groups`` lists further groups of count
    columns that are imputed but do not affect the mode. Adds ``n_controls``, ``n_cases`` and ``n_dogs``.
    """
    totals = [f"control_{dosage} + case_{dosage}" for dosage in range(3)]
    mode = f"CASE greatest({', '.join(totals)}) WHEN {totals[0]} THEN 0 WHEN {totals[1]} THEN 1 ELSE 2 END"
    imputed_cols = {
        f"{group}_{dosage}": expr(
            f"{group}_{dosage} + if(fill_value = {dosage}, {group}_missing, 0)"
        )
        for group in (*LABEL_NAMES, *extra_groups)
        for dosage in range(3)
    }
    return (
        counts.withColumn("fill_value", expr(mode))
        .withColumns(imputed_cols)
        .selectExpr(
            "*",
            *(
                f"{label}_0 + {label}_1 + {label}_2 AS n_{label}s"
                for label in LABEL_NAMES
            ),
        )
        .selectExpr("*", "n_controls + n_cases AS n_dogs")
    )


def with_scores(counts: DataFrame, names: Sequence[str] = tuple(SCORES)) -> DataFrame:
    """Impute the counts and add the named ``SCORES``. Traits with no cases or no controls are dropped."""
    imputed = impute_counts(counts).filter("n_controls > 0 AND n_cases > 0")
    scored = imputed.withColumns({name: expr(SCORES[name]) for name in names})
    return scored.withColumns(
        {name: expr(f"if({name} < 1e-{_DECIMALS}, 0, {name})") for name in names}
    )


def score_sort_order(score_col: str) -> list[str]:
    """Return sort expressions for a score: descending, nulls last, ties broken by ``variant_no``."""
    return [f"ifnull(-round({score_col}, {_DECIMALS}), double('inf'))", "variant_no"]


def top_count(fraction: Column) -> Column:
    """Return the number of variants to select: ``fraction`` of ``group_size``, rounded down, at least 1."""
    return greatest(
        floor(col("group_size") * fraction.cast("decimal(12, 10)")).cast("long"), lit(1)
    )


def with_score_ranks(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the named scores, their ranks (``<name>_place``) and the ``group_size`` per trait and variant."""
    keys = ["trait", "variant_no"]
    ranked = with_rank(
        scored.unpivot(keys, list(names), "name", "score"),
        ["trait", "name"],
        score_sort_order("score"),
    )
    agg_exprs = [
        expr(f"max(if(name = '{name}', {value_col}, NULL)) AS {alias}")
        for name in names
        for value_col, alias in (("score", name), ("place", f"{name}_place"))
    ]
    return ranked.groupBy(*keys, "group_size").agg(*agg_exprs)


def votes(names: Sequence[str], top_n: Column) -> Column:
    """Count how many of the named scores rank a variant within their ``top_n``."""
    return sum((col(f"{name}_place") <= top_n).cast("int") for name in names)


def with_consensus(
    scored: DataFrame, names: Sequence[str], fraction: float
) -> DataFrame:
    """Return ``snp_id``, the named scores and ``is_consensus`` (selected by every score) per trait and variant."""
    keys = ["trait", "variant_no", "snp_id"]
    unpivoted = scored.unpivot(keys, list(names), "name", "score")
    flagged = with_top_n_flag(
        unpivoted,
        ["trait", "name"],
        score_sort_order("score"),
        top_count(lit(fraction)),
    )
    agg_exprs = [
        expr(f"max(if(name = '{name}', score, NULL)) AS {name}") for name in names
    ]
    return flagged.groupBy(*keys).agg(
        *agg_exprs, bool_and("in_top").alias("is_consensus")
    )


def with_neighbour_mi(counts: DataFrame, n_neighbours: int) -> DataFrame:
    """Add ``neighbour_mi``: mutual information estimated from nearest neighbours (Ross, 2014).

    The estimator treats dosage as continuous and breaks ties with a small jitter, seeded per
    variant for reproducibility. Dogs in the same cell of an imputed contingency table are
    interchangeable, so only the counts are needed.
    """

    @arrow_udf("double")
    def neighbour_information(variant_nos: pa.Array, *cells: pa.Array) -> pa.Array:
        tables = np.column_stack([cell.to_numpy() for cell in cells]).reshape(-1, 2, 3)
        class_sizes, group_ids = np.unique(
            tables.sum(axis=2), axis=0, return_inverse=True
        )
        estimates = np.zeros(len(tables))
        for group_id in np.flatnonzero(class_sizes.min(axis=1) > 1):
            indices = np.flatnonzero(group_ids == group_id)
            for chunk in np.array_split(
                indices,
                min(
                    len(indices),
                    1 + len(indices) * class_sizes[group_id].sum() // _POINTS_PER_BATCH,
                ),
            ):
                estimates[chunk] = _estimate_neighbour_mi(
                    tables[chunk], variant_nos.to_numpy()[chunk], n_neighbours
                )
        return pa.array(estimates)

    return counts.withColumn(
        "neighbour_mi", neighbour_information("variant_no", *CELL_COLUMNS)
    )


def _estimate_neighbour_mi(
    tables: np.ndarray, seeds: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Estimate mutual information for tables sharing the same class sizes, mapping all points to one integer axis."""
    points_by_class = []
    class_sizes = tables[0].sum(axis=1)
    centres = np.arange(len(tables))[:, None] << 44 | np.arange(3) << 40
    for label, size in enumerate(class_sizes):
        u1, u2 = (
            uniform_hash(SEED, seeds[:, None], label, draw, np.arange(size))
            for draw in (0, 1)
        )
        jitter = np.sqrt(-2 * np.log1p(-u1)) * np.cos(2 * np.pi * u2) * 2**32
        points_by_class.append(
            np.sort(
                centres.repeat(tables[:, label].ravel()).reshape(-1, size)
                + jitter.astype(np.int64)
            )
        )
    # Digamma values at integer arguments, up to a constant that cancels in the estimate.
    digamma = np.append([0, 0], np.cumsum(1 / np.arange(1, class_sizes.sum())))
    all_points = np.sort(np.hstack(points_by_class)).ravel()
    totals = 0.0
    for points, size in zip(points_by_class, class_sizes):
        k = min(n_neighbours, size - 1)
        # A point and its k nearest neighbours of the same label are k + 1 consecutive points.
        padded = np.pad(points, [(0, 0), (k, k)], constant_values=-(1 << 61))
        distances = np.abs(
            np.lib.stride_tricks.sliding_window_view(padded, size, axis=1)
            - points[:, None]
        )
        radius = np.maximum(distances[:, : k + 1], distances[:, k:]).min(axis=1)
        n_in_radius = all_points.searchsorted(
            points + radius
        ) - all_points.searchsorted(points - radius, "right")
        totals += size * (digamma[k] - digamma[size]) - digamma[
            np.maximum(n_in_radius, 1)
        ].sum(axis=1)
    return np.maximum(digamma[class_sizes.sum()] + totals / class_sizes.sum(), 0)
