"""DuckDB SQL equivalents of dosage imputation, variant scoring and consensus selection."""

from coatcast.plans.terms_sql import LABELS, LISTED


def _imputed_ctes(variants_query: str) -> str:
    """Build CTEs with one imputed dosage per labelled dog for each (trait, variant_no) in ``variants_query``."""
    return f"""{LABELS},
elements AS (SELECT variant_no, unnest(range(len(dosages))) AS slot, unnest(dosages) AS call FROM variants),
calls AS (
    SELECT trait, variant_no, slot, label, call
    FROM ({variants_query}) JOIN colour_dogs USING (trait)
        LEFT JOIN (FROM elements WHERE call IN (0, 1, 2)) USING (variant_no, slot)),
modes AS (
    SELECT trait, variant_no, coalesce(first(call ORDER BY n DESC, call), 0)::INT AS fill_value
    FROM (SELECT trait, variant_no, call, count(call) AS n FROM calls GROUP BY ALL) GROUP BY ALL),
filled AS (SELECT *, coalesce(call, fill_value) AS dosage FROM calls JOIN modes USING (trait, variant_no))"""


def _rank_ctes(variants_query: str) -> str:
    rank_exprs = ",\n        ".join(
        f"row_number() OVER (PARTITION BY trait ORDER BY round({score_name}, 10) DESC NULLS LAST, variant_no)"
        f" AS {score_name}_place"
        for score_name in ("chi2", "mi", "kl")
    )
    return f"""{_imputed_ctes(variants_query)},
by_label AS (
    SELECT trait, variant_no, label, count(*) AS size, sum(dosage)::DOUBLE AS observed,
        [count(*) FILTER (dosage = 0), count(*) FILTER (dosage = 1), count(*) FILTER (dosage = 2)] AS levels
    FROM filled GROUP BY ALL),
raw_scores AS (
    SELECT trait, variant_no, a.size + b.size AS n, nullif(a.observed + b.observed, 0) / n AS mean,
        (a.observed - mean * a.size) ** 2 / (mean * a.size)
            + (b.observed - mean * b.size) ** 2 / (mean * b.size) AS chi2,
        list_sum([a.levels[d] / n * ln(a.levels[d] * n / (a.levels[d] + b.levels[d]) / a.size)
                FOR d IN [1, 2, 3] IF a.levels[d] > 0]
            || [b.levels[d] / n * ln(b.levels[d] * n / (a.levels[d] + b.levels[d]) / b.size)
                FOR d IN [1, 2, 3] IF b.levels[d] > 0]) AS mi,
        [(level / a.size + 1e-9) / (1 + 3e-9) FOR level IN a.levels] AS p,
        [(level / b.size + 1e-9) / (1 + 3e-9) FOR level IN b.levels] AS q,
        list_sum([p[d] * ln(p[d] / q[d]) FOR d IN [1, 2, 3]]) AS kl
    FROM by_label AS a JOIN by_label AS b USING (trait, variant_no) WHERE a.label = 0 AND b.label = 1),
scores AS (
    SELECT trait, variant_no,
        if(chi2 < 1e-10, 0, chi2) AS chi2, if(mi < 1e-10, 0, mi) AS mi, if(kl < 1e-10, 0, kl) AS kl
    FROM raw_scores),
places AS (
    SELECT *, count(*) OVER (PARTITION BY trait) AS n_variants, greatest(1, n_variants // 2) AS half,
        {rank_exprs}
    FROM scores)"""


def _build_score_query(score_name: str) -> str:
    variants_query = "SELECT DISTINCT trait, variant_no FROM (SELECT DISTINCT trait FROM colour_dogs), variants"
    return f"WITH {_rank_ctes(variants_query)} SELECT trait, variant_no, {score_name}, {score_name}_place <= half AS in_top FROM places"


_LISTED_VARIANTS = "SELECT trait, variant_no FROM listed"

CHI_SQUARE_SCORES = _build_score_query("chi2")
MUTUAL_INFORMATION_SCORES = _build_score_query("mi")
KL_DIVERGENCE_SCORES = _build_score_query("kl")

IMPUTED_DOSAGES = f"""
WITH {LISTED}, {_imputed_ctes(_LISTED_VARIANTS)}
SELECT trait, variant_no, fill_value, count(*) - count(call) AS n_filled,
    list(dosage::TINYINT ORDER BY slot) AS dosages
FROM filled GROUP BY ALL"""

THREE_SCORE_CONSENSUS = f"""
WITH {LISTED}, {_rank_ctes(_LISTED_VARIANTS)}
SELECT trait, variant_no, snp_id, chi2, mi, kl, row_number() OVER (PARTITION BY trait ORDER BY chi2_place) AS place
FROM places JOIN listed USING (trait, variant_no) WHERE greatest(chi2_place, mi_place, kl_place) <= half"""

AGREEMENT_BY_SHARE = f"""
WITH {LISTED}, {_rank_ctes(_LISTED_VARIANTS)},
picks AS (
    SELECT trait, top_percent, greatest(1, n_variants * top_percent // 100) AS k,
        (chi2_place <= k)::INT + (mi_place <= k)::INT + (kl_place <= k)::INT AS votes
    FROM places, unnest([10, 25, 50, 75]) AS shares(top_percent))
SELECT trait, top_percent, k, count(*) FILTER (votes = 3) AS n_all, count(*) FILTER (votes = 2) AS n_two,
    count(*) FILTER (votes = 1) AS n_one
FROM picks GROUP BY ALL"""
