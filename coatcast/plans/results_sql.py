"""DuckDB SQL equivalents of the association result reports."""

from coatcast.plans.terms_sql import CANONICAL_ID, IS_COLOUR, RESULTS
from coatcast.settings import COLOURS, SWEEP_THRESHOLDS

RESULT_FILE_INVENTORY = f"""
WITH {RESULTS}
SELECT file_path, trait, count(*) AS n_rows, count(p) AS n_valid_p, count(DISTINCT snp_id) AS n_ids,
    min(p) AS min_p, max(written_at) AS last_written
FROM results GROUP BY ALL"""

SIGNIFICANT_SNPS = f"WITH {RESULTS} FROM study WHERE p < 0.05"

HIT_COUNTS_BY_THRESHOLD = f"""
WITH {RESULTS},
matched AS (SELECT study.*, variant_no FROM study LEFT JOIN variants ON snp_id = {CANONICAL_ID})
SELECT colour AS trait, threshold, count(DISTINCT snp_id) AS n_ids, count(variant_no) AS n_variants,
    count(snp_id) FILTER (variant_no IS NULL) AS n_unmatched
FROM unnest({list(COLOURS)}) AS a(colour) JOIN unnest({list(SWEEP_THRESHOLDS)}) AS b(threshold) ON true
    LEFT JOIN matched ON matched.trait = colour AND p < threshold
GROUP BY colour, threshold"""

SHARED_HITS = f"""
WITH {RESULTS},
hits AS (
    SELECT colour, coalesce(list(snp_id) FILTER (p < 0.05), []) AS ids
    FROM unnest({list(COLOURS)}) AS a(colour) LEFT JOIN study ON trait = colour GROUP BY ALL)
SELECT a.colour AS trait_a, b.colour AS trait_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
    len(list_intersect(a.ids, b.ids)) AS n_shared, n_shared / nullif(n_a + n_b - n_shared, 0) AS jaccard
FROM hits AS a JOIN hits AS b ON a.colour < b.colour"""

ASSOCIATION_PEAKS = f"""
WITH {RESULTS}
SELECT trait, chrom, floor(pos / 1000000)::BIGINT * 1000000 AS start_pos, count(DISTINCT snp_id) AS n_ids,
    count(DISTINCT snp_id) FILTER (p < 0.05) AS n_significant, min(p) AS min_p,
    first(snp_id ORDER BY p, snp_id) AS best_snp_id
FROM results WHERE {IS_COLOUR} AND snp_id IS NOT NULL AND p IS NOT NULL GROUP BY ALL"""

LATEST_RESULTS = f"""
WITH {RESULTS}
SELECT trait, snp_id, p, file_path, written_at FROM results WHERE trait IS NOT NULL AND snp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trait, snp_id ORDER BY written_at DESC, p NULLS LAST, file_path) = 1"""
