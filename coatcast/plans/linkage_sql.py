"""DuckDB SQL for the non-iterative linkage disequilibrium reports."""

from coatcast.plans.terms_sql import VARIANT_SUMMARY

_NEARBY_PAIRS = f"""{VARIANT_SUMMARY},
vectors AS (
    SELECT variant_no, chrom, pos,
        list_resize(dosages, max(len(dosages)) OVER ()) AS padded,
        [if(d IN (0, 1, 2), 1e0, 0) FOR d IN padded] AS called,
        [if(d IN (1, 2), d, 0e0) FOR d IN padded] AS x,
        [d * d FOR d IN x] AS xx
    FROM common),
sums AS (
    SELECT a.variant_no AS variant_a, b.variant_no AS variant_b, abs(a.pos - b.pos) AS distance,
        list_dot_product(a.called, b.called) AS n, list_dot_product(a.x, b.x) AS ab,
        list_dot_product(a.x, b.called) AS sum_a, list_dot_product(a.called, b.x) AS sum_b,
        list_dot_product(a.xx, b.called) AS aa, list_dot_product(a.called, b.xx) AS bb
    FROM vectors AS a JOIN vectors AS b
        ON a.chrom = b.chrom AND a.variant_no < b.variant_no AND abs(a.pos - b.pos) <= 1000000),
pairs AS (
    SELECT variant_a, variant_b, distance, n::BIGINT AS n_both,
        (n * ab - sum_a * sum_b) ** 2 / nullif((n * aa - sum_a ** 2) * (n * bb - sum_b ** 2), 0) AS r2
    FROM sums)"""

LINKED_PAIRS = f"WITH {_NEARBY_PAIRS} FROM pairs WHERE r2 > 0.1"

LINKAGE_BY_DISTANCE = f"""
WITH {_NEARBY_PAIRS}
SELECT distance // 25000 * 25000 AS distance_from, count(*) AS n_pairs,
    count(*) FILTER (r2 > 0.1) AS n_linked, avg(r2) AS mean_r2
FROM pairs WHERE r2 IS NOT NULL GROUP BY ALL"""

NEIGHBOUR_COUNTS = """
WITH snps AS (
    SELECT variant_no, chrom, pos FROM variants WHERE length(ref_allele) = 1 AND length(alt_allele) = 1)
SELECT a.variant_no, count(*) FILTER (abs(a.pos - b.pos) <= 1000000) AS n_neighbours,
    min(abs(a.pos - b.pos)) AS nearest_distance
FROM snps AS a LEFT JOIN snps AS b ON a.chrom = b.chrom AND a.variant_no != b.variant_no GROUP BY ALL"""
