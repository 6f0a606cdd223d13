"""DuckDB SQL queries for the SNP list reports."""

from coatcast.plans.terms_sql import (
    IS_COLOUR,
    IS_COMPOSITE,
    LABELS,
    LISTED,
    LISTS,
    VARIANT_SUMMARY,
)
from coatcast.settings import COLOURS, COMPOSITES

DISTINCT_LISTED_SNPS = f"""
WITH {LISTS} SELECT trait, snp_id, count(*) AS n_lines, min(p) AS p FROM entries GROUP BY ALL"""

TOP_LISTED_SNPS = f"""
SELECT trait, (row_number() OVER (PARTITION BY trait ORDER BY p NULLS LAST, snp_id))::INT AS place, snp_id, p,
    count(*) OVER (PARTITION BY trait) AS list_size
FROM ({DISTINCT_LISTED_SNPS}) QUALIFY place <= 15"""

LISTED_ID_MATCHES = f"""
WITH {LISTS}, {VARIANT_SUMMARY},
ids AS (SELECT snp_id, list_sort(list(DISTINCT trait)) AS traits FROM entries WHERE {IS_COLOUR} GROUP BY ALL)
SELECT snp_id, traits, count(variant_no) AS n_variants, min(variant_no) AS first_variant_no,
    coalesce(sum(n_calls), 0)::BIGINT AS n_calls
FROM ids LEFT JOIN summary USING (snp_id) GROUP BY ALL"""

TRAIT_READINESS = f"""
WITH {LISTED}, {LABELS},
traits AS (SELECT unnest({list(COLOURS + COMPOSITES)}) AS name UNION SELECT trait FROM list_files),
counts AS (
    SELECT name AS trait,
        (SELECT count(DISTINCT snp_id) FROM entries WHERE entries.trait = name) AS n_ids,
        (SELECT count(*) FROM listed WHERE listed.trait = name) AS n_variants,
        (SELECT count(*) FROM labelled WHERE labelled.trait = name AND label = 0) AS n_controls,
        (SELECT count(*) FROM labelled WHERE labelled.trait = name AND label = 1) AS n_cases
    FROM traits)
SELECT *, CASE WHEN {IS_COMPOSITE} THEN 'excluded'
               WHEN NOT {IS_COLOUR} THEN 'no_phenotype'
               WHEN trait NOT IN (SELECT trait FROM list_files) THEN 'no_list'
               WHEN n_ids = 0 THEN 'empty_list'
               WHEN n_variants = 0 THEN 'no_match'
               WHEN n_controls = 0 OR n_cases = 0 THEN 'one_label' ELSE 'ready' END AS status
FROM counts"""
