"""DuckDB SQL for reconciling phenotypes with the sequenced dogs."""

from coatcast.plans.terms_sql import IS_COLOUR, LABELS

SAMPLE_MATCHES = f"""
WITH {LABELS},
on_sheet AS (SELECT iid, count(*) AS n FROM phenotypes WHERE iid IS NOT NULL GROUP BY ALL)
SELECT iid,
    CASE WHEN n IS NULL THEN 'genotype_only' WHEN slot IS NULL THEN 'phenotype_only' ELSE 'both' END AS status,
    coalesce(n, 0) AS phenotype_rows,
    (count(*) FILTER (n_values = 1))::INT AS n_labels, (count(*) FILTER (n_values = 2))::INT AS n_conflicts
FROM dogs FULL JOIN on_sheet USING (iid) LEFT JOIN (FROM sheet WHERE {IS_COLOUR}) USING (iid) GROUP BY ALL"""
