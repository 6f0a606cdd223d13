"""DuckDB SQL query for the single-SNP baseline."""

from coatcast.plans.datasets_sql import IMPUTED_CELLS

SINGLE_SNP_SCORES = f"""
WITH {IMPUTED_CELLS},
trainable AS (SELECT trait FROM split WHERE NOT is_test GROUP BY ALL HAVING count(DISTINCT label) = 2),
rules AS (SELECT trait, feature, dosage, (avg(label) > 0.5)::INT AS rule FROM filled WHERE NOT is_test GROUP BY ALL),
guesses AS (
    SELECT trait, feature, label, coalesce(rule, 0) AS guess
    FROM filled JOIN trainable USING (trait) LEFT JOIN rules USING (trait, feature, dosage) WHERE is_test),
by_label AS (
    SELECT trait, feature, value, count(*) FILTER (label = value) AS n_true,
        count(*) FILTER (guess = value) AS n_guessed, count(*) FILTER (label = value AND guess = value) AS n_right
    FROM guesses, unnest([0, 1]) AS labels(value) GROUP BY ALL),
scores AS (
    SELECT trait, feature, sum(n_true)::BIGINT AS n_test, sum(n_right) / sum(n_true) AS accuracy,
        sum(n_true * 2 * n_right / greatest(n_true + n_guessed, 1)) / sum(n_true) AS f1
    FROM by_label GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY trait ORDER BY round(f1, 10) DESC, feature) = 1 AS is_best FROM scores"""
