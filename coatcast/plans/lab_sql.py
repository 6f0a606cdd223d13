"""DuckDB SQL for the lab feed batch jobs."""

from coatcast.plans.terms_sql import CURRENT_ANSWERS, CURRENT_CALLS

LATEST_CALLS = f"WITH {CURRENT_CALLS} SELECT dog_id, marker_id, call_id, dosage, called_at FROM current_calls"

LAB_DATASETS = f"""
WITH {CURRENT_CALLS}, {CURRENT_ANSWERS},
lists AS (
    SELECT dog_id, (count(*) - count(dosage))::INT AS n_missing, list(dosage::TINYINT ORDER BY marker_id) AS features
    FROM (SELECT DISTINCT dog_id FROM current_calls) JOIN panel_markers ON true
        LEFT JOIN current_calls USING (dog_id, marker_id)
    GROUP BY ALL)
SELECT trait, dog_id, label, n_missing, features FROM current_answers JOIN lists USING (dog_id)"""

REPEAT_CONCORDANCE = f"""
WITH {CURRENT_CALLS},
by_dosage AS (
    SELECT dog_id, marker_id, dosage, count(*) AS n FROM judged_calls WHERE is_valid AND dosage IS NOT NULL
    GROUP BY ALL),
repeated AS (SELECT dog_id, marker_id, sum(n) AS calls, max(n) AS usual FROM by_dosage GROUP BY ALL HAVING calls > 1)
SELECT marker_id, count(dog_id) AS n_dogs, coalesce(sum(calls), 0)::BIGINT AS n_calls,
    coalesce(sum(calls - usual), 0)::BIGINT AS n_discordant, sum(calls - usual) / sum(calls) AS discordance
FROM panel_markers LEFT JOIN repeated USING (marker_id) GROUP BY ALL"""
