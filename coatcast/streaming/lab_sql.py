"""DuckDB reference queries for the results of the lab streams once all input has been processed."""

from coatcast.plans.terms_sql import CURRENT_ANSWERS, CURRENT_CALLS

DAILY_CALL_COUNTS = f"""
WITH {CURRENT_CALLS}
SELECT make_timestamp(epoch_us(called_at))::DATE AS call_date,
    count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_rejected,
    count(*) FILTER (is_valid AND dosage IS NULL) AS n_failed,
    count(*) FILTER (is_valid AND epoch_us(received_at) - epoch_us(called_at) > 86400000000) AS n_late
FROM judged_calls GROUP BY ALL"""

MARKER_FREQUENCIES = f"""
WITH {CURRENT_CALLS}
SELECT marker_id, count(*) FILTER (dosage = 0) AS hom_ref, count(*) FILTER (dosage = 1) AS het,
    count(*) FILTER (dosage = 2) AS hom_alt, count(*) - count(dosage) AS n_failed, avg(dosage) / 2 AS alt_freq,
    coalesce(least(sum(dosage), sum(2 - dosage)) / (2 * count(dosage)) >= 0.0016, false) AS passes
FROM current_calls GROUP BY ALL"""

LATEST_LABELS = f"WITH {CURRENT_ANSWERS} FROM current_answers"

DOGS_BY_LABEL_AND_DOSAGE = f"""
WITH {CURRENT_CALLS}, {CURRENT_ANSWERS}
SELECT trait, marker_id, label, dosage, count(*) AS n_dogs
FROM current_calls JOIN current_answers USING (dog_id) WHERE label IS NOT NULL AND dosage IS NOT NULL GROUP BY ALL"""
