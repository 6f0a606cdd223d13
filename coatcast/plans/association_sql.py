"""DuckDB SQL for the label-by-dosage contingency tables."""

from coatcast.plans.terms_sql import LABELS
from coatcast.settings import COLOURS

_CONTINGENCY_CELLS = ",\n    ".join(
    f"count(*) FILTER (label = {label} AND dosage = {dosage}) AS {label_name}_{dosage}"
    for label, label_name in enumerate(("control", "case"))
    for dosage in range(3)
)

LABEL_BY_DOSAGE_COUNTS = f"""
WITH {LABELS},
calls AS (SELECT variant_no, unnest(range(len(dosages))) AS slot, unnest(dosages) AS dosage FROM variants),
observed AS (
    SELECT trait, variant_no, label, dosage FROM calls JOIN colour_dogs USING (slot) WHERE dosage IN (0, 1, 2)
    UNION ALL BY NAME SELECT unnest({list(COLOURS)}) AS trait, variant_no FROM variants)
SELECT trait, variant_no,
    {_CONTINGENCY_CELLS},
    (SELECT count(*) FROM colour_dogs WHERE colour_dogs.trait = observed.trait) - count(dosage) AS n_missing
FROM observed GROUP BY trait, variant_no"""
