"""DuckDB SQL for building, reading and preprocessing datasets."""

from coatcast.plans.terms_sql import (
    CALL_AT_SLOT,
    IS_COLOUR,
    IS_COMPOSITE,
    LABELS,
    LISTED,
    VARIANT_SUMMARY,
    extract_from_file_name,
    trait,
)


def _parse_dosage(field: str) -> str:
    return f"((list_position(['0', '1', '2', '0.0', '1.0', '2.0'], {field}) - 1) % 3)::TINYINT"


_VALID_LINES = rf"""
csv AS (
    SELECT *, {extract_from_file_name(r"Dataset_(.+)\.csv")} AS label_name, {trait("label_name")} AS trait,
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS quoted,
        [replace(field, '"', '') FOR field IN quoted] AS fields
    FROM dataset_lines),
dataset_files AS (
    SELECT file_path, trait, fields AS header,
        list_distinct([name FOR name IN fields IF name NOT IN ('dog_id', label_name)]) AS own_names
    FROM csv WHERE line_no = 1 AND list_contains(fields, 'dog_id') AND list_contains(fields, label_name)),
feature_names AS (
    SELECT trait, list_sort(list_distinct(flatten(list(own_names)))) AS names FROM dataset_files GROUP BY ALL),
sound AS (
    SELECT line_id, file_path, trait, fields[list_position(header, 'dog_id')] AS dog_id,
        nullif({_parse_dosage("fields[list_position(header, label_name)]")}, 2)::INT AS label,
        [{_parse_dosage("fields[list_position(header, name)]")} FOR name IN names] AS features, names
    FROM csv JOIN dataset_files USING (file_path, trait) JOIN feature_names USING (trait)
    WHERE line_no > 1 AND len(fields) = len(header) AND dog_id != '')"""

_SPLIT = f"""{_VALID_LINES},
split AS (
    SELECT *, row_number() OVER (PARTITION BY trait ORDER BY md5(dog_id || ':42'), line_id)
        <= (count(*) OVER (PARTITION BY trait) + 4) // 5 AS is_test
    FROM sound WHERE label IS NOT NULL AND NOT {IS_COMPOSITE})"""

IMPUTED_CELLS = f"""{_SPLIT},
cells AS (SELECT trait, label, is_test, unnest(names) AS feature, unnest(features) AS call FROM split),
modes AS (
    SELECT trait, feature, coalesce(first(call ORDER BY n DESC, call), 0)::INT AS fill_value
    FROM (SELECT trait, feature, call, count(call) AS n FROM cells WHERE NOT is_test GROUP BY ALL) GROUP BY ALL),
filled AS (SELECT *, coalesce(call, fill_value) AS dosage FROM cells JOIN modes USING (trait, feature))"""

DATASET_ROWS = (
    f"WITH {_VALID_LINES} SELECT line_id, trait, dog_id, label, features FROM sound"
)

HOLDOUT_SPLIT = (
    f"WITH {_SPLIT} SELECT line_id, trait, dog_id, label, is_test FROM split"
)

DATASET_FILE_AUDIT = f"""
WITH {_VALID_LINES},
files AS (SELECT file_path, trait, count(*) FILTER (line_no > 1) AS n_lines FROM csv GROUP BY ALL),
judged AS (
    SELECT file_path, n_lines, len(own_names) AS width, count(line_id) AS n_sound, count(label) AS n_labelled,
        CASE WHEN trait IS NULL THEN 'other_name' WHEN {IS_COMPOSITE} THEN 'ignored'
             WHEN own_names IS NULL THEN 'column_missing'
             WHEN count(DISTINCT label) < 2 THEN 'one_label' ELSE 'ok' END AS status,
        status IN ('one_label', 'ok') AS is_read
    FROM files LEFT JOIN dataset_files USING (file_path, trait) LEFT JOIN sound USING (file_path, trait)
    GROUP BY file_path, trait, n_lines, own_names)
SELECT file_path, status, n_lines, if(is_read, width, NULL) AS n_features,
    if(is_read, n_lines - n_sound, NULL) AS n_unsound, if(is_read, n_labelled, NULL) AS n_examples
FROM judged"""

FEATURE_STATISTICS = f"""
WITH {IMPUTED_CELLS},
learnt AS (
    SELECT trait, feature, avg(dosage) AS train_mean,
        if(min(dosage) = max(dosage), 1, stddev_pop(dosage)) AS divisor
    FROM filled WHERE NOT is_test GROUP BY ALL)
SELECT trait, feature, fill_value, train_mean, divisor,
    sum(((dosage - train_mean) / divisor) ** 2) FILTER (is_test) AS test_square_sum
FROM filled JOIN learnt USING (trait, feature) GROUP BY ALL"""

EXPORTED_DATASETS = f"""
WITH {LISTED}, {LABELS}
SELECT trait, iid AS dog_id, label, count(*) AS snp_count, list({CALL_AT_SLOT} ORDER BY variant_no) AS features
FROM sheet JOIN dogs USING (iid) JOIN listed USING (trait) WHERE {IS_COLOUR} GROUP BY ALL"""

CALLS_BY_DOG = f"""
WITH {VARIANT_SUMMARY}
SELECT iid, chrom, floor(pos / 10000000)::BIGINT AS stretch,
    list({CALL_AT_SLOT} ORDER BY pos, variant_no) AS dosages
FROM common, dogs GROUP BY iid, chrom, stretch"""
