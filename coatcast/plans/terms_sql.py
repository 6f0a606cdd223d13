"""Shared DuckDB CTEs and expressions used by the other SQL modules."""

from coatcast.settings import COLOURS, COMPOSITES


def trait(label_name: str) -> str:
    return f"replace(replace({label_name}, 'Q243_', ''), '_coat_color', '')"


def extract_from_file_name(pattern: str) -> str:
    return f"nullif(regexp_extract(string_split(file_path, '/')[-1], '(?s)^{pattern}$', 1), '')"


def parse_p_value(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        AND try_cast({expr} AS DOUBLE) <= 1 THEN try_cast({expr} AS DOUBLE) END"""


CANONICAL_ID = "chrom || ':' || pos || '[canFam4]' || ref_allele || ',' || alt_allele"
IS_COLOUR = f"trait IN {COLOURS}"
IS_COMPOSITE = f"trait IN {COMPOSITES}"
CALL_AT_SLOT = (
    "CASE WHEN slot >= 0 AND dosages[slot + 1] IN (0, 1, 2) THEN dosages[slot + 1] END"
)

VARIANT_SUMMARY = f"""
summary AS (
    SELECT *, {CANONICAL_ID} AS snp_id, length(ref_allele) = 1 AND length(alt_allele) = 1 AS is_snp,
        len([d FOR d IN dosages IF d = 0]) AS hom_ref,
        len([d FOR d IN dosages IF d = 1]) AS het,
        len([d FOR d IN dosages IF d = 2]) AS hom_alt,
        hom_ref + het + hom_alt AS n_calls, 2 * n_calls AS obs_ct,
        het + 2 * least(hom_ref, hom_alt) AS minor,
        (het + 2 * hom_alt) / nullif(obs_ct, 0) AS alt_freq, minor / nullif(obs_ct, 0) AS maf
    FROM variants),
common AS (FROM summary WHERE is_snp AND maf >= 0.0016)"""

HWE = f"""{VARIANT_SUMMARY},
outcomes AS (
    SELECT variant_no, h = het AS observed,
        h * ln(2) - lgamma((minor - h) / 2 + 1) - lgamma(h + 1) - lgamma(n_calls - (minor + h) / 2 + 1) AS score
    FROM summary, unnest(range(minor % 2, minor + 1, 2)) AS possible(h) WHERE n_calls > 0),
weighted AS (
    SELECT variant_no, exp(score - max(score) OVER own) AS weight,
        score <= max(score) FILTER (observed) OVER own + 1e-9 AS unlikely
    FROM outcomes WINDOW own AS (PARTITION BY variant_no)),
tested AS (
    FROM summary LEFT JOIN (
        SELECT variant_no, greatest(sum(weight) FILTER (unlikely) / sum(weight), 1e-300) AS hwe_p
        FROM weighted GROUP BY ALL) USING (variant_no))"""

LABELS = f"""
answers AS (
    SELECT iid, replace(replace(name, 'q243_', ''), '_coat_color', '') AS trait, answer
    FROM phenotypes UNPIVOT INCLUDE NULLS (answer FOR name IN (COLUMNS(* EXCLUDE (iid))))),
sheet AS (
    SELECT iid, trait, count(DISTINCT answer) FILTER (answer IN (0, 1)) AS n_values,
        CASE WHEN n_values = 1 THEN max(answer) FILTER (answer IN (0, 1)) END AS label
    FROM answers WHERE iid IS NOT NULL GROUP BY iid, trait),
labelled AS (SELECT trait, iid, slot, label FROM sheet JOIN dogs USING (iid) WHERE label IS NOT NULL),
colour_dogs AS (FROM labelled WHERE {IS_COLOUR})"""

RESULTS = rf"""
results AS (
    SELECT *, {trait(extract_from_file_name(r"GWAS_([^.]+)\..*\.glm\..*"))} AS trait, {parse_p_value("p_text")} AS p
    FROM assoc_results),
study AS (
    SELECT trait, snp_id, min(p) AS p FROM results
    WHERE {IS_COLOUR} AND snp_id IS NOT NULL AND p IS NOT NULL GROUP BY ALL)"""

LISTS = rf"""
list_fields AS (SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS fields FROM snp_list_lines),
list_files AS (
    SELECT file_path, fields AS header, {trait(extract_from_file_name(r"SNP_(.+)\.txt"))} AS trait,
        coalesce(list_position(fields, 'variant_id'), list_position(fields, 'SNP_ID')) AS id_at
    FROM list_fields WHERE line_no = 1 AND trait IS NOT NULL AND id_at IS NOT NULL),
entries AS (
    SELECT trait, fields[id_at] AS snp_id, {parse_p_value("fields[list_position(header, 'P_value')]")} AS p
    FROM list_fields JOIN list_files USING (file_path) WHERE line_no > 1 AND len(fields) = len(header))"""

LISTED = f"""{LISTS},
listed AS (
    SELECT trait, variant_no, snp_id, dosages
    FROM (SELECT DISTINCT trait, snp_id FROM entries) JOIN variants ON snp_id = {CANONICAL_ID})"""

CURRENT_CALLS = """
judged_calls AS (
    SELECT DISTINCT *, coalesce(dog_id IS NOT NULL AND marker_id IN (SELECT marker_id FROM panel_markers)
        AND (dosage IS NULL OR dosage IN (0, 1, 2)), false) AS is_valid
    FROM lab_calls),
current_calls AS (
    FROM judged_calls WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY dog_id, marker_id ORDER BY called_at DESC, call_id DESC) = 1)"""

CURRENT_ANSWERS = f"""
current_answers AS (
    SELECT dog_id, {trait("question")} AS trait, CASE WHEN answer IN (0, 1) THEN answer END AS label,
        answer_id, answered_at
    FROM coat_answers WHERE dog_id IS NOT NULL AND {IS_COLOUR}
    QUALIFY row_number() OVER (PARTITION BY dog_id, trait ORDER BY answered_at DESC, answer_id DESC) = 1)"""
