"""DuckDB SQL for validating, decoding, merging and encoding binary filesets."""

from coatcast.plans.terms_sql import CALL_AT_SLOT, CANONICAL_ID, VARIANT_SUMMARY


def _parse_records(column: str) -> str:
    lines = rf"[regexp_extract_all(line, '[^ \t\r]+') FOR line IN string_split({column}, chr(10))]"
    return f"[fields FOR fields IN {lines} IF len(fields) > 0]"


_VALIDATED = f"""
checked AS (
    SELECT *, {_parse_records("bim")} AS sites, {_parse_records("fam")} AS members, hex(bed) AS digits,
        len(sites) AS n_variants, len(members) AS n_dogs, (n_dogs + 3) // 4 AS record_size,
        CASE WHEN bed IS NULL OR bim IS NULL OR fam IS NULL THEN 'file_missing'
             WHEN NOT starts_with(digits, '6C1B01') THEN 'bad_magic'
             WHEN len([1 FOR fields IN sites || members IF len(fields) != 6]) > 0
                OR len([1 FOR fields IN sites IF NOT regexp_full_match(fields[4], '[0-9]{{1,18}}')]) > 0
                THEN 'bad_line'
             WHEN octet_length(bed) != 3 + n_variants * record_size THEN 'bad_length' ELSE 'ok' END AS status
    FROM filesets)"""

_DECODED = f"""{_VALIDATED},
decoded AS (
    SELECT fileset_id, delivered_at, members, line_no, site[1] AS chrom, site[2] AS snp, site[4]::BIGINT AS pos,
        site[6] AS ref_allele, site[5] AS alt_allele,
        substring(digits, 7 + 2 * (line_no - 1) * record_size, 2 * record_size) AS record,
        [[2, NULL, 1, 0][1 + ((('0x' || substring(record, 1 + 2 * (dog // 4), 2))::INT >> 2 * (dog % 4)) & 3)]
            FOR dog IN range(n_dogs)]::TINYINT[] AS dosages
    FROM (SELECT *, unnest(sites) AS site, unnest(range(1, n_variants + 1)) AS line_no
          FROM checked WHERE status = 'ok'))"""

FILESET_STATUS = (
    f"WITH {_VALIDATED} SELECT fileset_id, n_variants, n_dogs, status FROM checked"
)

DECODED_VARIANTS = f"""
WITH {_DECODED} SELECT fileset_id, line_no, chrom, snp, pos, ref_allele, alt_allele, dosages FROM decoded"""

MERGED_CALLS = f"""
WITH {_DECODED},
calls AS (
    SELECT fileset_id, delivered_at, line_no, {CANONICAL_ID} AS snp_id,
        unnest(members)[2] AS iid, unnest(range(len(members))) AS slot, unnest(dosages)::INT AS call
    FROM decoded)
SELECT iid, snp_id,
    last(call ORDER BY delivered_at, fileset_id, line_no, slot) FILTER (call IS NOT NULL) AS dosage,
    count(call) AS n_calls, count(DISTINCT call) > 1 AS conflict
FROM calls GROUP BY ALL"""

ENCODED_VARIANTS = f"""
WITH {VARIANT_SUMMARY},
placed AS (SELECT slot, row_number() OVER (ORDER BY slot, iid) - 1 AS place FROM dogs),
bytes AS (
    SELECT variant_no, place // 4 AS byte_no,
        sum(coalesce([3, 2, 0][1 + {CALL_AT_SLOT}], 1) << 2 * (place % 4))::INT AS value
    FROM common, placed GROUP BY ALL),
records AS (SELECT variant_no, string_agg(printf('%02X', value), '' ORDER BY byte_no) AS digits FROM bytes GROUP BY ALL)
SELECT variant_no, chrom, row_number() OVER (PARTITION BY chrom ORDER BY pos, variant_no) AS line_no,
    concat_ws(chr(9), chrom, snp_id, 0, pos, alt_allele, ref_allele) AS bim_line, coalesce(digits, '') AS bed_hex
FROM common LEFT JOIN records USING (variant_no)"""
