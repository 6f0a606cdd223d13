"""DuckDB SQL equivalents of the quality control reports."""

from coatcast.plans.terms_sql import CALL_AT_SLOT, CANONICAL_ID, HWE, VARIANT_SUMMARY

HARD_FILTERED_VARIANTS = f"""
WITH {VARIANT_SUMMARY}
SELECT variant_no, chrom, pos, snp, ref_allele, alt_allele, obs_ct, alt_freq, maf FROM common"""

FIRST_CALLS_OF_TWO_DOGS = f"""
SELECT variant_no, snp,
    (max({CALL_AT_SLOT}) FILTER (iid = '117'))::INT AS dosage_117,
    (max({CALL_AT_SLOT}) FILTER (iid = '95'))::INT AS dosage_95,
    (SELECT count(*) FROM variants) AS total_variants, (SELECT count(*) FROM dogs) AS total_dogs
FROM (FROM variants ORDER BY variant_no LIMIT 20), dogs WHERE iid IN ('117', '95') GROUP BY variant_no, snp"""

VARIANT_KIND_COUNTS = """
SELECT chrom,
    CASE WHEN length(ref_allele) = 1 AND length(alt_allele) = 1 THEN 'snp'
         WHEN contains(alt_allele, ',') THEN 'multi_allelic' ELSE 'indel' END AS kind,
    count(*) AS n_variants, count(*) / sum(count(*)) OVER (PARTITION BY chrom) AS share,
    min(pos) AS first_pos, max(pos) AS last_pos
FROM variants GROUP BY chrom, kind"""

ALLELE_FREQUENCIES = f"""
WITH {VARIANT_SUMMARY}
SELECT variant_no, hom_ref, het, hom_alt, len(dosages) - n_calls AS n_missing, obs_ct, alt_freq, maf
FROM summary"""

HWE_TESTS = f"""
WITH {HWE} SELECT variant_no, het, hwe_p, coalesce(hwe_p >= 1e-6, true) AS passes FROM tested"""

CANONICAL_IDS = f"""
SELECT variant_no, snp AS old_name, {CANONICAL_ID} AS snp_id,
    count(*) OVER (PARTITION BY snp_id) AS n_sharing,
    min(variant_no) OVER (PARTITION BY snp_id) AS first_variant_no
FROM variants"""

FILTER_SETTING_COUNTS = f"""
WITH {HWE}
SELECT min_maf, min_hwe_p,
    count(variant_no) FILTER (maf IS NULL OR maf < min_maf) AS n_too_rare,
    count(*) FILTER (maf >= min_maf AND hwe_p < min_hwe_p) AS n_out_of_hwe,
    count(*) FILTER (maf >= min_maf AND hwe_p >= min_hwe_p) AS n_kept
FROM unnest([0.0016, 0.005, 0.01, 0.05]::DOUBLE[]) AS a(min_maf)
    JOIN unnest([1e-10, 1e-6, 1e-3]) AS b(min_hwe_p) ON true LEFT JOIN tested ON is_snp
GROUP BY ALL"""

MAF_SPECTRUM = f"""
WITH {VARIANT_SUMMARY}
SELECT bin::INT AS bin, count(maf) AS n_before, count(*) FILTER (maf >= 0.0016) AS n_after
FROM range(50) AS bins(bin)
    LEFT JOIN (FROM summary WHERE is_snp AND obs_ct > 0) ON bin = least(100 * minor // obs_ct, 49)
GROUP BY ALL"""

DOG_CALL_RATES = f"""
WITH {VARIANT_SUMMARY},
calls AS (SELECT unnest(range(len(dosages))) AS slot, unnest(dosages) AS dosage FROM common),
by_slot AS (
    SELECT slot, count(*) AS called, count(*) FILTER (dosage = 1) AS hets
    FROM calls WHERE dosage IN (0, 1, 2) GROUP BY ALL)
SELECT iid, coalesce(called, 0) AS n_called, taken - n_called AS n_missing, coalesce(hets, 0) AS n_het,
    n_called / nullif(taken, 0) AS call_rate, hets / called AS het_rate
FROM dogs LEFT JOIN by_slot USING (slot), (SELECT count(*) AS taken FROM common)"""
