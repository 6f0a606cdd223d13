"""DuckDB reference queries for the results of the variant and association streams once all input has been processed."""

from coatcast.plans.terms_sql import HWE, RESULTS

VARIANTS_READY_FOR_PRUNING = f"""
WITH {HWE}
SELECT variant_no, snp_id, maf, hwe_p FROM tested WHERE is_snp AND maf >= 0.0016 AND hwe_p >= 1e-6"""

TOP_HITS = f"""
WITH {RESULTS}
SELECT trait, (row_number() OVER (PARTITION BY trait ORDER BY p, snp_id))::INT AS place, snp_id, p
FROM study WHERE p < 0.05 QUALIFY place <= 15"""
