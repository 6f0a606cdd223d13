"""Rank association hits and listed SNPs, and join them to genotypes on canonical variant id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from coatcast.functions.columns import canonical_variant_id
from coatcast.operators.partitioning import skew_aware_join
from coatcast.operators.ranking import top_n_per_group


def get_min_p_per_snp(hits: DataFrame) -> DataFrame:
    """Return the minimum ``p`` for each trait and ``snp_id``."""
    return hits.groupBy("trait", "snp_id").agg(F.min("p").alias("p"))


def select_top_snps(snps: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` SNPs with the smallest ``p`` per trait (nulls last), with their rank in ``place``."""
    return top_n_per_group(snps, "trait", [asc_nulls_last("p"), "snp_id"], n)


def named_variants(
    variants: DataFrame, names: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join ``names`` to ``variants`` on canonical ``snp_id``, adding variant number, dosages and ``carry`` columns."""
    keyed_variants = variants.select(
        "variant_no", canonical_variant_id().alias("snp_id"), *carry, "dosages"
    )
    return skew_aware_join(keyed_variants, names, ["snp_id"], "variant_no")


def with_match_count(names: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``matches``, the number of variants whose canonical id is the row's ``snp_id``."""
    counts = variants.groupBy(canonical_variant_id().alias("snp_id")).agg(
        count("*").alias("matches")
    )
    return names.join(counts.hint("merge"), "snp_id", "left").fillna({"matches": 0})
