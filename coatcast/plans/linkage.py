"""Reports on linkage disequilibrium (LD) between variants and the effects of LD pruning."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, min_by, struct

from coatcast.operators.blocks import find_linkage_blocks
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import cross_join_params, union_all
from coatcast.operators.hits import named_variants
from coatcast.operators.linkage import (
    SITE_COLUMNS,
    LinkageRule,
    linkage_by_distance,
    find_linked_pairs,
)
from coatcast.operators.lookalikes import find_long_range_ld_pairs
from coatcast.operators.neighbours import with_neighbours
from coatcast.operators.pruning import (
    link_pruned_to_kept,
    pruned_variants,
    with_kept_flag,
)
from coatcast.operators.quality import (
    filter_biallelic_snps,
    filter_common_snps,
    filter_qc_passing_snps,
)
from coatcast.operators.reshape import cut_packed
from coatcast.settings import MAX_R2, P_THRESHOLD, WINDOW_BASES
from coatcast.sources.results import get_study_hits
from coatcast.sources.tables import read_table, read_tables


def window_neighbour_counts(
    spark: SparkSession, source: str, *, window: int = WINDOW_BASES
) -> DataFrame:
    """Return each SNP's neighbour count within ``window`` bases and the distance to its nearest neighbour."""
    snps = filter_biallelic_snps(read_table(spark, source, "variants")).select(
        "variant_no", "chrom", "pos"
    )
    return with_neighbours(snps, window).select(
        "variant_no", "n_neighbours", "nearest_distance"
    )


def ld_pairs(
    spark: SparkSession,
    source: str,
    *,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
) -> DataFrame:
    """Return all pairs of hard-filtered variants within ``window`` bases whose r² exceeds ``max_r2``."""
    return find_linked_pairs(
        _read_hard_filtered(spark, source), LinkageRule(window, max_r2)
    )


def ld_decay(
    spark: SparkSession,
    source: str,
    *,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
    bin_bases: int = 25_000,
) -> DataFrame:
    """Compute r² decay by distance bin, to check whether the pruning window is wide enough."""
    return linkage_by_distance(
        _read_hard_filtered(spark, source), LinkageRule(window, max_r2), bin_bases
    )


def ld_blocks(
    spark: SparkSession,
    source: str,
    *,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
) -> DataFrame:
    """Assign each hard-filtered variant to an LD block, its connected component in the graph of linked pairs."""
    return find_linkage_blocks(
        _read_hard_filtered(spark, source), LinkageRule(window, max_r2)
    )


def ld_prune_proxies(
    spark: SparkSession,
    source: str,
    *,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
) -> DataFrame:
    """Return each pruned variant's best proxy (the retained variant with the highest r²) and its proxy count."""
    rule = LinkageRule(window, max_r2)
    proxy_pairs = link_pruned_to_kept(
        with_kept_flag(_read_pruning_input(spark, source), rule), rule
    )
    best_proxy = "min_by(struct(kept_variant_no AS proxy_variant_no, r2, distance), struct(-round(r2, 10), kept_variant_no))"
    proxies = proxy_pairs.groupBy("variant_no").agg(
        expr(best_proxy).alias("best"), count("*").alias("n_proxies")
    )
    return proxies.select("variant_no", "best.*", "n_proxies")


def ld_prune_setting_sweep(
    spark: SparkSession,
    source: str,
    *,
    windows: Sequence[int] = (100_000, 1_000_000),
    r2_limits: Sequence[float] = (0.1, 0.2, 0.5),
) -> DataFrame:
    """Count the variants retained per chromosome for each combination of window size and r² threshold."""
    rules = [LinkageRule(*params) for params in product(windows, r2_limits)]
    variants = _read_pruning_input(spark, source)
    input_counts = cross_join_params(
        variants.groupBy("chrom").count(), rule=range(len(rules))
    )
    counts = (
        union_all([input_counts, pruned_variants(variants, rules)])
        .groupBy("rule", "chrom")
        .agg(F.sum("count").alias("n_variants"), count("variant_no").alias("n_pruned"))
    )
    return counts.select(
        get(lit([rule.window for rule in rules]), "rule")
        .cast("long")
        .alias("window_bases"),
        get(lit([rule.max_r2 for rule in rules]), "rule")
        .cast("double")
        .alias("max_r2"),
        "chrom",
        "n_variants",
        expr("n_variants - n_pruned AS n_kept"),
    )


def ld_clump_hits(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = P_THRESHOLD,
    window: int = WINDOW_BASES,
    max_r2: float = MAX_R2,
) -> DataFrame:
    """Clump each colour's study hits into independent lead variants by pruning in p-value order.

    Each non-lead hit is assigned to the most significant lead variant it is in LD with.
    """
    variants, results = read_tables(spark, source, "variants", "assoc_results")
    rule = LinkageRule(window, max_r2)
    hits = named_variants(
        variants, get_study_hits(results, threshold), carry=["chrom", "pos"]
    )
    flagged_hits = with_kept_flag(cut_packed(hits), rule, ["p"], ["trait"])
    lead_hits = flagged_hits.filter("kept").selectExpr(
        "trait", "variant_no", "p", "true AS is_lead", "variant_no AS lead_variant_no"
    )
    non_lead_hits = (
        link_pruned_to_kept(flagged_hits, rule, carry=["p"], scope=["trait"])
        .groupBy("trait", "variant_no", "p")
        .agg(lit(False), min_by("kept_variant_no", struct("kept_p", "kept_variant_no")))
    )
    return lead_hits.union(non_lead_hits)


def approx_distant_ld_pairs(
    spark: SparkSession,
    source: str,
    *,
    min_r2: float = 0.8,
    min_maf: float = 0.05,
    min_called_percent: int = 90,
    window: int = WINDOW_BASES,
) -> DataFrame:
    """Find pairs of common variants in high LD beyond the pruning window, such as mismapped duplicates.

    Returned r² values are exact, but the search may miss a few percent of the weakest qualifying pairs.
    """
    common_snps = filter_common_snps(read_table(spark, source, "variants"), min_maf)
    high_call_rate_snps = common_snps.filter(
        f"100 * obs_ct >= {min_called_percent} * (obs_ct + 2 * n_missing)"
    )
    return find_long_range_ld_pairs(
        high_call_rate_snps, min_r2, window, min_called_percent / 100
    )


def _read_hard_filtered(spark: SparkSession, source: str) -> DataFrame:
    return cut(
        filter_common_snps(read_table(spark, source, "variants")).select(*SITE_COLUMNS),
        columnar=True,
    )


def _read_pruning_input(spark: SparkSession, source: str) -> DataFrame:
    return cut(
        filter_qc_passing_snps(read_table(spark, source, "variants")).select(
            *SITE_COLUMNS, "maf"
        ),
        columnar=True,
    )
