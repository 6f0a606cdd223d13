"""Tests for LD pruning, LD blocks and long-range LD pairs against sequential reference implementations."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from coatcast import limits
from coatcast.operators import lookalikes
from coatcast.operators.linkage import LinkageRule
from coatcast.operators.pruning import pruned_variants
from coatcast.plans import linkage, quality
from coatcast.plans.results_sql import SIGNIFICANT_SNPS
from coatcast.settings import COLOURS
from tests import brute_force
from tests.support import assert_same_rows, records, run_sql, write_table


def expected_pruning_results(study: str) -> list[dict]:
    kept = {variant["variant_no"] for variant in brute_force.kept_snps(study)}
    return [
        {
            "variant_no": v["variant_no"],
            "snp_id": v["snp_id"],
            "maf": v["maf"],
            "kept": v["variant_no"] in kept,
        }
        for v in brute_force.sound_snps(study)
    ]


def write_sites(folder, sites: list[tuple[str, int, np.ndarray]]) -> str:
    rows = [
        dict(
            variant_no=i,
            chrom=chrom,
            pos=pos,
            snp=".",
            ref_allele="A",
            alt_allele="C",
            dosages=calls.tolist(),
        )
        for i, (chrom, pos, calls) in enumerate(sites)
    ]
    write_table(folder, "variants", rows, parts=2)
    write_table(folder, "dogs", [])
    return str(folder)


def test_pruning_matches_sequential_reference(spark, study):
    assert_same_rows(
        quality.situational_filter_job(spark, study), expected_pruning_results(study)
    )


def test_funnel_counts_variants_passing_each_stage(spark, study):
    stages = {
        "n_raw": brute_force.variants(study),
        "n_snp": brute_force.snps(study),
        "n_maf": brute_force.snps(study, 0.0016),
        "n_hwe": brute_force.sound_snps(study),
        "n_final": brute_force.kept_snps(study),
    }
    counts = {
        name: Counter(variant["chrom"] for variant in passing)
        for name, passing in stages.items()
    }
    expected = [
        {"chrom": chrom} | {name: counts[name][chrom] for name in stages}
        for chrom in counts["n_raw"]
    ]
    assert_same_rows(quality.filter_funnel(spark, study), expected)


def test_each_pruned_variant_maps_to_its_best_proxy(spark, study):
    qc_snps = {
        variant["variant_no"]: variant for variant in brute_force.sound_snps(study)
    }
    links = brute_force.find_ld_links(list(qc_snps.values()))
    kept = brute_force.prune(list(qc_snps.values()), links)
    expected = []
    for variant_no in qc_snps.keys() - kept:
        proxies = sorted(
            kept & links[variant_no].keys(),
            key=lambda proxy: (-round(links[variant_no][proxy], 10), proxy),
        )
        best_proxy = {
            "proxy_variant_no": proxies[0],
            "r2": links[variant_no][proxies[0]],
        }
        distance = abs(qc_snps[variant_no]["pos"] - qc_snps[proxies[0]]["pos"])
        expected.append(
            {
                "variant_no": variant_no,
                **best_proxy,
                "distance": distance,
                "n_proxies": len(proxies),
            }
        )
    assert_same_rows(linkage.ld_prune_proxies(spark, study), expected)


def test_sweep_prunes_each_setting_independently(spark, study):
    qc_snps = brute_force.sound_snps(study)
    expected = []
    for window, max_r2 in product((100_000, 1_000_000), (0.1, 0.2, 0.5)):
        kept = brute_force.prune(
            qc_snps, brute_force.find_ld_links(qc_snps, window, max_r2)
        )
        n_kept = Counter(
            variant["chrom"] for variant in qc_snps if variant["variant_no"] in kept
        )
        expected += [
            {
                "window_bases": window,
                "max_r2": max_r2,
                "chrom": chrom,
                "n_variants": count,
                "n_kept": n_kept[chrom],
            }
            for chrom, count in Counter(variant["chrom"] for variant in qc_snps).items()
        ]
    assert_same_rows(linkage.ld_prune_setting_sweep(spark, study), expected)


def test_ld_blocks_match_connected_components(spark, study):
    common_snps = brute_force.snps(study, 0.0016)
    links = brute_force.find_ld_links(common_snps)
    unvisited = {v["variant_no"]: v["pos"] for v in common_snps}
    expected = []
    while unvisited:
        block = [unvisited.popitem()]
        for variant_no, _ in block:
            block += [
                (neighbour, unvisited.pop(neighbour))
                for neighbour in links[variant_no]
                if neighbour in unvisited
            ]
        ids, positions = zip(*block)
        summary = {
            "block_id": min(ids),
            "block_size": len(block),
            "start_pos": min(positions),
            "end_pos": max(positions),
        }
        expected += [{"variant_no": variant_no} | summary for variant_no in ids]
    assert_same_rows(linkage.ld_blocks(spark, study), expected)


def test_clumping_selects_most_significant_hit_as_lead(spark, study):
    p_values = {
        (row["trait"], row["snp_id"]): row["p"]
        for row in run_sql(study, SIGNIFICANT_SNPS)
    }
    expected = []
    for colour in COLOURS:
        hits = [
            variant
            for variant in brute_force.variants(study)
            if (colour, variant["snp_id"]) in p_values
        ]
        ranks = {
            hit["variant_no"]: (p_values[colour, hit["snp_id"]], hit["variant_no"])
            for hit in hits
        }
        links = brute_force.find_ld_links(hits)
        leads = brute_force.prune(hits, links, lambda hit: ranks[hit["variant_no"]])
        for p, variant_no in ranks.values():
            lead = min(
                leads & links[variant_no].keys(), key=ranks.get, default=variant_no
            )
            expected.append(
                dict(
                    trait=colour,
                    variant_no=variant_no,
                    p=p,
                    is_lead=variant_no in leads,
                    lead_variant_no=lead,
                )
            )
    assert_same_rows(linkage.ld_clump_hits(spark, study), expected)


def test_distant_pairs_have_no_false_positives_and_high_recall(spark, study):
    eligible = [
        v
        for v in brute_force.snps(study, 0.05)
        if 10 * sum(v["counts"]) >= 9 * len(v["calls"])
    ]
    width = max(len(variant["calls"]) for variant in eligible)
    calls = np.array(
        [
            np.pad(v["calls"], (0, width - len(v["calls"])), constant_values=-1)
            for v in eligible
        ]
    )
    with np.errstate(invalid="ignore"):
        approx_r2 = (
            np.corrcoef(
                np.where(
                    calls < 0,
                    np.ma.masked_less(calls, 0).mean(axis=1).data[:, None],
                    calls,
                )
            )
            ** 2
        )
    true_pairs = {}
    for a, b in (
        (eligible[i], eligible[j]) for i, j in np.argwhere(np.triu(approx_r2 > 0.2, 1))
    ):
        is_distant = a["chrom"] != b["chrom"] or abs(a["pos"] - b["pos"]) > 1_000_000
        if is_distant and (r2 := brute_force.r_squared(a, b)) >= 0.8:
            true_pairs[a["variant_no"], b["variant_no"]] = r2

    actual = records(linkage.approx_distant_ld_pairs(spark, study))
    assert true_pairs
    assert all(
        row["r2"] == pytest.approx(true_pairs[row["variant_a"], row["variant_b"]])
        for row in actual
    )
    assert len({(row["variant_a"], row["variant_b"]) for row in actual}) == len(actual)
    assert len(true_pairs) - len(actual) <= math.ceil(len(true_pairs) / 10)


def test_distant_pairs_near_threshold_are_found_for_either_correlation_sign(
    spark, tmp_path
):
    rng, sites = np.random.default_rng(3), []
    for pos in range(300):
        calls = rng.binomial(2, 0.3, 600)
        noisy_calls = np.where(rng.random(600) < 0.09, rng.binomial(2, 0.3, 600), calls)
        for chrom, dosages in (
            ("1", calls),
            ("2", 2 - noisy_calls if pos % 2 else noisy_calls),
        ):
            sites.append((chrom, pos, np.where(rng.random(600) < 0.05, -1, dosages)))
    folder = write_sites(tmp_path, sites)
    variants = brute_force.variants(folder)
    true_count = sum(
        brute_force.r_squared(*variants[i : i + 2]) >= 0.8 for i in range(0, 600, 2)
    )
    assert true_count > 150
    assert (
        0.95 * true_count
        <= linkage.approx_distant_ld_pairs(spark, folder).count()
        <= true_count
    )


def test_sketch_shuffle_count_stays_bounded_for_millions_of_variants():
    band_configs = [
        lookalikes._choose_bands(n, 0.8225, limits.GROUP_ROWS.default)
        for n in (150_000, 15_000_000)
    ]
    (_, bands_150k), (_, bands_15m) = band_configs
    assert (
        len(bands_15m) <= len(bands_150k) + 1 <= 24
        and bands_15m.shape[2] > bands_150k.shape[2]
    )


def test_skewed_bucket_emits_each_distant_pair_once(spark, tmp_path, set_limits):
    calls = np.random.default_rng(5).binomial(2, 0.4, 80)
    sites = [
        (str(i % 2), 400_000 * i, 2 - calls if i % 3 else calls) for i in range(60)
    ]
    folder = write_sites(tmp_path, sites)
    set_limits({limits.GROUP_ROWS: 25})
    expected = [
        {"variant_a": a["variant_no"], "variant_b": b["variant_no"], "r2": 1.0}
        for a, b in combinations(
            sorted(brute_force.variants(folder), key=lambda site: site["variant_no"]), 2
        )
        if a["chrom"] != b["chrom"] or abs(a["pos"] - b["pos"]) > 1_000_000
    ]
    assert_same_rows(linkage.approx_distant_ld_pairs(spark, folder), expected)


def test_pruning_is_exact_for_long_chain_of_identical_genotypes(
    spark, tmp_path, set_limits
):
    """With tied MAFs, variants rank in position order, so each pruning decision depends on the previous one."""
    calls = np.random.default_rng(1).binomial(2, 0.4, 50)
    folder = write_sites(tmp_path, [("1", 70_000 * step, calls) for step in range(260)])
    set_limits(
        {
            limits.MAX_LISTED_COMPETITORS: 1,
            limits.TILE_VARIANTS: 64,
            limits.GROUP_ROWS: 300,
        }
    )
    assert_same_rows(
        quality.situational_filter_job(spark, folder), expected_pruning_results(folder)
    )
    assert {row["block_size"] for row in records(linkage.ld_blocks(spark, folder))} == {
        260
    }


def test_multi_rule_pruning_matches_reference_on_random_genomes(spark, set_limits):
    rng, genomes = np.random.default_rng(11), {}
    for genome in range(30):
        founders = rng.binomial(2, 0.4, (rng.integers(1, 8), 24))
        positions = rng.integers(-1, rng.choice([1, 10, 60, 400]), 70) * 250 - 500
        genomes[genome] = [
            {
                "genome": genome,
                "variant_no": i,
                "chrom": "1",
                "pos": int(pos),
                "maf": int(rng.integers(6)) / 10,
            }
            | {
                "calls": np.where(
                    rng.random(24) < 0.2, rng.integers(-1, 3, 24), rng.choice(founders)
                )
            }
            for i, pos in enumerate(positions)
        ]
    rules = [LinkageRule(1000, 0.1), LinkageRule(1000, 0.6), LinkageRule(250, 0.3)]
    expected = []
    for (genome, variants), (rule_index, rule) in product(
        genomes.items(), enumerate(rules)
    ):
        kept = brute_force.prune(variants, brute_force.find_ld_links(variants, *rule))
        expected += [
            {"genome": genome, "variant_no": i, "rule": rule_index}
            for i in set(range(70)) - kept
        ]

    table = pa.Table.from_pylist(
        [variant for variants in genomes.values() for variant in variants]
    )
    sites_df = spark.createDataFrame(table).selectExpr(
        "*", "cast(calls AS array<tinyint>) AS dosages"
    )
    set_limits(
        {
            limits.MAX_LISTED_COMPETITORS: 1,
            limits.TILE_VARIANTS: 6,
            limits.GROUP_ROWS: 900,
        }
    )
    assert_same_rows(
        pruned_variants(sites_df, rules, scope=["genome"]).drop("chrom"), expected
    )


def test_distance_threshold_is_inclusive_and_r2_threshold_is_exclusive(spark, tmp_path):
    base = np.array([0, 0, 0, 0, 1, 1])
    borderline = np.array([0, 0, 0, 1, 0, 0])
    sites = [
        ("1", 7_500_000, base),
        ("1", 8_500_000, base),
        ("1", 9_500_001, base),
        ("1", 7_500_000, borderline),
    ]
    folder = write_sites(tmp_path, sites)
    assert {
        brute_force.r_squared(*pair)
        for pair in combinations(brute_force.variants(folder), 2)
    } == {0.1, 1.0}
    expected = [
        {"variant_a": 0, "variant_b": 1, "distance": 1_000_000, "n_both": 6, "r2": 1.0}
    ]
    assert_same_rows(linkage.ld_pairs(spark, folder), expected)
