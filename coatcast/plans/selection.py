"""Feature selection: score variants against each colour's labels and select them by consensus of the scores."""

from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, substring_index

from coatcast.functions.columns import label_column
from coatcast.operators.association import compute_dosage_counts
from coatcast.operators.checkpoints import collect_records, cut
from coatcast.operators.cohort import (
    Cohort,
    get_labelled_dogs,
    share_cohort,
    traits_with_both_labels,
)
from coatcast.operators.entropy_tree import with_tree_importance
from coatcast.operators.frames import cross_join_params, union_all
from coatcast.operators.hits import named_variants
from coatcast.operators.partitioning import with_join_hint
from coatcast.operators.ranking import with_rank, with_top_n_flag
from coatcast.operators.reshape import cut_packed, impute_missing_calls
from coatcast.operators.scores import (
    SCORES,
    score_sort_order,
    impute_counts,
    top_count,
    votes,
    with_consensus,
    with_neighbour_mi,
    with_score_ranks,
    with_scores,
)
from coatcast.session import run_concurrently
from coatcast.settings import COLOURS, TOP_SHARE
from coatcast.sources.runs import Run
from coatcast.sources.snp_lists import (
    ids_by_file,
    infer_list_layouts,
    listed_variants,
    read_lists,
)
from coatcast.sources.tables import read_table, read_tables
from coatcast.sources.text_files import read_lines

# Maps each source column to its header name in a consensus CSV file.
_CONSENSUS_HEADER = {
    "snp_id": "SNP_ID",
    "chi2": "Chi2_Score",
    "mi": "MI_Score",
    "ig": "IG_Score",
    "kl": "KL_Divergence",
    "is_consensus": "Is_Consensus",
}


def consensus_selection_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    snp_lists: str | None = None,
    list_prefix: str = "",
    colours: Sequence[str] = COLOURS,
    top_share: float = TOP_SHARE,
) -> DataFrame:
    """Select listed SNPs in the top share for all of chi-square, mutual information, tree importance and KL divergence.

    Writes one CSV file of selected SNPs per colour, in descending chi-square order, and reports the counts
    and skipped colours. Returns all listed variants with their scores. ``snp_lists`` may be the path to a
    single list with any file name, which applies to all ``colours`` unless it is named after one of them.
    """
    candidates, cohort = _read_listed_variants_and_cohort(
        spark, source, colours, phenotypes, snp_lists, list_prefix
    )
    with Run.start(spark, output) as run:
        file_names = {
            colour: f"Consensus_{label_column(colour)}.csv" for colour in colours
        }
        return _write_consensus(
            run,
            candidates.withColumn("colour", col("trait")),
            cohort,
            cohort,
            file_names,
            top_share,
        )


def named_lists_consensus_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phenotypes: str | None = None,
    lists: Sequence[tuple[str, str]] | None = None,
    top_share: float = TOP_SHARE,
) -> DataFrame:
    """Run consensus selection independently for multiple (SNP list, colour) pairs in a single job.

    ``lists`` holds ``(path, colour)`` pairs; any file name is allowed. If omitted, each list file in the
    source is paired with the colours whose label column appears in its name. Produces the same outputs as
    :func:`consensus_selection_job` for every ``<colour>:<path>``. Also reports lists with no id column
    under ``errors`` and each pair's CSV file name under ``files``.
    """
    variants, dogs = read_tables(spark, source, "variants", "dogs")
    lines, pairs = _read_paired_lists(spark, source, lists)
    colours = sorted({pair["colour"] for pair in pairs})
    phenotypes_df = read_table(spark, phenotypes or source, "phenotypes")
    cohort_by_colour = share_cohort(
        get_labelled_dogs(dogs, phenotypes_df, colours), colours
    )
    # From here on, treat each pair as a separate trait that uses its colour's cohort.
    pairs_by_key = {f"{pair['colour']}:{pair['file_path']}": pair for pair in pairs}
    cohort_by_pair = spark.sparkContext.broadcast(
        {
            key: cohort_by_colour.value[pair["colour"]]
            for key, pair in pairs_by_key.items()
        }
    )
    pair_lookup = [
        (key, pair["colour"], pair["file_path"]) for key, pair in pairs_by_key.items()
    ]
    pair_lookup = with_join_hint(
        spark.createDataFrame(
            pair_lookup, "trait string, colour string, file_path string"
        )
    )
    candidates = named_variants(
        variants, ids_by_file(lines).join(pair_lookup, "file_path").drop("file_path")
    )
    invalid_pairs = pair_lookup.join(
        infer_list_layouts(lines).filter("id_at > 0"), "file_path", "left_anti"
    )
    errors = {
        pair["trait"]: "no_id_column"
        for pair in collect_records(invalid_pairs, "lists")
    }
    file_names = {
        key: f"Consensus_{label_column(pair['colour'])}_{sha256(pair['file_path'].encode()).hexdigest()[:12]}.csv"
        for key, pair in pairs_by_key.items()
        if key not in errors
    }
    with Run.start(spark, output) as run:
        result = _write_consensus(
            run, candidates, cohort_by_pair, cohort_by_colour, file_names, top_share
        )
        run.report("errors", errors)
        run.report("files", file_names)
    return result.join(pair_lookup, "trait").selectExpr(
        "file_path", "colour AS trait", *result.columns[1:]
    )


def mode_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing calls in each colour's listed variants with the mode across that colour's labelled dogs."""
    return impute_missing_calls(*_read_listed_variants_and_cohort(spark, source))


def chi2_scores(
    spark: SparkSession, source: str, *, top_share: float = TOP_SHARE
) -> DataFrame:
    """Score all variants per colour by the chi-square of per-label dosage sums, and flag the top share."""
    return _score_all_variants(spark, source, "chi2", top_share)


def mutual_information_scores(
    spark: SparkSession, source: str, *, top_share: float = TOP_SHARE
) -> DataFrame:
    """Score all variants per colour by the mutual information of dosage and label, and flag the top share."""
    return _score_all_variants(spark, source, "mi", top_share)


def kl_divergence_scores(
    spark: SparkSession, source: str, *, top_share: float = TOP_SHARE
) -> DataFrame:
    """Score all variants per colour by the KL divergence of per-label dosage distributions, and flag the top share."""
    return _score_all_variants(spark, source, "kl", top_share)


def tree_importance_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each colour's listed variants jointly by their share of the information gain in one decision tree."""
    candidates, cohort = _read_listed_variants_and_cohort(spark, source)
    return with_tree_importance(cut_packed(candidates), cohort).select(
        "trait", "variant_no", "ig"
    )


def neighbour_mi_scores(
    spark: SparkSession, source: str, *, neighbours: int = 3
) -> DataFrame:
    """Estimate the mutual information between each listed variant and its colour using k-nearest neighbours."""
    counts = impute_counts(
        compute_dosage_counts(*_read_listed_variants_and_cohort(spark, source))
    ).filter("n_controls > 0 AND n_cases > 0")
    return with_neighbour_mi(counts, neighbours).select(
        "trait", "variant_no", "snp_id", "neighbour_mi"
    )


def three_test_consensus(
    spark: SparkSession, source: str, *, top_share: float = TOP_SHARE
) -> DataFrame:
    """Return listed variants that chi-square, mutual information and KL divergence all select, ranked by chi-square."""
    scored = with_scores(
        compute_dosage_counts(*_read_listed_variants_and_cohort(spark, source))
    )
    selected = with_consensus(scored, list(SCORES), top_share).filter("is_consensus")
    ranked = with_rank(
        selected.select("trait", "variant_no", "snp_id", *SCORES),
        ["trait"],
        score_sort_order("chi2"),
    )
    return ranked.select("trait", "variant_no", "snp_id", *SCORES, "place")


def consensus_share_sweep(
    spark: SparkSession, source: str, *, percents: Sequence[int] = (10, 25, 50, 75)
) -> DataFrame:
    """Count the listed variants selected by exactly three, two or one of the scores, per colour and top share."""
    ranked = with_score_ranks(
        with_scores(
            compute_dosage_counts(*_read_listed_variants_and_cohort(spark, source))
        ),
        list(SCORES),
    )
    return (
        cross_join_params(ranked, top_percent=percents)
        .withColumn("k", top_count(expr("top_percent / 100")))
        .withColumn("votes", votes(list(SCORES), col("k")))
        .groupBy("trait", "top_percent", "k")
        .agg(
            *(
                expr(f"count_if(votes = {n}) AS n_{name}")
                for n, name in ((3, "all"), (2, "two"), (1, "one"))
            )
        )
    )


def _write_consensus(
    run: Run,
    candidates: DataFrame,
    cohort_by_trait: Cohort,
    cohort_by_colour: Cohort,
    file_names: Mapping[str, str],
    top_share: float,
) -> DataFrame:
    """Score each ``trait``'s variants against the labels of its ``colour``, and write one consensus file per trait."""
    importances = with_tree_importance(
        cut_packed(candidates), cohort_by_trait
    ).withColumnsRenamed({"trait": "own", "colour": "trait"})
    scored = with_scores(
        compute_dosage_counts(importances, cohort_by_colour)
    ).withColumn("trait", col("own"))
    result = cut(
        with_consensus(scored, [*SCORES, "ig"], top_share).select(
            "trait", "variant_no", *_CONSENSUS_HEADER
        )
    )

    list_sizes = {
        row["trait"]: row["count"]
        for row in collect_records(result.groupBy("trait").count(), "lists")
    }
    selected = result.filter("is_consensus").orderBy(
        "trait", *map(expr, score_sort_order("chi2"))
    )
    output_df = selected.select(
        "trait",
        *(col(column).alias(header) for column, header in _CONSENSUS_HEADER.items()),
    )
    consensus_counts = run.write_per_trait(
        "consensus", output_df, file_names, separator=","
    )
    run.report(
        "snps",
        {
            trait: {"listed": size, "consensus": consensus_counts[trait]}
            for trait, size in list_sizes.items()
        },
    )
    two_class_traits = set(traits_with_both_labels(cohort_by_trait))
    skipped_traits = [trait for trait in file_names if trait not in list_sizes]
    run.report(
        "skipped",
        {
            trait: "no_variants" if trait in two_class_traits else "one_label"
            for trait in skipped_traits
        },
    )
    return result


def _read_paired_lists(
    spark: SparkSession, source: str, lists: Sequence[tuple[str, str]] | None
) -> tuple[DataFrame, list[dict]]:
    """Return the SNP list lines and a record with the ``file_path`` and ``colour`` of each pair."""
    if lists:
        paths = sorted({path for path, _ in lists})
        lines_per_file = run_concurrently(
            spark, *(partial(read_lines, spark, [path]) for path in paths)
        )
        lines = union_all(
            df.withColumn("file_path", lit(path))
            for path, df in zip(paths, lines_per_file)
        )
        return lines, [{"file_path": path, "colour": colour} for path, colour in lists]
    lines = read_table(spark, source, "snp_list_lines")
    candidate_pairs = cross_join_params(
        lines.select("file_path").distinct(), colour=COLOURS
    )
    name_contains_label = substring_index("file_path", "/", -1).contains(
        format_string(label_column("%s"), "colour")
    )
    return lines, collect_records(candidate_pairs.filter(name_contains_label), "lists")


def _score_all_variants(
    spark: SparkSession, source: str, score_name: str, top_share: float
) -> DataFrame:
    variants, dogs, phenotypes = read_tables(
        spark, source, "variants", "dogs", "phenotypes"
    )
    counts = compute_dosage_counts(
        variants.select("variant_no", "dosages"),
        share_cohort(get_labelled_dogs(dogs, phenotypes)),
    )
    scored = with_scores(counts, [score_name]).select("trait", "variant_no", score_name)
    return with_top_n_flag(
        scored, ["trait"], score_sort_order(score_name), top_count(lit(top_share))
    )


def _read_listed_variants_and_cohort(
    spark: SparkSession,
    source: str,
    colours: Sequence[str] = COLOURS,
    phenotypes: str | None = None,
    snp_lists: str | None = None,
    list_prefix: str = "",
) -> tuple[DataFrame, Cohort]:
    def read_listed_variants() -> DataFrame:
        lines = read_lists(spark, snp_lists or source, list_prefix, colours)
        return listed_variants(read_table(spark, source, "variants"), lines, colours)

    def read_cohort() -> Cohort:
        phenotypes_df = read_table(spark, phenotypes or source, "phenotypes")
        return share_cohort(
            get_labelled_dogs(
                read_table(spark, source, "dogs"), phenotypes_df, colours
            ),
            colours,
        )

    return tuple(run_concurrently(spark, read_listed_variants, read_cohort))
