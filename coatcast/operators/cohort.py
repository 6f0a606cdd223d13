"""Resolve the trait labels of sequenced dogs and their slots (indices) in the ``dosages`` arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, lit

from coatcast.operators.checkpoints import collect_bounded
from coatcast.settings import COLOURS, COMPOSITES, LABEL_PREFIX, LABEL_SUFFIX

# Maps each trait to a record array of its dogs, sorted by slot. The array may be empty.
Cohort = Broadcast[dict[str, np.recarray]]

# Placeholder trait key for a cohort that is not filtered by label.
ALL_DOGS_TRAIT = "everyone"

# Sentinel for missing values in sample files and sheets.
UNKNOWN_VALUE = -9


def get_trait_columns(phenotypes: DataFrame) -> dict[str, str]:
    """Map each trait in a phenotype table to its column name."""

    def to_trait_name(column: str) -> str:
        return (
            column.replace(LABEL_PREFIX, "")
            .replace(LABEL_PREFIX.lower(), "")
            .replace(LABEL_SUFFIX, "")
        )

    return {
        to_trait_name(column): column
        for column in phenotypes.columns
        if column != "iid"
    }


def get_sheet_columns(phenotypes: DataFrame) -> dict[str, str]:
    """Return :func:`get_trait_columns` with the prefix cased as in sheets and file names (tables lowercase it)."""
    columns = get_trait_columns(phenotypes)
    return {
        trait: column.replace(LABEL_PREFIX.lower(), LABEL_PREFIX)
        for trait, column in columns.items()
    }


def list_traits(
    phenotypes: DataFrame, exclude: Sequence[str] = COMPOSITES
) -> list[str]:
    """List the traits of a phenotype table in column order, omitting those in ``exclude``."""
    return [trait for trait in get_trait_columns(phenotypes) if trait not in exclude]


def unpivot_trait_answers(phenotypes: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Unpivot to ``iid``, ``trait`` and numeric ``answer``. Raise ValueError if a trait has no column."""
    columns = get_trait_columns(phenotypes)
    if missing_traits := [trait for trait in traits if trait not in columns]:
        raise ValueError(
            f"The phenotypes have no column for {missing_traits}; their traits are {sorted(columns)}."
        )
    answers = arrays_zip(
        lit(list(traits)).cast("array<string>").alias("trait"),
        array(*[f"`{columns[trait]}`" for trait in traits])
        .cast("array<double>")
        .alias("answer"),
    )
    return phenotypes.filter("iid IS NOT NULL").select("iid", inline(answers))


def get_valid_answers(phenotypes: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Filter :func:`unpivot_trait_answers` to finite answers other than ``UNKNOWN_VALUE``."""
    is_valid = (F.abs("answer") < float("inf")) & (col("answer") != UNKNOWN_VALUE)
    return unpivot_trait_answers(phenotypes, traits).filter(is_valid)


def get_dogs_with_values(dogs: DataFrame, answers: DataFrame) -> DataFrame:
    """Return, for each trait, the sequenced dogs whose ``answers`` all have the same ``value``."""
    ranges = answers.groupBy("trait", "iid").agg(
        F.min("answer").alias("value"), F.max("answer").alias("highest")
    )
    return (
        ranges.filter("value = highest")
        .join(dogs.select("iid", "slot"), "iid")
        .drop("highest")
    )


def resolve_trait_labels(
    phenotypes: DataFrame, traits: Sequence[str] = COLOURS
) -> DataFrame:
    """Aggregate the answers into one binary ``label`` per iid and trait.

    The label is null if the answers include neither 0 nor 1, or both. The latter also sets ``conflict``.
    """
    return (
        unpivot_trait_answers(phenotypes, traits)
        .groupBy("iid", "trait")
        .agg(
            expr("any(answer <=> 0) AS says_no"), expr("any(answer <=> 1) AS says_yes")
        )
        .selectExpr(
            "iid",
            "trait",
            "if(says_no != says_yes, int(says_yes), NULL) AS label",
            "says_no AND says_yes AS conflict",
        )
    )


def get_phenotyped_dogs(
    dogs: DataFrame, phenotypes: DataFrame, traits: Sequence[str] = COLOURS
) -> DataFrame:
    """Return, for each trait, the dogs present in both tables, with ``slot`` and a nullable ``label``."""
    matched = resolve_trait_labels(phenotypes, traits).join(
        dogs.select("iid", "slot"), "iid"
    )
    return matched.select("trait", "iid", "slot", "label")


def get_labelled_dogs(
    dogs: DataFrame, phenotypes: DataFrame, traits: Sequence[str] = COLOURS
) -> DataFrame:
    """Return, for each trait, the sequenced dogs with a non-null label."""
    return get_phenotyped_dogs(dogs, phenotypes, traits).filter("label IS NOT NULL")


def share_cohort(members: DataFrame, traits: Sequence[str] = COLOURS) -> Cohort:
    """Broadcast the dogs of each ``trait``, so that calls can be matched to labels without a shuffle.

    Each trait has one entry per slot, like a single genotype row. Its size is independent of the
    number of variants and is checked on collection.
    """
    table = collect_bounded(members, "dogs by trait").sort_by(
        [("slot", "ascending"), ("iid", "ascending")]
    )
    cohort = {}
    for trait in traits:
        trait_dogs = table.filter(pc.field("trait") == trait).drop_columns("trait")
        cohort[trait] = np.rec.fromarrays(
            [column.to_numpy() for column in trait_dogs], names=trait_dogs.column_names
        )
    return members.sparkSession.sparkContext.broadcast(cohort)


def broadcast_full_cohort(dogs: DataFrame, *columns: str) -> Cohort:
    """Broadcast all the given dogs as a cohort keyed by ``ALL_DOGS_TRAIT``."""
    return share_cohort(
        dogs.select(lit(ALL_DOGS_TRAIT).alias("trait"), "iid", "slot", *columns),
        [ALL_DOGS_TRAIT],
    )


def traits_with_both_labels(cohort: Cohort) -> list[str]:
    """Return the traits that have at least one case and one control."""
    return [
        trait
        for trait, dogs in cohort.value.items()
        if 0 < dogs.label.sum() < len(dogs)
    ]
