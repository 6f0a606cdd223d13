"""Import the phenotype sheet and reconcile it with the sequenced dogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coatcast.operators.cohort import (
    list_traits,
    get_trait_columns,
    resolve_trait_labels,
)
from coatcast.operators.frames import union_all
from coatcast.settings import COMPOSITES
from coatcast.sources.runs import Run
from coatcast.sources.tables import read_table, read_tables


def phenotype_tsv_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    exclude: Sequence[str] = COMPOSITES,
) -> DataFrame:
    """Import the phenotype TSV at ``source`` into a table with one label per dog and trait.

    Traits are the header columns after ``#IID``, except those in ``exclude``. The output
    folder can be passed to other jobs as ``phenotypes``.
    """
    sheet = read_table(spark, source, "phenotypes")
    traits = list_traits(sheet, exclude)
    with Run.start(spark, output) as run:
        run.write_table("labels", resolve_trait_labels(sheet, traits))
        run.write_table(
            "phenotypes",
            sheet.select(
                "iid", *(f"`{get_trait_columns(sheet)[trait]}`" for trait in traits)
            ),
        )
        run.report("traits", traits)
    return run.read_table("labels")


def sample_match_report(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each ID has genotypes, phenotypes or both, to identify dogs a join would drop or duplicate."""
    dogs, phenotypes = read_tables(spark, source, "dogs", "phenotypes")
    input_dfs = [
        dogs.selectExpr("iid", "true AS sequenced"),
        phenotypes.filter("iid IS NOT NULL").selectExpr("iid", "true AS on_sheet"),
        resolve_trait_labels(phenotypes),
    ]
    status_expr = """CASE WHEN count(on_sheet) = 0 THEN 'genotype_only'
                     WHEN count(sequenced) = 0 THEN 'phenotype_only' ELSE 'both' END"""
    return (
        union_all(input_dfs)
        .groupBy("iid")
        .agg(
            expr(f"{status_expr} AS status"),
            expr("count(on_sheet) AS phenotype_rows"),
            expr("int(count(label)) AS n_labels"),
            expr("int(count_if(conflict)) AS n_conflicts"),
        )
    )
