"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that filter pushdown does not evaluate them twice."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_columns))))


def build_output_schema(
    rows: DataFrame, column_names: Sequence[str], extra_fields: str
) -> str:
    """Build a DDL schema string from the given columns of ``rows``, followed by ``extra_fields``."""
    dtypes = dict(rows.dtypes)
    return ", ".join(
        [*(f"{name} {dtypes[name]}" for name in column_names), extra_fields]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_params(rows: DataFrame, **choices: Sequence) -> DataFrame:
    """Cross join ``rows`` with every combination of a small set of literal parameter values."""
    for name, values in choices.items():
        rows = rows.withColumn(name, explode(lit(list(values))))
    return rows


def build_param_grid(spark: SparkSession, **choices: Sequence) -> DataFrame:
    """Return one row per combination of literal parameter values, so reports can include empty groups."""
    return cross_join_params(spark.range(1, numPartitions=1), **choices).drop("id")
