"""Transposition, imputation and per-dog aggregation of the variant-by-dog genotype matrix."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coatcast.functions.calls import (
    MISSING,
    to_call_matrix,
    dosage_array,
    impute_with_mode,
    concat_packed_dosages,
    pack_dosages,
    packed_array,
)
from coatcast.limits import TASK_CELLS
from coatcast.operators.checkpoints import cut
from coatcast.operators.cohort import ALL_DOGS_TRAIT, Cohort, broadcast_full_cohort
from coatcast.operators.frames import build_output_schema
from coatcast.operators.partitioning import find_skewed_groups, with_shard_count
from coatcast.operators.ranking import with_rank


def variants_per_task(variants: DataFrame, cohort: Cohort) -> int:
    """Return the maximum number of variants per task, based on the trait with the most dogs."""
    max_dogs = max([1, *map(len, cohort.value.values())])
    return max(1, TASK_CELLS.of(variants.sparkSession) // max_dogs)


def cut_packed(variants: DataFrame) -> DataFrame:
    """Checkpoint variants with their ``dosages`` packed, for operators that read them more than once."""
    return cut(variants.withColumn("dosages", pack_dosages("dosages")), columnar=True)


def transpose_by_dog(
    variants: DataFrame,
    cohort: Cohort,
    group_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Transpose each group of variants into one row of packed ``dosages`` per ``iid``, sorted by ``order_by``.

    Uses the dogs of the group's ``trait``, or ``ALL_DOGS_TRAIT`` if ``trait`` is not a grouping column.
    Groups too large for one task are transposed in slices, which are then concatenated per dog.
    ``variants`` should be checkpointed.
    """
    # Slices are byte-aligned so that packed slices can be concatenated without decoding.
    slice_size = 4 * math.ceil(variants_per_task(variants, cohort) / 4)
    variants = variants.select(*group_cols, *order_by, "dosages")
    schema = build_output_schema(
        variants, group_cols, "slice_no bigint, iid string, dosages binary"
    )

    def transpose_slice(table: pa.Table) -> pa.Table:
        dogs = cohort.value[
            table["trait"][0].as_py() if "trait" in group_cols else ALL_DOGS_TRAIT
        ]
        calls = to_call_matrix(
            table.sort_by([(name, "ascending") for name in order_by])["dosages"],
            dogs.slot,
        )
        keys = {
            name: pa.repeat(table[name][0], len(dogs))
            for name in (*group_cols, "slice_no")
        }
        return pa.table(
            keys
            | {"iid": pa.array(dogs.iid, pa.string()), "dosages": packed_array(calls.T)}
        )

    def transpose(df: DataFrame, slice_expr: str) -> DataFrame:
        slices = df.withColumn("slice_no", expr(slice_expr)).groupBy(
            *group_cols, "slice_no"
        )
        return slices.applyInArrow(transpose_slice, schema)

    skewed = find_skewed_groups(variants, group_cols, slice_size)
    with_shards = with_shard_count(variants, skewed, group_cols)
    transposed = transpose(with_shards.filter("shards = 1"), "0L").drop("slice_no")
    if skewed is None:
        return transposed
    slices = transpose(
        with_rank(with_shards.filter("shards > 1"), group_cols, order_by),
        f"(place - 1) div {slice_size}",
    )
    return transposed.union(
        slices.groupBy(*group_cols, "iid").agg(
            concat_packed_dosages("dosages", "slice_no")
        )
    )


def split_batches_by_trait(
    batches: Iterator[pa.RecordBatch], traits: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each Arrow batch in a task by ``trait``, yielding only the given traits."""
    for batch in batches:
        for trait in batch["trait"].unique().to_pylist():
            if trait in traits:
                yield trait, batch.filter(pc.equal(batch["trait"], trait))


def impute_missing_calls(variants: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the dosages of each ``trait``'s dogs per variant, imputing missing calls with their mode."""

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trait, batch in split_batches_by_trait(
            batches, [trait for trait, dogs in cohort.value.items() if len(dogs)]
        ):
            calls = to_call_matrix(batch["dosages"], cohort.value[trait].slot)
            imputed, modes = impute_with_mode(calls)
            yield pa.record_batch(
                {
                    "trait": batch["trait"],
                    "variant_no": batch["variant_no"],
                    "fill_value": modes.astype(np.int32),
                    "n_filled": (calls == MISSING).sum(axis=1),
                    "dosages": dosage_array(imputed),
                }
            )

    schema = "trait string, variant_no bigint, fill_value int, n_filled bigint, dosages array<tinyint>"
    return variants.select("trait", "variant_no", "dosages").mapInArrow(
        impute_batches, schema
    )


def count_calls_per_dog(variants: DataFrame, dogs: DataFrame) -> DataFrame:
    """Compute ``n_called``, ``n_missing`` and ``n_het`` per dog. Each task pre-aggregates to one row per dog."""
    cohort = broadcast_full_cohort(dogs)
    count_cols = ("n_called", "n_missing", "n_het")

    def count_partition_calls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = cohort.value[ALL_DOGS_TRAIT]
        totals = np.zeros((len(count_cols), len(members)), np.int64)
        for batch in batches:
            calls = to_call_matrix(batch["dosages"], members.slot)
            n_missing = (calls == MISSING).sum(axis=0, dtype=np.int32)
            totals += [
                len(calls) - n_missing,
                n_missing,
                (calls == 1).sum(axis=0, dtype=np.int32),
            ]
        yield pa.record_batch(
            [pa.array(members.iid, pa.string()), *totals], ["iid", *count_cols]
        )

    schema = ", ".join(["iid string", *(f"{name} bigint" for name in count_cols)])
    zero_counts = dogs.selectExpr("iid", *(f"0L AS {name}" for name in count_cols))
    partial_counts = (
        variants.select("dosages")
        .mapInArrow(count_partition_calls, schema)
        .unionByName(zero_counts)
    )
    return partial_counts.groupBy("iid").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
