"""Helpers for checkpointing DataFrames and collecting small results to the driver."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coatcast.limits import COLLECTED_ROWS
from coatcast.session import checkpoint_folder, scratch_folder


def cut(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory, so the result survives executor loss.

    With ``columnar``, write Parquet so that later passes can prune genotype columns they do not need.
    """
    spark = rows.sparkSession
    if not columnar:
        checkpoint_folder(spark)
        return rows.checkpoint()
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_sum(
    rows: DataFrame, weight: Column | None = None, columnar: bool = False
) -> tuple[DataFrame, int]:
    """Checkpoint with :func:`cut` and compute the row count, or the sum of ``weight``, in the same pass."""
    observation = Observation()
    total = count("*") if weight is None else F.sum(weight.cast("long"))
    checkpointed = cut(rows.observe(observation, total.alias("total")), columnar)
    return checkpointed, observation.get["total"] or 0


def collect_bounded(rows: DataFrame, what: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table, raising ValueError if they exceed the configured row limit.

    Intended for metadata whose size does not grow with the number of variants or calls.
    """
    max_rows = COLLECTED_ROWS.of(rows.sparkSession)
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"More than {max_rows:,} rows of {what}; split the job or raise {COLLECTED_ROWS.key}."
        )
    return table


def collect_records(rows: DataFrame, what: str) -> list[dict]:
    """Return the result of :func:`collect_bounded` as one dictionary per row."""
    return collect_bounded(rows, what).to_pylist()
