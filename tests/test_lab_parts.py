"""Check that lab calls are partitioned according to row count."""

from pyspark.sql.functions import spark_partition_id

from coatcast import limits
from coatcast.operators.lab import current_calls, get_current_calls_by_dog
from tests.support import assert_same_rows, records


def test_calls_are_colocated_by_dog_in_bounded_partitions_despite_skew(
    spark, set_limits
):
    # Synthetic skewed feed: control dog 0 has half of the calls; every other dog has two for each of five markers.
    valid_df = spark.range(8000).selectExpr(
        "if(id < 4000, 0, id div 10) AS dog_id",
        "id % 5 AS marker_id",
        "id AS call_id",
        "int(nullif(id % 4, 3)) AS dosage",
        "timestamp_seconds(id % 7) AS called_at",
    )
    set_limits({limits.GROUP_ROWS: 50})
    partitioned = (
        get_current_calls_by_dog(valid_df)
        .withColumn("part", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(
        partitioned.drop_columns("part").to_pylist(), records(current_calls(valid_df))
    )
    non_control = partitioned.to_pandas().query("dog_id > 0")
    assert (
        non_control.groupby("dog_id")["part"].nunique().max() == 1
        and non_control["part"].value_counts().max() <= 200
    )
