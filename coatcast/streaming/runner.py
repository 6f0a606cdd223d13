"""Write streams to stored tables so that a query can stop at any point and resume from its checkpoint."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from coatcast.sources.merged_table import MergedTable


def run_stream(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> None:
    """Process all available data and stop, or keep running if given a trigger interval such as ``"1 minute"``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()


def merge_into(
    stream: DataFrame,
    table: MergedTable,
    transform: Callable[[DataFrame], DataFrame],
    get_side_outputs: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None,
    stateful: bool = False,
) -> DataStreamWriter:
    """Return a writer that merges ``transform(batch)`` and its ``batch_no`` into the table once, even on replay.

    Each batch of a ``stateful`` stream is fully materialised once, because the state must advance
    even if the table has already committed the batch or needs only part of it.

    Batch numbers are scoped to their checkpoint, so the stream fails with a ValueError if the table
    was written from a different checkpoint, such as one that has been lost.
    """

    def merge_batch(batch: DataFrame, batch_no: int) -> None:
        load_id = f"stream {batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if other_ids := table.loads.keys() - {load_id}:
            raise ValueError(
                f"The table was filled by {min(other_ids)}; restore that checkpoint or use a new output."
            )
        try:
            if stateful:
                batch.persist().write.format("noop").mode("append").save()
            updates = transform(batch).withColumn("batch_no", lit(batch_no))
            table.merge(
                load_id,
                batch_no,
                updates,
                get_side_outputs(batch) if get_side_outputs else None,
            )
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(merge_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however far apart the duplicates arrive.

    Spark shuffles every duplicate to its key's state partition, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum all non-key columns per key to combine counts with their deltas."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
