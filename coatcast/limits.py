"""Size limits that control how work is distributed. They affect the execution plan, not the results.

Each can be set per session, for example with ``--conf spark.coatcast.groupRows=1000000``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_BYTES = Limit("spark.coatcast.broadcastBytes", 32 << 20)

# Maximum rows per key that a single task sorts or joins; larger groups are split.
GROUP_ROWS = Limit("spark.coatcast.groupRows", 250_000)

# Maximum variants per side of a correlation tile, and per shard when training trees.
TILE_VARIANTS = Limit("spark.coatcast.tileVariants", 2048)

# Maximum linked neighbours listed per variant and tile in the first pruning pass.
MAX_LISTED_COMPETITORS = Limit("spark.coatcast.rivalsNamed", 64)

# Maximum matrix cells (dogs times variants) that one task holds in memory.
TASK_CELLS = Limit("spark.coatcast.taskCells", 16_000_000)

# Maximum metadata rows (labels per slot, model weights, counts per trait) collected to the driver.
COLLECTED_ROWS = Limit("spark.coatcast.collectedRows", 8_000_000)
