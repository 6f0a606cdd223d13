"""A Parquet table with atomic, idempotent merges of incremental loads."""

from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, timestamp_micros, unix_micros

from coatcast.functions.columns import utc_date
from coatcast.operators.checkpoints import collect_records
from coatcast.operators.partitioning import repartition_by_row_count
from coatcast.session import run_concurrently
from coatcast.sources.runs import Run, latest_run, run_path


class MergedTable:
    """The rows of all loads, aggregated by ``combine``, whose result must not depend on how rows are batched.

    Each load writes a new run. To avoid rewriting a large table for a small load, an earlier run is
    compacted into the new one only if it holds no more loads than the new run has accumulated so far.
    The few remaining runs are merged on read. A ``summary`` table is small and is always fully
    rewritten. If ``combine`` barely reduces the row count, pass ``keys`` to bound the partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        summary: bool = False,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._summary = summary
        self._keys = keys
        self._last = latest_run(spark, path)
        manifest = (
            self._last.manifest
            if self._last
            else {"loads": {}, "live": [], "beside": {}}
        )
        self.loads: dict[str, object] = manifest["loads"]
        self._live: list[tuple[str, int]] = manifest["live"]
        # Side table -> load -> inclusive [first, last] ranges of the run numbers that hold its data.
        self._beside: dict[str, dict[str, list[list[int]]]] = manifest["beside"]

    def merge(
        self,
        load_id: str,
        version: int | str,
        df: DataFrame,
        beside: Mapping[str, DataFrame] | None = None,
        replace_beside: bool = False,
        row_count: int = 0,
    ) -> None:
        """Merge ``df`` unless ``version`` matches the load's last merged version. The manifest tracks every load.

        ``df`` may omit the columns that ``combine`` derives. Side tables in ``beside`` are published in the
        same run. They are appended to those of the load's earlier versions, or replace them if
        ``replace_beside`` is set. A table with keys requires the load's ``row_count``.
        """
        if self.loads.get(load_id) == version:
            return
        live_runs = list(self._live)
        runs_to_compact = []
        load_count = 1
        while live_runs and (self._summary or live_runs[-1][1] <= load_count):
            runs_to_compact.append(live_runs.pop())
            load_count += runs_to_compact[-1][1]
        existing_df = self._read_runs(runs_to_compact)
        merged_df = self._reduce(
            existing_df.union(df.to(existing_df.schema)), existing_df, row_count
        )
        with Run.start(self._spark, self._path, after=self._last) as run:
            tables = {"rows": merged_df, **(beside or {})}
            side_table_index = deepcopy(self._beside)
            run_concurrently(
                self._spark,
                *(partial(run.write_table, *table) for table in tables.items()),
            )
            for name in beside or ():
                run_ranges = (
                    []
                    if replace_beside
                    else side_table_index.get(name, {}).get(load_id, [])
                )
                range_start = (
                    run_ranges.pop()[0]
                    if run_ranges and run_ranges[-1][1] == run.number - 1
                    else run.number
                )
                side_table_index.setdefault(name, {})[load_id] = [
                    *run_ranges,
                    [range_start, run.number],
                ]
            live_runs.append((run.path.rpartition("/")[2], load_count))
            run.manifest |= {
                "loads": self.loads | {load_id: version},
                "live": live_runs,
                "beside": side_table_index,
            }
        self._last, self.loads, self._live, self._beside = (
            run,
            run.manifest["loads"],
            live_runs,
            side_table_index,
        )

    def read(self) -> DataFrame:
        df = self._read_runs(self._live)
        return self._reduce(df, df) if len(self._live) > 1 else df

    def _reduce(
        self, df: DataFrame, existing_df: DataFrame, new_row_count: int = 0
    ) -> DataFrame:
        """Apply ``combine`` to ``df``, which holds the rows of ``existing_df`` plus ``new_row_count`` new rows."""
        if self._keys:
            df = repartition_by_row_count(
                df, existing_df.count() + new_row_count, *self._keys
            )
        return self._combine(df).to(existing_df.schema)

    def _read_runs(self, runs: list[tuple[str, int]]) -> DataFrame:
        paths = [f"{self._path}/{name}/rows.parquet" for name, _ in runs]
        return self._spark.read.schema(self._schema).parquet(*paths)


def read_side_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    """Read side table ``name`` across all loads of the merged table at ``path``, using the latest manifest."""
    last_run = latest_run(spark, path)
    run_ranges = (
        chain.from_iterable(last_run.manifest["beside"].get(name, {}).values())
        if last_run
        else ()
    )
    run_numbers = (
        number for first, last in run_ranges for number in range(first, last + 1)
    )
    return spark.read.schema(schema).parquet(
        *(f"{run_path(path, number)}/{name}.parquet" for number in run_numbers)
    )


def split_into_monthly_loads(
    df: DataFrame, timestamp_col: str
) -> list[tuple[str, int, DataFrame]]:
    """Return ``(month, version, rows)`` per UTC calendar month, oldest first. The version is a checksum of the rows."""
    months = df.groupBy(
        substring(utc_date(timestamp_col).cast("string"), 1, 7).alias("month")
    ).agg(
        F.min(unix_micros(timestamp_col)).alias("first"),
        F.max(unix_micros(timestamp_col)).alias("last"),
        F.sum(F.hash(*df.columns)).alias("digest"),
    )
    loads = []
    for month in sorted(
        collect_records(months, "monthly loads"), key=lambda month: month["first"]
    ):
        bounds = (timestamp_micros(lit(month[bound])) for bound in ("first", "last"))
        loads.append(
            (
                month["month"],
                month["digest"],
                df.filter(col(timestamp_col).between(*bounds)),
            )
        )
    return loads
