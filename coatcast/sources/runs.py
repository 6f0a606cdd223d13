"""Versioned job outputs that are published atomically.

Every execution writes to a new folder ``<output>/run-<number>`` and commits by adding a manifest
with its reports. Readers take each output from the latest run that has a manifest. A rerun therefore
supersedes earlier files and an interrupted run has no effect, without anything being deleted.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from coatcast.operators.checkpoints import collect_records
from coatcast.session import run_concurrently, output_folder
from coatcast.sources.files import Files

log = logging.getLogger("coatcast")

_PREFIX = "run-"
_MANIFEST = "_manifest.json"

# Preserve whitespace, escape quotes by doubling them, and write nulls as NA.
TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Run:
    """The output folder of one execution. Use it as a context manager, which publishes the run on success."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict | None = None):
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self.manifest = manifest or {"reports": {}, "tables": {}, "files": {}}

    @classmethod
    def start(
        cls, spark: SparkSession, output: str | None, after: "Run | None" = None
    ) -> "Run":
        """Start the next run in ``output``, or in a new shared folder if ``output`` is None.

        Pass the latest published run as ``after``, if known, to avoid listing all runs.
        """
        folder = output_folder(spark, output)
        files = Files(spark)
        run_numbers = count(
            (
                after.number
                if after
                else max(_list_run_numbers(files, folder), default=0)
            )
            + 1
        )
        run = cls(
            spark,
            next(
                path
                for number in run_numbers
                if not files.exists(path := run_path(folder, number))
            ),
        )
        run._files.make_folder(run.path)
        return run

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._files.write_text(
                self / f"{_MANIFEST}.new", json.dumps(self.manifest, indent=1)
            )
            self._files.rename(self / f"{_MANIFEST}.new", self / _MANIFEST)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def number(self) -> int:
        return int(self.path.rpartition(_PREFIX)[2])

    @property
    def reports(self) -> dict:
        return self.manifest["reports"]

    @property
    def fingerprint(self) -> str | None:
        """The hash of the run's inputs, if it was created by :func:`run_stage`."""
        return self.manifest.get("fingerprint")

    def report(self, name: str, value: object) -> None:
        """Log a short report value and record it in the manifest."""
        log.info("%s: %s", name, value)
        self.reports[name] = value

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Write ``<name>.parquet`` and return its row count."""
        observed_df, observation = _observe_counts(df, F.count("*").alias("rows"))
        observed_df.write.parquet(
            self / f"{name}.parquet", partitionBy=list(partition_by)
        )
        self.manifest["tables"][name] = {
            "schema": df.schema.json(),
            "partition_by": list(partition_by),
        }
        return observation.get["rows"]

    def write_tables(
        self, names: Sequence[str], df: DataFrame, target_table: Column
    ) -> None:
        """Write several tables in one pass, routing each row to the table named by ``target_table``."""
        df.withColumn("table", target_table).write.parquet(
            self / "_split", partitionBy="table"
        )
        for name in names:
            self._files.make_folder(self / f"_split/table={name}")
            self._files.rename(self / f"_split/table={name}", self / f"{name}.parquet")
            if not self._files.names_in(self / f"{name}.parquet"):
                df.limit(0).write.parquet(self / f"{name}.parquet", mode="append")
            self.manifest["tables"][name] = {
                "schema": df.schema.json(),
                "partition_by": [],
            }

    def read_table(self, name: str) -> DataFrame:
        metadata = self.manifest["tables"][name]
        schema = StructType.fromJson(json.loads(metadata["schema"]))
        df = self.spark.read.schema(schema).parquet(self / f"{name}.parquet")
        # Spark reads empty-string partition values back as null.
        string_partition_cols = [
            column
            for column in metadata["partition_by"]
            if schema[column].dataType == StringType()
        ]
        return (
            df.fillna("", string_partition_cols) if string_partition_cols else df
        ).select(*schema.names)

    def write_text_table(self, name: str, df: DataFrame, separator: str = "\t") -> int:
        """Write a folder of delimited part files with headers and return the row count."""
        observed_df, observation = _observe_counts(df, F.count("*").alias("rows"))
        observed_df.write.csv(self / name, sep=separator, **TEXT_OPTIONS)
        return observation.get["rows"]

    def write_per_trait(
        self,
        folder: str,
        df: DataFrame,
        file_names: Mapping[str, str],
        separator: str = "\t",
    ) -> dict[str, int]:
        """Write each trait's rows to ``<folder>/<file name>`` in one job, and return the row count per trait.

        A trait with no rows gets a header-only file. A second job counts ``df``, so it should be cheap to read.
        """

        def write_csv(writer: DataFrameWriter, path: str) -> None:
            writer.csv(path, sep=separator, **TEXT_OPTIONS)

        _, count_records = run_concurrently(
            self.spark,
            partial(self.split_by_trait, folder, df, file_names, write_csv),
            partial(collect_records, df.groupBy("trait").count(), "traits"),
        )
        header = separator.join(name for name in df.columns if name != "trait")
        row_counts = dict.fromkeys(file_names, 0) | {
            record["trait"]: record["count"] for record in count_records
        }
        for trait, row_count in row_counts.items():
            if not row_count:
                self._files.write_text(
                    self / f"{folder}/{file_names[trait]}/part-00000.csv", header + "\n"
                )
        return row_counts

    def split_by_trait(
        self,
        folder: str,
        df: DataFrame,
        file_names: Mapping[str, str],
        write_fn: Callable[[DataFrameWriter, str], None],
        extra_partition_cols: Sequence[str] = (),
    ) -> None:
        """Write ``df`` partitioned by trait, and rename each partition folder according to ``file_names``.

        The run supersedes earlier files with any of these names, even for traits that have no rows.
        """
        self.manifest["files"][folder] = list(file_names.values())
        write_fn(df.write.partitionBy("trait", *extra_partition_cols), self / folder)
        for partition in self._files.names_in(self / folder):
            if partition.startswith("trait="):
                trait = unquote(partition.removeprefix("trait="))
                self._files.rename(
                    self / f"{folder}/{partition}",
                    self / f"{folder}/{file_names[trait]}",
                )


def iter_published_runs(spark: SparkSession, output: str) -> Iterator[Run]:
    """Yield the published runs in an output folder, newest first."""
    files = Files(spark)
    for number in sorted(_list_run_numbers(files, output), reverse=True):
        manifest_path = f"{run_path(output, number)}/{_MANIFEST}"
        if files.exists(manifest_path):
            yield Run(
                spark,
                run_path(output, number),
                json.loads(files.read_text(manifest_path)),
            )


def latest_run(spark: SparkSession, output: str) -> Run | None:
    return next(iter_published_runs(spark, output), None)


def get_latest_files(spark: SparkSession, output: str, folder: str) -> dict[str, str]:
    """Map each file name that runs have written under ``folder`` to the path of its latest version.

    A rerun for a subset of colours therefore supersedes only their files; the others remain current.
    """
    files, latest_paths = Files(spark), {}
    for run in iter_published_runs(spark, output):
        for name in run.manifest["files"].get(folder, ()):
            latest_paths.setdefault(name, run / f"{folder}/{name}")
    return {name: path for name, path in latest_paths.items() if files.exists(path)}


def run_stage(
    spark: SparkSession, output: str, inputs: object, stage_fn: Callable[[Run], object]
) -> Run:
    """Execute ``stage_fn`` in a new run, or reuse the latest published run if it has the same ``inputs``."""
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    run = latest_run(spark, output)
    if run and run.fingerprint == fingerprint:
        log.info("Reusing %s", run.path)
        return run
    with Run.start(spark, output) as run:
        run.manifest["fingerprint"] = fingerprint
        stage_fn(run)
    return run


def _observe_counts(df: DataFrame, *counts: Column) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, *counts), observation


def run_path(output: str, number: int) -> str:
    return f"{output}/{_PREFIX}{number:06d}"


def _list_run_numbers(files: Files, output: str) -> list[int]:
    suffixes = (
        name.removeprefix(_PREFIX)
        for name in files.names_in(output)
        if name.startswith(_PREFIX)
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]
