"""Read and write binary files in byte ranges from Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coatcast.operators.partitioning import repartition_and_group
from coatcast.session import scratch_folder
from coatcast.sources.files import Files

_LOCAL_SCHEME = "file:"


def resolve_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path on it, for use within a task."""
    if path.startswith(_LOCAL_SCHEME):
        return fs.LocalFileSystem(), path.removeprefix(_LOCAL_SCHEME)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_in_task(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_task_file_system(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this task attempt, then rename it to ``path`` on success.

    The folder must already exist, so the task fails if the folder is not shared with the driver.
    """
    file_system, fs_path = resolve_task_file_system(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, fs_path)


def create_shared_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for tasks to write to and return its fully qualified path."""
    hadoop_fs = Files(spark)
    hadoop_fs.make_folder(folder)
    return hadoop_fs.qualified(folder)


def write_files(fragments: DataFrame, folder: str, fragments_per_part: int) -> None:
    """Write one file per ``name`` by concatenating its ``content`` fragments, ordered by ``place``.

    Fragments are sorted, concatenated and written in parallel as part files of bounded size. No storage backend can
    concatenate files of arbitrary length in place, so a final step takes only the parts' paths and appends their bytes.
    """
    folder = create_shared_folder(fragments.sparkSession, folder)

    def concat_parts(parts: pa.Table) -> pa.Table:
        with create_in_task(f"{folder}/{parts['name'][0]}") as file:
            for path in parts.sort_by("part_no")["path"].to_pylist():
                with open_in_task(path) as part:
                    file.write(part.read_buffer())
        return parts.select(["name"])[:1]

    parts = write_parts(
        fragments, scratch_folder(fragments.sparkSession), fragments_per_part
    )
    repartition_and_group(parts, "name").applyInArrow(
        concat_parts, "name string"
    ).write.format("noop").mode("append").save()


def write_parts(
    fragments: DataFrame, folder: str, fragments_per_part: int
) -> DataFrame:
    """Write consecutive fragments to part files and return each part's ``name``, ``part_no`` and ``path``.

    The files are written lazily, when the returned DataFrame is evaluated.
    """
    folder = create_shared_folder(fragments.sparkSession, folder)

    def write_part(rows: pa.Table) -> pa.Table:
        with create_in_task(
            path := f"{folder}/{rows['name'][0]}.{rows['part_no'][0]}"
        ) as file:
            file.write(b"".join(rows.sort_by("place")["content"].to_pylist()))
        return rows.select(["name", "part_no"])[:1].append_column("path", [[path]])

    with_part_no = fragments.withColumn(
        "part_no", expr(f"place div {fragments_per_part}")
    )
    return repartition_and_group(with_part_no, "name", "part_no").applyInArrow(
        write_part, "name string, part_no long, path string"
    )
