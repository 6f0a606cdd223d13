"""Spark session configuration and the shared folder for checkpoints and scratch outputs."""

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUNTIME_DEFAULTS = {
    # Genotype files hold about seven calls per byte, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    # Each Arrow batch sent to Python has several off-heap copies, and text and genotype rows are wide.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 << 20),
    # Streaming queries keep state for every call id and every dog, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, startup overhead dominates jobs with many short stages. Over TCP a Python task waits
# about 40 ms for ACKs, and every stage allocates a full broadcast block.
_LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.broadcast.blockSize": "128k",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    defaults = _STARTUP_DEFAULTS | (
        _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("coatcast").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults for any config keys not already set on the session."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder under ``spark.checkpoint.dir``, setting it if needed.

    The setting is optional only in local mode: on a cluster, the folder must be accessible to every executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coatcast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` without trailing slashes, or a scratch folder if no output is given."""
    return output.rstrip("/") if output else scratch_folder(spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
