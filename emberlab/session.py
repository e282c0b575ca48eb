"""SparkSession creation, configuration and concurrency helpers."""

from __future__ import annotations

import os
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets reduce Python worker latency for short tasks. Socket paths have a length limit, hence /tmp.
_LOCAL_SPARK_CONF = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

# Defaults for every streaming query, unless the session overrides them. RocksDB keeps the state off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_distribution_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with defaults tuned for the jobs; `settings` extends or overrides them."""
    local_conf = (
        _LOCAL_SPARK_CONF
        if os.name == "posix" and (master or "").startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("emberlab").config(
        map={**_DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    distribute_package(spark)
    return spark


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    with _distribution_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive_path))


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy steps: default parallelism or configured shuffle partitions if larger."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default the Arrow batch size limit to 2 MB, for large values such as whole pages.

    A Python worker needs several times the batch size in memory, and retains it when reused for later steps.
    """
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, so that their Spark jobs share the cluster."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
