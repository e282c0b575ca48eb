"""Persist intermediate results to the cluster's shared storage.

A named result is never deleted or overwritten. It is written to a staging path, committed by a marker file that
identifies the attempt, and only then moved to its final path. Concurrent applications all follow the same commit
marker. An interrupted move, which can happen on an object store, is completed by the next caller to request the result.
"""

from __future__ import annotations

import hashlib
import io
import json
import logging
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

from emberlab import __version__
from emberlab.session import distribute_package

log = logging.getLogger(__name__)

# Passing bytes between Python and the JVM takes ten times their size in memory, so transfer files in chunks.
_CHUNK_BYTES = 2**19

_checkpoint_dir_lock = threading.Lock()
_publish_locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="emberlab-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet to enable column pruning and give the planner accurate size statistics."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this context, including those from concurrent steps."""
    table_paths: list[str] = []
    token = _scratch_tables.set(table_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in table_paths:
            _delete_path(spark.sparkContext, path)


def release_checkpoint(rdd: RDD) -> None:
    """Delete the checkpoint that this run wrote for `rdd`. Only call this once nothing depends on the RDD."""
    _delete_path(rdd.context, rdd.getCheckpointFile())


def _delete_path(sc: SparkContext, temp_path: str) -> None:
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(temp_path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate tables it created."""
    with scratch(spark):
        result = materialize(build_fn())
        result_path = _scratch_tables.get().pop()
    _scratch_tables.get([]).append(result_path)
    return result


@cache
def _get_code_version() -> str:
    """Return the package version plus a hash of its source code, which defines every persisted stage's settings."""

    def read_sources(folder: Traversable) -> Iterator[bytes]:
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
            if entry.is_dir():
                yield from read_sources(entry)
            elif entry.name.endswith(".py"):
                yield entry.read_bytes()

    return f"{__version__}-{hashlib.sha256(b''.join(read_sources(resources.files(__package__)))).hexdigest()[:12]}"


class Workspace:
    """A directory of named results, each computed only if it does not already exist."""

    def __init__(self, spark: SparkSession, root: str):
        distribute_package(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, *tables: str) -> Workspace:
        """Return the workspace for results derived from `tables`, keyed by their file metadata and the code version."""
        inputs = cls(spark, data_dir)
        input_names = (
            name
            for table in tables
            for name in (f"{table}.parquet", table)
            if inputs.has(name)
        )
        fingerprints = sorted(
            fingerprint
            for name in input_names
            for fingerprint in inputs._stamps(inputs._at(name))
        )
        digest = hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]
        return cls(
            spark,
            f"{get_checkpoint_dir(spark)}/emberlab-{_get_code_version()}/{'+'.join(sorted(tables))}-{digest}",
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._at(pattern)))

    def names(self) -> list[str]:
        """Return the sorted names of the completed results directly under this directory."""
        if not self.has("."):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at("."))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot rename {self.path(source)} to {self.path(target)}")

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Write and commit the result `name` using `write_fn` unless it already exists, and return its final path.

        Any tables that `write_fn` creates with `materialize` are deleted when it finishes.
        """
        marker = f"_attempts/winners/{name}.json"
        with _publish_locks[self.path(name)]:
            if not self.has(name) and not self.has(marker):
                staging_dir = f"_attempts/{uuid.uuid4().hex}"
                with scratch(self.spark):
                    write_fn(self.path(staging_dir))
                self._files.mkdirs(self._at(staging_dir))
                self._nominate(staging_dir, marker)
            if self.has(marker):
                self._move_what_is_left(
                    self.read_json(marker.removesuffix(".json")), name
                )
        return self.path(name)

    def bundle(self, name: str, write_fn: Callable[[Workspace], object]) -> Workspace:
        """Publish several results atomically and return the workspace that contains them."""
        self.publish(name, lambda path: write_fn(Workspace(self.spark, path)))
        return self.child(name)

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table `name`, building it first if it does not exist."""
        return self.spark.read.parquet(
            self.publish(name, lambda path: build_fn().write.parquet(path))
        )

    def report(self, name: str, build_fn: Callable[[], DataFrame]) -> None:
        """Publish a human-readable report as JSON Lines under `reports/`."""
        path = self.publish(
            f"reports/{name}",
            lambda path: build_fn().write.json(path, ignoreNullFields=False),
        )
        log.info("%s: see %s", name, path)

    def report_figures(self, name: str, **metrics: Any) -> None:
        """Publish summary metrics as JSON under `reports/` and log them."""
        self.bundle(
            f"reports/{name}",
            lambda workspace: workspace.write_json("figures", metrics),
        )
        log.info("%s: %s", name, metrics)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write a new Parquet table, typically as part of a bundle, and read it back."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_json(self, name: str, value: Any) -> None:
        self._write_bytes(f"{name}.json", json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self._read_bytes(f"{name}.json"))

    def write_arrays(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Save model parameters as a NumPy `.npz` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self._write_bytes(f"{name}.npz", buffer.getvalue())

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(self._read_bytes(f"{name}.npz"))))

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def _nominate(self, staging_dir: str, marker: str) -> None:
        """Atomically create the commit marker if absent. A shared file system rejects renames onto an existing file."""
        self.write_json(staging_dir, staging_dir)
        self._files.mkdirs(self._at(marker).getParent())
        if not self.has(marker):
            self._files.rename(self._at(f"{staging_dir}.json"), self._at(marker))
        if not self.has(marker):
            raise OSError(f"cannot create {self.path(marker)}")

    def _move_what_is_left(self, source: str, target: str) -> None:
        self._files.mkdirs(self._at(target).getParent())
        if not self.has(target):
            self._files.rename(self._at(source), self._at(target))
        elif self._files.isDirectory(self._at(source)):
            for name in [
                status.getPath().getName()
                for status in self._files.listStatus(self._at(source))
            ]:
                self._move_what_is_left(f"{source}/{name}", f"{target}/{name}")
        if not self.has(target):
            raise OSError(f"cannot rename {self.path(source)} to {self.path(target)}")

    def _stamps(self, path) -> Iterator[str]:
        for status in self._files.listStatus(path):
            if status.isDirectory():
                yield from self._stamps(status.getPath())
            else:
                yield f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    def _write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(content[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()

    def _read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        buffer = io.BytesIO()
        try:
            while chunk := stream.readNBytes(_CHUNK_BYTES):
                buffer.write(chunk)
            return buffer.getvalue()
        finally:
            stream.close()
