"""Hadoop file system utilities and the application's shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# FileOutputCommitter v2 makes a task's files visible on task commit instead of on job commit.
COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_COPY_BUFFER_BYTES = 2**20


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


class PathSummary(NamedTuple):
    """Recursive file, directory and byte counts for a path, including the path itself."""

    n_files: int
    n_folders: int
    n_bytes: int


class HadoopPath:
    """A path on a Hadoop file system. Spark's readers skip children with an underscore prefix."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_directory(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isDirectory()

    def extent(self) -> PathSummary:
        """Return file, directory and byte counts from the file system's content summary."""
        summary = self._files.getContentSummary(self._location)
        return PathSummary(
            summary.getFileCount(), summary.getDirectoryCount(), summary.getLength()
        )

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self._files.listStatus(self._location)
        )

    def begins_with(self, signature: bytes) -> bool:
        """Return whether the file at this path starts with the given bytes."""
        stream = self._files.open(self._location)
        try:
            return all(stream.read() == byte for byte in signature)
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> HadoopPath:
        """Write ``content`` to a new file at this path. Intended for small files."""
        with closing(self._files.create(self._location, False)) as target:
            target.write(content)
        return self

    def join_files(self, parts: Sequence[HadoopPath]) -> None:
        """Concatenate ``parts`` into a new file at this path.

        The parts must be in the same directory as this path and may be deleted. File systems with
        native concat, such as HDFS, relink the blocks without copying data. On others the bytes
        are copied through a single stream.
        """
        non_empty = [
            p._location
            for p in parts
            if self._files.getFileStatus(p._location).getLen()
        ]
        gateway = self.spark.sparkContext._gateway
        hadoop = gateway.jvm.org.apache.hadoop
        if non_empty and self._files.hasPathCapability(
            self._location, "fs.capability.paths.concat"
        ):
            sources = gateway.new_array(hadoop.fs.Path, len(non_empty))
            sources[:] = non_empty
            self._files.concat(self.write_bytes(b"")._location, sources)
            return
        with closing(self._files.create(self._location, False)) as target:
            for part in non_empty:
                with closing(self._files.open(part)) as source:
                    hadoop.io.IOUtils.copyBytes(source, target, _COPY_BUFFER_BYTES)

    def stage(self, write_fn: Callable[[str], None]) -> HadoopPath:
        """Call ``write_fn`` on a new staging path, which readers ignore until it is moved."""
        staged = self / f"_staging/{generate_unique_name()}"
        write_fn(staged.path)
        return staged

    def move_to(self, target: HadoopPath) -> None:
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def child_until_exit(self) -> HadoopPath:
        """Create a subdirectory that is deleted when the Spark application exits."""
        child = self / f"coilcast-{generate_unique_name()}"
        self._files.mkdirs(child._location)
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def temporary_child(self, hidden: bool = False) -> Iterator[HadoopPath]:
        """Create a subdirectory that is deleted when the ``with`` block exits."""
        child = self / (
            f"_{generate_unique_name()}" if hidden else generate_unique_name()
        )
        self._files.mkdirs(child._location)
        try:
            yield child
        finally:
            self._files.delete(child._location, True)


_scratch_dirs_by_app: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path accessible to all executors, by default deleted on application exit."""
    return f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{generate_unique_name()}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit, so long-running jobs do not accumulate them."""
    with HadoopPath(
        spark, _get_app_scratch_dir(spark)
    ).temporary_child() as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs_by_app:
        shared_root = HadoopPath(spark, _get_shared_root(spark))
        _scratch_dirs_by_app[app_id] = shared_root.child_until_exit().path
    return _scratch_dirs_by_app[app_id]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so that it survives executor loss.

    This truncates the lineage, allows column pruning and gives the optimizer accurate size
    statistics. The result is bound to ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_with_task_commit(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` with per-task commits, so completed tasks' output survives an aborted job.

    Output can be partial, so rows must be independent of each other. On object stores the behavior
    depends on the configured committer. Returns the written rows, read back from ``path``.
    """
    frame.write.options(**COMMIT_PER_TASK).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
