"""Utilities for the cluster's shared file system, and for intermediate results that survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

Options = Mapping[str, str]

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or folder, accessed as Spark does: with the session's Hadoop configuration plus any ``options``."""

    def __init__(self, spark: SparkSession, path: str, options: Options | None = None):
        if not path:
            raise ValueError("a path must not be null or empty")
        self.path = path
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in (options or {}).items():
            hadoop_conf.set(name, value)
        self._files = self._path.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI, for code that does not know the cluster's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not move {self.path} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not publish {self.path}")


class OwnedFolder(Location):
    """A folder with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


class Snapshots:
    """Versioned snapshot folders under one path. A snapshot is committed by writing its JSON manifest."""

    _NOTE = "_snapshot.json"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._own: list[OwnedFolder] = []

    def begin(self, version: int) -> OwnedFolder:
        """Return a new snapshot folder to write to. It is invisible to readers until `publish` is called."""
        self._own.append(OwnedFolder(self._spark, self.path, f"{version:012d}"))
        return self._own[-1]

    def publish(self, folder: OwnedFolder, manifest: dict) -> None:
        Location(self._spark, f"{folder.path}/{self._NOTE}").publish_text(
            json.dumps(manifest)
        )

    def latest(self) -> dict | None:
        """Return the latest committed manifest with its ``number`` and ``folder`` name added, or None if none exists."""
        for name in reversed(Location(self._spark, self.path).names()):
            manifest_file = Location(self._spark, f"{self.path}/{name}/{self._NOTE}")
            if manifest_file.exists():
                return {
                    **json.loads(manifest_file.read_text()),
                    "number": int(name.partition("-")[0]),
                    "folder": name,
                }
        return None

    def release(self, keep: Collection[str]) -> None:
        """Delete the snapshot folders created by this instance, except those named in ``keep``."""
        for folder in self._own:
            if folder.name not in keep:
                folder.remove()
        self._own = [folder for folder in self._own if folder.name in keep]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def create_run_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a uniquely named folder for this run under the shared folder."""
    return OwnedFolder(spark, f"{get_shared_folder(spark)}/logweir", prefix)


def create_job_locations(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return output and checkpoint paths for one run of a streaming job, in a folder from `create_run_folder`."""
    run_path = create_run_folder(spark, prefix).path
    return f"{run_path}/output", f"{run_path}/checkpoint"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the tables and caches created by `materialize` and `cache_in_scope` inside the block."""
    with ExitStack() as cleanup, _use_cleanup_scope(cleanup):
        yield


@contextmanager
def _use_cleanup_scope(cleanup: ExitStack) -> Iterator[None]:
    token = _scope.set(cleanup)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared folder and reading it back."""
    folder = create_run_folder(df.sparkSession, "step")
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_and_release_intermediates(build: Callable[[], DataFrame]) -> DataFrame:
    """`materialize` the result of ``build``, then release the intermediate tables it created."""
    with ExitStack() as cleanup:
        with _use_cleanup_scope(cleanup):
            df = build()
        return materialize(df)


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``. Each iteration materializes its result, then releases the previous one."""
    df, iteration_cleanup = _materialize_in_new_scope(lambda: df)
    while not is_done(df):
        with iteration_cleanup:
            df, iteration_cleanup = _materialize_in_new_scope(partial(step, df))
    if cleanup := _scope.get():
        cleanup.push(iteration_cleanup)
    return df


def _materialize_in_new_scope(
    build: Callable[[], DataFrame],
) -> tuple[DataFrame, ExitStack]:
    """Return the materialized result of ``build``, and an exit stack that releases it and its intermediate tables."""
    with ExitStack() as cleanup, _use_cleanup_scope(cleanup):
        return materialize(build()), cleanup.pop_all()


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Cache ``df`` until the enclosing `scratch_scope` exits. Lost blocks are recomputed."""
    cleanup = _scope.get()
    if cleanup is None:
        raise RuntimeError("cached() needs an enclosing scratch_scope()")
    cleanup.callback(df.unpersist)
    return df.persist()
