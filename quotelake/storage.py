"""Helpers for folders on Hadoop-compatible file systems and for the shared scratch space.

Spark reads and writes all data. `Folder` covers the few operations it has no API for: listing a
folder, setting file modification times and atomically creating a subfolder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError


@dataclass(frozen=True)
class Folder:
    """A folder identified by a Hadoop URI. It does not have to exist yet."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def full_uri(self) -> str:
        """Return the fully qualified URI, with a scheme and an absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make(self) -> Folder:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def date_in_order(self, file_names: Sequence[str]) -> None:
        """Set strictly increasing modification times on these files, making them the newest in the folder."""
        fs, path = self._resolve()
        latest_mtime_ms = max(
            (status.getModificationTime() for status in fs.listStatus(path)), default=0
        )
        for mtime_ms, name in enumerate(file_names, latest_mtime_ms + 1):
            file_path = (self / name)._resolve()[1]
            fs.setTimes(file_path, mtime_ms, -1)
            if fs.getFileStatus(file_path).getModificationTime() != mtime_ms:
                raise QuoteLakeError(
                    f"the file system of {self.uri} does not keep the times that files are given"
                )

    def claim(self, name: str, text: str = "") -> bool:
        """Atomically create subfolder `name` with one file containing `text`. Return False if it exists.

        The subfolder is staged under a hidden name and then renamed, so readers never see a partial
        write and exactly one concurrent writer succeeds. This requires atomic folder renames, as on
        HDFS and local disks. An unsuccessful writer's staging folder stays hidden from Spark.
        """
        token = uuid.uuid4().hex
        staging, target = self / f"_{token}", self / name
        fs, path = (staging / f"{token}.json")._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())
        fs.rename(path.getParent(), target._resolve()[1])
        return (target / f"{token}.json").exists()

    def claimed_text(self, name: str) -> str:
        """Read the text that `claim` wrote to subfolder `name`."""
        (file_name,) = (self / name).names()
        fs, path = (self / name / file_name)._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


# The folder backing each materialized DataFrame, and the intermediates of the innermost active scope.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_SCOPED_INTERMEDIATES: ContextVar[list[DataFrame] | None] = ContextVar(
    "scoped_steps", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty folder shared by all executors. It is deleted when the application exits."""
    folder = (_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}").make()
    fs, path = folder._resolve()
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to shared scratch space and return a DataFrame that reads it back.

    The result has its lineage truncated and survives executor loss. Its size is known, so Spark
    broadcasts it only if it is small. It stays available until it is released or the application exits.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet((folder / "rows").uri)
    materialized_df = spark.read.schema(df.schema).parquet((folder / "rows").uri)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    if (scope := _SCOPED_INTERMEDIATES.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            fs, path = folder._resolve()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def step_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes, and release those still in the yielded list on exit."""
    intermediates: list[DataFrame] = []
    token = _SCOPED_INTERMEDIATES.set(intermediates)
    try:
        yield intermediates
    finally:
        _SCOPED_INTERMEDIATES.reset(token)
        release_materialized(*intermediates)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and release the intermediates it materialized."""
    with step_scope() as intermediates:
        result_df = materialize(compute())
        intermediates.remove(result_df)
    return result_df


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and, in the same pass, count all rows or only those matching `condition`."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def _shared_root(spark: SparkSession) -> Folder:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise QuoteLakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)
