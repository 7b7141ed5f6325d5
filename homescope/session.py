"""Working folders taken from the session.

Jobs that must write intermediate tables or cut lineage use the shared folder
named by ``spark.checkpoint.dir``. Only a local session with no such setting
gets a fresh temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folder that takes all folders of runs made inside a ``temporary_tables`` block.
_block: ContextVar[str | None] = ContextVar("block", default=None)


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions where it is unset)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="homescope-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{_block.get() or work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession, label: str = "step") -> Iterator[None]:
    """Delete the intermediate tables made inside the block when it ends; results must be stored elsewhere by then."""
    folder = run_dir(spark, label)
    outer = _block.set(folder)
    try:
        yield
    finally:
        _block.reset(outer)
        _delete(spark, folder)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table under the work folder and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the input once: a
    reliable checkpoint of an uncached DataFrame runs its plan a second time
    to write the checkpoint files. The table lives in the shared folder, so it
    survives the loss of any executor.
    """
    return Scratch(df.sparkSession, label).store(df)


class Scratch:
    """Intermediate Parquet tables of one run, in a new folder of their own under the work folder."""

    def __init__(self, spark: SparkSession, label: str = "stage"):
        self.spark = spark
        self.folder = run_dir(spark, label)
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back from the shared folder."""
        path = f"{self.folder}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete this run's tables, once nothing reads them any more."""
        _delete(self.spark, self.folder)
