"""Tables that a stream adds to, kept in a few folders that one small file names.

Each micro-batch writes a new folder; then the file is replaced in one step, and
readers see the batch. Whenever several folders of one size have come together they
are merged into one of the next size, in which repeated keys are settled. So a batch
costs little however much is stored, each row is rewritten a few times at most, and
reading goes over a number of folders that grows with the logarithm of the batches.

A crash leaves the last committed state, at worst with a folder that nothing names.
A batch that runs again after its commit is recognised by its number and changes
nothing, so each table belongs to one stream checkpoint. The file system must be
able to replace a file in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Folders of one size that are merged.
MERGED_FOLDERS = 8


class StoredTable:
    """A table under ``path``; ``settle`` makes one row of what several batches say about a key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, settle: Callable[[DataFrame], DataFrame], merged_folders: int = MERGED_FOLDERS
    ):
        self.spark, self.path, self.schema, self.settle, self.merged_folders = spark, path.rstrip("/"), schema, settle, merged_folders
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def committed(self) -> tuple[int, list[tuple[int, str]]]:
        """Number of the last committed batch (-1 for none), and size and name of the folders, largest size first."""
        pointer = self._path("current.json")
        if not pointer.getFileSystem(self._conf).exists(pointer):
            return -1, []
        state = json.loads(self.spark.read.text(pointer.toString(), wholetext=True).first()[0])
        return state["batch"], [tuple(f) for f in state["folders"]]

    def _commit(self, batch: int, folders: list[tuple[int, str]]) -> None:
        new = self._path(f"next-{uuid.uuid4().hex}.json")
        out = new.getFileSystem(self._conf).create(new, True)
        out.write(bytearray(json.dumps({"batch": batch, "folders": folders}), "utf-8"))
        out.close()
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(new.toUri(), self._conf).rename(new, self._path("current.json"), options)

    def _write(self, rows: DataFrame) -> str:
        name = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def _rows(self, folders: list[tuple[int, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for _, name in folders])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Commit the rows of a batch, unless it is committed already."""
        last, folders = self.committed()
        if batch <= last:
            return
        folders = [*folders, (0, self._write(rows))]
        while True:
            size = folders[-1][0]
            same = [f for f in folders if f[0] == size]
            if len(same) < self.merged_folders:
                break
            folders = [*folders[:-len(same)], (size + 1, self._write(self.settle(self._rows(same))))]
        self._commit(batch, folders)

    def read(self) -> DataFrame:
        """The settled rows of all committed batches."""
        return self.settle(self._rows(self.committed()[1]))

    def unused_folders(self) -> list[str]:
        """Folders that the table no longer needs. Delete them once no reader can have started before they were merged."""
        root = self._hadoop.Path(self.path)
        used = {name for _, name in self.committed()[1]}
        names = [s.getPath().getName() for s in root.getFileSystem(self._conf).listStatus(root) if s.isDirectory()]
        return sorted(f"{self.path}/{n}" for n in names if n.startswith("data-") and n not in used)


def start_storing(
    stream: DataFrame, tables: Mapping[StoredTable, Callable[[DataFrame], DataFrame]], checkpoint: str, available_now: bool,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch, after: Callable[[DataFrame], None] = lambda batch: None,
) -> StreamingQuery:
    """Add every micro-batch to its tables.

    ``prepare`` runs once for a batch, then each table takes what its function
    makes of the result; ``after`` runs once all are committed. With
    ``available_now`` the stream stops when all that has arrived is stored.
    """
    def store(batch: DataFrame, number: int) -> None:
        prepared = prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, rows in tables.items():
                table.add(rows(prepared), number)
            after(prepared)
        finally:
            prepared.unpersist()

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
