"""Tables that a stream writes epoch by epoch.

Each epoch writes its rows to a folder of its own and is committed last, by one
empty file whose name points to that folder.  Readers see committed folders
only, so an epoch that fails half way leaves no trace in the tables and an
epoch that is run again changes nothing.  After a number of epochs the current
rows are merged into a base, which readers take instead of the older folders.

Nothing is deleted: ``replaced_folders`` names what a base has made obsolete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Epochs after which their tables are merged.
MERGE_AFTER = 16
#: Column that says from which committed folder a row comes.
PART = "_part"


class EpochTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[tuple[int, str, str]]:
        """(number, kind, folder) of everything committed; kind is base or epoch."""
        fs, path = self._file(f"{self.root}/_commits")
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        parts = [name.split("-") for name in names if name.startswith(("base-", "epoch-"))]
        return sorted((int(number), kind, f"{self.root}/{kind}-{number}-{token}") for kind, number, token in parts)

    def _file(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop

    def _current(self) -> dict[int, str]:
        """The folders that hold the tables now, by number."""
        commits = self._commits()
        base = max((number for number, kind, _ in commits if kind == "base"), default=-1)
        return {number: folder for number, kind, folder in commits if number > base or (number == base and kind == "base")}

    def replaced_folders(self) -> list[str]:
        """Committed folders that no reader needs any more."""
        current = set(self._current().values())
        return [folder for _, _, folder in self._commits() if folder not in current]

    def _commit(self, kind: str, number: int, write: Callable[[str], None]) -> None:
        name = f"{kind}-{number}-{uuid.uuid4().hex[:12]}"
        write(f"{self.root}/{name}")
        fs, path = self._file(f"{self.root}/_commits/{name}")
        fs.createNewFile(path)

    def add(self, epoch: int, write: Callable[[str], None]) -> None:
        """Let ``write`` fill the folder of an epoch, unless that epoch is committed already."""
        if not any(number == epoch and kind == "epoch" for number, kind, _ in self._commits()):
            self._commit("epoch", epoch, write)

    def merge(self, write: Callable[[str], None], after: int = MERGE_AFTER) -> None:
        """Let ``write`` fill a new base with the current tables, if so many epochs wait for it."""
        current = self._current()
        if len(current) > after:
            self._commit("base", max(current), write)

    def read(self, table: str, schema) -> DataFrame:
        """All rows of a table in the current folders, with the number of each row's folder as PART."""
        rows = self.spark.createDataFrame([], schema).withColumn(PART, F.lit(0).cast("bigint"))
        for number, folder in self._current().items():
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(f"{folder}/{table}").withColumn(PART, F.lit(number).cast("bigint")))
        return rows
