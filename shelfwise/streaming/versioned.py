"""Tables maintained by a stream's micro-batches, one commit per epoch: :class:`EpochTable` is
written anew each time, :class:`EpochLog` only grows.

Each micro-batch writes a new version to a fresh folder and then creates a commit
marker for its epoch. A micro-batch replayed after a restart finds its marker and does
nothing, so no batch is applied twice; a micro-batch stopped before its marker left
no trace that readers follow.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources import storage


class EpochTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _markers(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, f"{self.folder}/_commits") if n.endswith(".json")]

    def latest(self) -> dict | None:
        markers = self._markers()
        if not markers:
            return None
        return json.loads(storage.read_text(self.spark, f"{self.folder}/_commits/{markers[-1]}"))

    def committed(self, epoch: int) -> bool:
        return f"{epoch:012d}.json" in self._markers()

    def read(self) -> DataFrame:
        last = self.latest()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(last["table"])

    def commit(self, epoch: int, df: DataFrame, **extra) -> None:
        table = f"{self.folder}/tables/{epoch:012d}-{uuid.uuid4().hex}"
        df.write.parquet(table)
        marker = {"epoch": epoch, "table": table, **extra}
        storage.create_text(self.spark, f"{self.folder}/_commits/{epoch:012d}.json", json.dumps(marker))


class EpochLog(EpochTable):
    """A table to which each micro-batch adds rows. What an epoch added is never written again,
    except that parts are gathered into one when they get many."""

    MANY_PARTS = 200

    def parts(self) -> list[str]:
        """The folders of the table, that of the last epoch at the end."""
        last = self.latest()
        return last["parts"] if last else []

    def rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self.rows(self.parts())

    def commit(self, epoch: int, df: DataFrame, **extra) -> None:
        parts = self.parts()
        if len(parts) >= self.MANY_PARTS:
            whole = f"{self.folder}/tables/{epoch:012d}-{uuid.uuid4().hex}"
            self.rows(parts).write.parquet(whole)
            parts = [whole]
        table = f"{self.folder}/tables/{epoch:012d}-{uuid.uuid4().hex}"
        df.write.parquet(table)
        marker = {"epoch": epoch, "parts": [*parts, table], **extra}
        storage.create_text(self.spark, f"{self.folder}/_commits/{epoch:012d}.json", json.dumps(marker))
