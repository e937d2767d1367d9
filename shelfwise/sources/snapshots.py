"""Tables that change together: readers see all of them as one run left them, or all as before.

A run writes its tables to fresh folders and then creates one small commit file that names
them. Nothing that an earlier commit names is changed, so a stopped run leaves no trace that
readers follow, and whoever reads during a run keeps the old tables. Of two runs that start
from the same commit, only one can create the next one. Folders that the latest commit no
longer names may be deleted once no reader uses them.

A table may be kept in buckets of rows. A run then writes only the buckets it changes, and its
commit names the others where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources import storage


@dataclass(frozen=True)
class Table:
    """Where a table's rows are: its schema as JSON and a folder for each bucket."""

    schema: str
    buckets: Mapping[str, str]

    def read(self, spark: SparkSession, only: set[str] | None = None) -> DataFrame:
        """The rows of all buckets, or of those in ``only``."""
        schema = StructType.fromJson(json.loads(self.schema))
        paths = [path for bucket, path in self.buckets.items() if only is None or bucket in only]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Commit:
    """One state of the tables, and ``facts`` about the run that made it."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    facts: Mapping[str, object] = field(default_factory=dict)


class Snapshots:
    """The commits under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _files(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, f"{self.folder}/_commits") if n.endswith(".json")]

    def latest(self) -> Commit:
        """The last whole commit; one without tables before the first."""
        for name in reversed(self._files()):
            try:
                found = json.loads(storage.read_text(self.spark, f"{self.folder}/_commits/{name}"))
            except ValueError:  # its writer was stopped
                continue
            return Commit(int(name.removesuffix(".json")), {n: Table(**t) for n, t in found["tables"].items()}, found["facts"])
        return Commit()

    def run_folder(self, name: str = "data") -> str:
        """A folder of its own for what a run writes."""
        return f"{self.folder}/{name}/{uuid.uuid4().hex}"

    def commit(self, before: Commit, tables: Mapping[str, Table], facts: Mapping[str, object] | None = None) -> Commit:
        """Make ``tables`` the current state, with those of ``before`` that they don't replace.

        Fails if another run has committed since ``before``.
        """
        if self.latest().number != before.number:
            raise RuntimeError(f"another run has changed the tables in {self.folder}")
        files = self._files()
        number = int(files[-1].removesuffix(".json")) + 1 if files else 1
        after = Commit(number, {**before.tables, **tables}, {**before.facts, **(facts or {})})
        text = json.dumps({"tables": {n: vars(t) for n, t in after.tables.items()}, "facts": dict(after.facts)})
        storage.create_text(self.spark, f"{self.folder}/_commits/{number:08d}.json", text)
        return after


def write_table(df: DataFrame, path: str) -> Table:
    """Write a table whole, as one bucket."""
    df.write.parquet(path)
    return Table(df.schema.json(), {"": path})
