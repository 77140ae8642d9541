"""Tables that a stream keeps current, part by part, without losing or doubling a row.

A table is split into parts by a column, such as a week or a hash bucket of the
key. A micro-batch reads only the parts it touches, and writes what it adds to a
part, or the part anew, into a folder of its own. Then it writes a small version
file that lists every part's folders. Readers take the latest complete version,
so they see all of a batch or nothing of it. No folder is changed or deleted.

A batch that Spark runs again after a crash starts from the version before it; if
its own version was complete, it has nothing left to do.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horizonlog.session import list_folder, path_exists

_PART = "part="
_VERSION_SCHEMA = "name string, part string, folder string"


@dataclass
class Version:
    """What is current: for each table, the folders of every part."""

    batch_id: int = -1
    step: int = 0
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)


class VersionedTables:
    """The tables of one streaming job under ``root``; each has a column ``part``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def latest(self) -> Version:
        """The latest complete version; an empty one before the first batch."""
        versions = f"{self.root}/_versions"
        for name in sorted(list_folder(self.spark, versions), reverse=True):
            if path_exists(self.spark, f"{versions}/{name}/_SUCCESS"):
                batch_id, step, _ = name.split("-")
                version = Version(int(batch_id), int(step))
                # one row per part and folder; compaction bounds them
                for r in self.spark.read.schema(_VERSION_SCHEMA).parquet(
                        f"{versions}/{name}").collect():
                    version.folders.setdefault(r["name"], {}).setdefault(r["part"], []) \
                        .append(r["folder"])
                return version
        return Version()

    def read(self, name: str, version: Version, parts: list | None = None) -> DataFrame:
        """A table's rows in a version, of some parts or all of them."""
        held = version.folders.get(name, {})
        chosen = held if parts is None else {str(p) for p in parts} & set(held)
        paths = [f"{self.root}/{name}/folder={folder}/{_PART}{part}"
                 for part in chosen for folder in held[part]]
        schema = self.schemas[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}") \
            .parquet(*paths).select(*schema.names)

    def write(self, name: str, rows: DataFrame, gathered: bool = False) -> tuple[str, list[str]]:
        """Write rows into a new folder; returns it and the parts it has."""
        folder = uuid.uuid4().hex
        path = f"{self.root}/{name}/folder={folder}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields]
        rows = rows.select(*columns)
        if not gathered:
            # gathers each part in few files, and splits a part that is too large for one task
            rows = rows.hint("rebalance", "part")
        rows.write.partitionBy("part").option("compression", "zstd").parquet(path)
        return folder, [p.removeprefix(_PART) for p in list_folder(self.spark, path)
                        if p.startswith(_PART)]

    def add(self, before: Version, name: str, rows: DataFrame,
            gathered: bool = False) -> tuple[Version, list[str]]:
        """Write rows that join those of their parts; returns these parts too.

        The version returned can be read and published; until then, no reader sees it.
        """
        folder, written = self.write(name, rows, gathered)
        folders = {n: {part: list(x) for part, x in parts.items()}
                   for n, parts in before.folders.items()}
        for part in written:
            folders.setdefault(name, {}).setdefault(part, []).append(folder)
        return Version(before.batch_id, before.step, folders), written

    def publish(self, before: Version, batch_id: int, added: dict[str, DataFrame] | None = None,
                replaced: dict[str, tuple[DataFrame, list]] | None = None,
                gathered: bool = False) -> None:
        """Write rows and make them current, all in one step.

        ``added`` rows join those of their parts. ``replaced`` gives a table's new
        rows with the parts they stand for; such a part has no other rows then. Rows
        are shuffled to gather each part, unless they are ``gathered`` already.
        """
        for name, rows in (added or {}).items():
            before, _ = self.add(before, name, rows, gathered)
        folders = {name: {part: list(x) for part, x in parts.items()}
                   for name, parts in before.folders.items()}
        for name, (rows, parts) in (replaced or {}).items():
            folder, written = self.write(name, rows, gathered)
            for part in parts:
                folders.setdefault(name, {}).pop(str(part), None)
            folders.setdefault(name, {}).update({part: [folder] for part in written})
        step = before.step + 1 if batch_id == before.batch_id else 0
        rows = [(name, part, folder) for name, parts in folders.items()
                for part, held in parts.items() for folder in held]
        self.spark.createDataFrame(rows, _VERSION_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/_versions/{batch_id:012d}-{step:06d}-{uuid.uuid4().hex}")
