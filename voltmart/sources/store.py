"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new Parquet folder, and a small JSON manifest lists the folders that make up each
table. Committing the manifest is the last step of a transaction, so a job that fails midway leaves the
existing tables intact, and a retry creates no duplicates. The store never overwrites or deletes
data; `TableStore.stale_folders` lists what a retention job may delete.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from voltmart.concurrency import map_concurrently
from voltmart.sources.files import Location
from voltmart.sources.scratch import scratch_folder

_MANIFESTS_DIR = "_manifests"
_MANAGED_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")


class TablePart(TypedDict):
    """The manifest entry for one write. The folder is relative to the store's root, or a URI for external data."""

    folder: str
    rows: int


class SplitWriteResult(NamedTuple):
    """Rows written to two partitions. `part` is the accepted partition, whose folder exists only if it has rows."""

    accepted: DataFrame
    others: DataFrame
    part: TablePart


class Snapshot:
    """A store's tables and job metadata (notes) as of one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self._root = root
        self._tables = manifest["tables"]
        self._notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._table(name)["parts"])

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet folders, oldest first, so that other tools can read them."""
        return [self._path(part) for part in self._table(name)["parts"]]

    def origin(self, name: str) -> str:
        """Return an identifier that is stable across appends and changes when the table is replaced."""
        return self._table(name)["parts"][0]["folder"]

    def folder_row_counts(self, name: str) -> list[int]:
        return [part["rows"] for part in self._table(name)["parts"]]

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time."""
        return sum(self.folder_row_counts(name))

    def note(self, key: str, default: Any = None) -> Any:
        return self._notes.get(key, default)

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise LookupError(
                f"{self._root} has no table '{name}'; it has {self.names()}"
            )
        return self._tables[name]

    def _read(self, name: str, parts: list[TablePart]) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(self._path, parts)
        )

    def _path(self, part: TablePart) -> str:
        return (
            part["folder"]
            if ":" in part["folder"]
            else f"{self._root}/{part['folder']}"
        )


class Transaction(Snapshot):
    """A pending update to a store. It reads its own writes, which other readers see only after commit."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table with `df` and return the rows read back from storage."""
        self._record(name, df.schema, [self._write(name, df)])
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables concurrently and return their row counts."""
        for name, part in self._write_all(tables).items():
            self._record(name, tables[name].schema, [part])
        return {name: self.row_count(name) for name in tables}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df`, aligned to the table's schema, and return the new rows read back from storage."""
        return self.append_all({name: df})[name]

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently. If any write fails, no table is changed."""
        aligned = {
            name: df.to(self.schema(name)) if name in self else df
            for name, df in tables.items()
        }
        parts = self._write_all(aligned)
        for name, part in parts.items():
            self._attach(name, aligned[name].schema, part)
        return {name: self._read(name, [part]) for name, part in parts.items()}

    def write_sifted(
        self, name: str, df: DataFrame, is_accepted: Column
    ) -> SplitWriteResult:
        """Write `df` in one pass, partitioned by `is_accepted`, so accepted rows can be appended without a copy."""
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        flagged = df.withColumn("accepted", is_accepted)
        observed = flagged.observe(observation, count_if("accepted").alias("rows"))
        observed.write.partitionBy("accepted").parquet(f"{self._root}/{folder}")
        stored = self.spark.read.schema(flagged.schema).parquet(
            f"{self._root}/{folder}"
        )
        part = TablePart(folder=f"{folder}/accepted=true", rows=observation.get["rows"])
        return SplitWriteResult(
            stored.where("accepted"), stored.where("NOT accepted"), part
        )

    def append_accepted(
        self, name: str, write_result: SplitWriteResult, columns: Sequence[str]
    ) -> None:
        """Append the accepted rows to the table. Any extra columns in their files are never read."""
        accepted_df = write_result.accepted.select(*columns)
        if write_result.part["rows"]:
            self._attach(name, accepted_df.schema, write_result.part)
        else:
            self.append(name, accepted_df)

    def merge_folders(
        self, name: str, start: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's folders from index `start` onward into one, applying `merge_fn` to their rows."""
        parts = self._table(name)["parts"]
        parts[start:] = [
            self._write(
                name, merge_fn(self._read(name, parts[start:])).to(self.schema(name))
            )
        ]

    def adopt(self, name: str, path: str) -> None:
        """Register external Parquet data as the table. The data is never copied or modified."""
        df = self.spark.read.parquet(path)
        self._record(
            name,
            df.schema,
            [{"folder": Location(self.spark, path).uri(), "rows": df.count()}],
        )

    def forget(self, name: str) -> None:
        """Drop the table from the manifest if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def set_note(self, key: str, value: Any) -> None:
        """Set a JSON metadata value, such as a job's progress, that is committed atomically with the tables."""
        self._notes[key] = value

    def _write(self, name: str, df: DataFrame) -> TablePart:
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self._root}/{folder}"
        )
        return TablePart(folder=folder, rows=observation.get["rows"])

    def _write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TablePart]:
        return map_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )

    def _attach(self, name: str, schema: StructType, part: TablePart) -> None:
        if name not in self:
            self._record(name, schema, [part])
        elif part["rows"]:
            self._table(name)["parts"].append(part)

    def _record(self, name: str, schema: StructType, parts: list[TablePart]) -> None:
        self._tables[name] = {"schema": schema.toNullable().jsonValue(), "parts": parts}


class TableStore:
    """Tables under one root folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        latest_manifest_name = Location(
            spark, f"{self.root}/{_MANIFESTS_DIR}"
        ).last_name("*.json")
        self._version = (
            int(latest_manifest_name.removesuffix(".json"))
            if latest_manifest_name
            else 0
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark))

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Later commits do not affect it."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table and return the rows read back from storage."""
        with self.update() as txn:
            return txn.replace(name, df)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction that is committed when the block exits without an error.

        Raises FileExistsError if another writer has committed in the meantime.
        """
        manifest = self._latest_manifest()
        target = self._manifest_file(self._version + 1)
        yield Transaction(self.spark, self.root, manifest)
        pending = Location(
            self.spark, f"{self.root}/{_MANIFESTS_DIR}/{uuid.uuid4().hex}.pending"
        )
        pending.create_text(json.dumps(manifest))
        pending.rename(target)

    def stale_folders(self) -> list[str]:
        """List managed folders orphaned by replaced tables or uncommitted writes. Call only while no job is writing."""
        snapshot = self.current()
        in_use = {
            folder.removesuffix("/accepted=true")
            for name in snapshot.names()
            for folder in snapshot.folders(name)
        }
        root = Location(self.spark, self.root)
        managed_folders = (
            f"{self.root}/{table}/{folder}"
            for table in root.names()
            if table != _MANIFESTS_DIR
            for folder in (root / table).names()
            if _MANAGED_FOLDER_PATTERN.fullmatch(folder)
        )
        return [folder for folder in managed_folders if folder not in in_use]

    def _latest_manifest(self) -> dict[str, Any]:
        while self._manifest_file(self._version + 1).exists():
            self._version += 1
        if self._version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._manifest_file(self._version).read_text())

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/{_MANIFESTS_DIR}/{version:010d}.json")
