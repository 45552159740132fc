"""A versioned table store with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, and covers only one table. Here every write goes to a new
folder, and a numbered JSON manifest then lists the folders that make up each table. Readers use the latest
manifest, so they never see a partial commit, and a failed job changes nothing. Files are never deleted: only an
operator knows when an old version has no readers left. `superseded_folders` lists the candidates for cleanup.
"""

from __future__ import annotations

import copy
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.parquet import WRITE_OPTIONS, read_parquet

VERSIONS_FOLDER = "_versions"
PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "all"
MAX_FOLDERS_PER_PART = 16
# Fragmentation threshold: a table may have FILES_PER_FOLDER files per folder, plus one per BYTES_PER_FILE of data.
FILES_PER_FOLDER = 3
BYTES_PER_FILE = 1 << 20


class NotStoredError(LookupError):
    """Raised when the requested data does not exist at a location."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def distinct_partitions(rows: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition values in `rows`. `part` must have low cardinality, such as a month."""
    return [value for (value,) in rows.select(part).distinct().collect()]


@dataclass
class Version:
    """A single version of a store: its tables, plus metadata (`notes`) such as the last batch applied."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str) -> dict[str, list[str]]:
        """Return the table's folders, relative to the root, keyed by partition value (such as a month)."""
        if name not in self:
            raise NotStoredError(f"No table {name} is stored at {self.root}")
        return self.tables[name]["parts"]

    def paths(self, name: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return the full paths of the table or the given partitions, which external tools can also read."""
        partition_folders = self.parts(name)
        selected_parts = partition_folders if parts is None else sorted(set(parts))
        return [
            f"{self.root}/{folder}"
            for part in selected_parts
            for folder in partition_folders.get(part, [])
        ]

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        return self._load(name, self.paths(name, parts))

    def is_fragmented(self, name: str) -> bool:
        """Return whether the table has too many files for its folder count and total size."""
        files = self.read(name).inputFiles()
        excess_files = len(files) - FILES_PER_FOLDER * len(
            {path.rpartition("/")[0] for path in files}
        )
        sizes = (StoragePath(self.spark, path).size() for path in self.paths(name))
        return excess_files > 0 and excess_files * BYTES_PER_FILE > sum(sizes)

    def _load(self, name: str, paths: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        if not paths:
            return empty_dataframe(self.spark, schema)
        if table["format"] == "parquet":
            return read_parquet(self.spark, schema, paths, table["options"]).select(
                schema.names
            )
        return self.spark.read.load(
            list(paths), table["format"], schema, **table["options"]
        ).select(schema.names)


class Draft(Version):
    """An uncommitted version that can read its own writes."""

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        folder = f"{name}/{uuid4().hex}"
        options = dict(options or {})
        writer = rows.write.options(
            **(WRITE_OPTIONS | options if file_format == "parquet" else options)
        )
        writer.partitionBy(list(partition_by)).save(
            f"{self.root}/{folder}", file_format
        )
        self._record(name, rows, {DEFAULT_PARTITION: [folder]}, file_format, options)
        return self.read(name)

    def extend(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to a table created by `write` without rewriting it, and return the new rows as stored."""
        existing_folders = self.parts(name)[DEFAULT_PARTITION]
        appended_df = self.write(name, rows)
        self.parts(name)[DEFAULT_PARTITION][:0] = existing_folders
        return appended_df

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        part: Column,
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite only the partitions present in `rows`, sorting each file by `sort_by`.

        Pass `gather=False` to skip the shuffle when the rows are already clustered by partition.
        """
        existing_parts = self.parts(name) if name in self else {}
        new_folders = self._write_parts(name, rows, part, sort_by, gather)
        self._record(
            name,
            rows,
            existing_parts | {value: [folder] for value, folder in new_folders.items()},
        )

    def append(
        self, name: str, rows: DataFrame, part: Column, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as stored, compacting the small folders of partitions that have too many."""
        existing_parts = self.parts(name) if name in self else {}
        new_folders = self._write_parts(name, rows, part, sort_by)
        updated_parts = {
            value: [*existing_parts.get(value, []), folder]
            for value, folder in new_folders.items()
        }
        self._record(name, rows, existing_parts | updated_parts)
        to_compact = [
            folder
            for folders in updated_parts.values()
            for folder in self._small_folders(folders)
        ]
        if to_compact:
            fragmented_df = self._load(
                name, [f"{self.root}/{folder}" for folder in to_compact]
            )
            for value, compacted in self._write_parts(
                name, fragmented_df, part, sort_by
            ).items():
                self.parts(name)[value] = [
                    *(
                        folder
                        for folder in updated_parts[value]
                        if folder not in to_compact
                    ),
                    compacted,
                ]
        return self._load(
            name, [f"{self.root}/{folder}" for folder in new_folders.values()]
        )

    def accept_batch(self, batch_no: int) -> bool:
        """Record a batch as applied. Return False if this batch number or a later one is already recorded."""
        if "batch_no" in self.notes and batch_no <= self.notes["batch_no"]:
            return False
        self.notes["batch_no"] = batch_no
        return True

    def keep_only(self, *names: str) -> None:
        """Drop all tables except `names` from this version."""
        self.tables = {
            name: table for name, table in self.tables.items() if name in names
        }

    def withdraw(self, name: str, parts: Iterable[str] | None = None) -> None:
        """Drop a table from this version if it exists, or drop only the given partitions."""
        if parts is None:
            self.tables.pop(name, None)
        for part in parts or ():
            del self.parts(name)[part]

    def _small_folders(self, folders: Sequence[str]) -> list[str]:
        """Select folders to compact once over the limit, skipping those larger than all smaller ones combined."""
        if len(folders) <= MAX_FOLDERS_PER_PART:
            return []
        by_size = sorted(
            (StoragePath(self.spark, f"{self.root}/{folder}").size(), folder)
            for folder in folders
        )
        while len(by_size) > MAX_FOLDERS_PER_PART // 2 + 1 and by_size[-1][0] > sum(
            size for size, _ in by_size[:-1]
        ):
            by_size.pop()
        return [folder for _, folder in by_size]

    def _write_parts(
        self,
        name: str,
        rows: DataFrame,
        part: Column,
        sort_by: Sequence[str],
        gather: bool = True,
    ) -> dict[str, str]:
        folder = f"{name}/{uuid4().hex}"
        rows = rows.withColumn(PARTITION_COLUMN, part)
        sorted_df = (
            rows.hint("rebalance", PARTITION_COLUMN) if gather else rows
        ).sortWithinPartitions(PARTITION_COLUMN, *sort_by)
        sorted_df.write.options(**WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        children = StoragePath(self.spark, f"{self.root}/{folder}").names()
        prefix = f"{PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): f"{folder}/{child}"
            for child in children
            if child.startswith(prefix)
        }

    def _record(
        self,
        name: str,
        rows: DataFrame,
        parts: dict[str, list[str]],
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
    ) -> None:
        schema = rows.schema.jsonValue()
        self.tables[name] = {
            "format": file_format,
            "options": options or {},
            "schema": schema,
            "parts": parts,
        }


class TableStore:
    """A versioned group of tables under one root folder. Supports one writer at a time.

    Stores with the same root but a different `track` share data files, so a validated candidate can be
    promoted without copying it.
    """

    def __init__(self, spark: SparkSession, root: str, track: str = "live") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/{VERSIONS_FOLDER}/{track}"

    def current(self) -> Version:
        """Return the latest version, or an empty one if nothing has been committed."""
        # Version numbers are contiguous, so exponential search finds the latest without listing a long history.
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._file(n).exists(),
            )
            - 1
        )
        manifest = json.loads(self._file(number).read_text()) if number else {}
        return Version(self.spark, self.root, number, **manifest)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft, and commit it if the block modifies it and exits without error."""
        base = self.current()
        draft = Draft(
            self.spark,
            self.root,
            base.number + 1,
            copy.deepcopy(base.tables),
            copy.deepcopy(base.notes),
        )
        yield draft
        if (draft.tables, draft.notes) != (base.tables, base.notes):
            self._file(draft.number).create_text(
                json.dumps({"tables": draft.tables, "notes": draft.notes})
            )

    def _file(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self._log}/{number:010d}.json")


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List table data folders that no current version references. Call only while no job is writing to `root`."""
    tracks = StoragePath(spark, f"{root}/{VERSIONS_FOLDER}").names()
    versions = [TableStore(spark, root, track).current() for track in tracks]
    referenced_folders = {
        folder.partition(f"/{PARTITION_COLUMN}=")[0]
        for version in versions
        for name in version.tables
        for folders in version.parts(name).values()
        for folder in folders
    }
    tables = {name for version in versions for name in version.tables}
    all_folders = {
        f"{name}/{folder}"
        for name in tables
        for folder in StoragePath(spark, f"{root}/{name}").names()
    }
    return [f"{root}/{folder}" for folder in sorted(all_folders - referenced_folders)]
