"""File utilities built on the Hadoop FileSystem API, so they work on any storage the cluster can read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import reduce
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._storage.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def files(self) -> DataFrame:
        """List the `path` and `depth` of every file at or under this path, including hidden files.

        The listing is converted to a DataFrame in the JVM, without passing through Python.
        """
        levels = [self._spark.sql("SELECT '' AS path, 0 AS depth LIMIT 0")]
        pattern = self._path
        while statuses := self._storage.globStatus(pattern):
            levels.append(
                self._paths_of(statuses).selectExpr(
                    "value AS path", f"{len(levels) - 1} AS depth"
                )
            )
            pattern = self._new_path(pattern, "*")
        all_paths = reduce(DataFrame.union, levels)
        parent_dirs = all_paths.selectExpr(
            "regexp_replace(path, '/[^/]*$', '') AS path"
        ).distinct()
        return all_paths.join(parent_dirs, "path", "left_anti")

    def fingerprint(self) -> str:
        """Hash the path, length and modification time of this file, or of every file under this directory."""
        status = self._storage.getFileStatus(self._path)
        metadata = [
            self._path.toString(),
            status.getLen(),
            status.getModificationTime(),
        ]
        if status.isDirectory():
            files = self._spark.read.load(
                self._path.toString(), "binaryFile", recursiveFileLookup=True
            )
            metadata += files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
            # Include the file count because the scan skips empty and hidden files.
            metadata.append(self._storage.getContentSummary(self._path).getFileCount())
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:32]

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._storage.open(self._path)) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def create_text(self, text: str) -> None:
        """Create a small file atomically by renaming a temporary file. Fails if the file exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid4().hex}")
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._storage.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def folder_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the `with` block exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._storage.delete(temp_dir, True)

    def _paths_of(self, statuses: JavaObject) -> DataFrame:
        apache = self._jvm.org.apache
        collections4 = apache.commons.collections4
        paths = collections4.IteratorUtils.getIterator(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        path_strings = collections4.CollectionUtils.collect(
            paths, collections4.TransformerUtils.stringValueTransformer()
        )
        java_dataset = self._spark._jsparkSession.createDataset(
            path_strings, apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(java_dataset.toDF(), self._spark)

    def _new_folder(self, prefix: str) -> JavaObject:
        directory = self._storage.makeQualified(
            self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        )
        self._storage.mkdirs(directory)
        return directory
