"""File and folder operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
from urllib.parse import unquote

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Location:
    """A file or folder, given as a plain path or a URI such as hdfs://... or s3a://..."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()
        self.path = str(path).rstrip("/")
        self._path = self._hadoop.fs.Path(self.path)
        fs = self._path.getFileSystem(self._conf)
        # On local disks Hadoop adds checksum files, which would go stale when a result is edited by hand.
        adds_checksums = is_instance_of(
            spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._system = fs.getRawFileSystem() if adds_checksums else fs

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as Spark reports for its input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(
            self._path, self._hadoop.fs.GlobFilter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names(pattern)`, or None. Sorts in the JVM to avoid a Py4J call per entry."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        sorted_entries = self._system.globStatus(
            self._hadoop.fs.Path(f"{escaped_path}/{pattern}")
        )
        return (
            sorted_entries[len(sorted_entries) - 1].getPath().getName()
            if sorted_entries
            else None
        )

    def holds(self, other: "Location") -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri().rstrip('/')}/")

    def fingerprint(self) -> str:
        """Return a change-detection fingerprint of the URI, file count, total size and modification time."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.uri()}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def copy_over(self, target: "Location") -> None:
        """Copy this file to `target`, overwriting any existing file."""
        self._hadoop.fs.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            True,
            self._conf,
        )

    def make_scratch_folder(self) -> "ScratchFolder":
        """Create this folder and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(self.path)
        folder = ScratchFolder(self._spark, self.path)
        folder.remove_on_exit()
        return folder


class ScratchFolder(Location):
    """A temporary folder created by this application, and the only kind of folder it ever deletes."""

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
