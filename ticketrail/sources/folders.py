"""Directory operations on the file system Spark writes to: HDFS, an object store or local disk."""

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. Use `folder / "name"` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def mark(self, name: str) -> None:
        """Create an empty completion marker file in the directory."""
        file_system, path = (self / name)._resolve()
        file_system.createNewFile(path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child entry. Raise `OSError` if the target already exists or the rename fails."""
        file_system, path = (self / name)._resolve()
        target = self / new_name
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_uri = self.uri().rstrip("/") + "/"
        other_uri = other.uri().rstrip("/") + "/"
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def unique_child(self, prefix: str) -> "Folder":
        """Return a uniquely named child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def create_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        child = OwnFolder(self.spark, self.unique_child(prefix).path)
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        return child

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def fingerprint(self) -> tuple[str, int | None]:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Only metadata is read."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return (
            self.uri(),
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0],
        )

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A directory created by `Folder.create_child` in this run. The library only deletes directories of this type."""

    def own_child(self, name: str) -> "OwnFolder":
        """Return a child path, which is also owned by this run."""
        return OwnFolder(self.spark, (self / name).path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def discard_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
