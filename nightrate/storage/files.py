"""Read and write small metadata files on any Hadoop file system (local, HDFS, object store)."""

from __future__ import annotations

import json
import uuid
from typing import Any, Self

from pyspark.sql import SparkSession

# Bytes passed to the JVM in a single call take several times their size in the driver's heap.
_CHUNK_SIZE_BYTES = 256 * 1024


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        """Check whether the path is a regular file."""
        return self._fs.getFileStatus(self._root).isFile()

    def names(self) -> list[str]:
        """List non-hidden entries in sorted order; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a file written by `create_json`."""
        stream = self._fs.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a single-line JSON file."""
        self.create_file(name, f"{json.dumps(content)}\n".encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Existing files are never overwritten."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            for offset in range(0, len(content), _CHUNK_SIZE_BYTES):
                stream.write(content[offset : offset + _CHUNK_SIZE_BYTES])
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def new_subfolder(self, prefix: str = "") -> ManagedFolder:
        """Return a handle to a uniquely named subfolder."""
        return ManagedFolder(
            self._fs, self._hadoop_path(self._root, prefix + uuid.uuid4().hex)
        )


class ManagedFolder:
    """A folder owned by this application, which never deletes folders it did not create."""

    def __init__(self, file_system: Any, root: Any) -> None:
        self._fs = file_system
        self._root = root
        self.name = root.getName()
        self.path = file_system.makeQualified(root).toString()

    def create_until_exit(self) -> Self:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
        return self

    def move_out(self, name: str, target: ManagedFolder) -> None:
        """Move a subfolder to `target`, which must not exist yet."""
        if not self._fs.rename(self._root.suffix(f"/{name}"), target._root):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
