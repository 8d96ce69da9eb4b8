"""Path utilities for the file system configured in the Spark session."""

import json
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, for small metadata operations
    that the DataFrame reader and writer do not support."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether this path exists or, for a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return (
            self._fs.exists(self._path)
            and self._fs.getFileStatus(self._path).isDirectory()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file. Never overwrites an existing file."""
        temp_path = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if self._fs.exists(target._path):
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def new_child(self, prefix: str) -> "OwnPath":
        """Return a unique child path named with ``prefix`` and a random suffix."""
        return OwnPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")


class OwnPath(SharedPath):
    """A path this run generated with :meth:`SharedPath.new_child`. Only these may be deleted."""

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion on application exit. The path must already exist."""
        self._fs.deleteOnExit(self._path)
