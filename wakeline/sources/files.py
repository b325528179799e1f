"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are relative to it, and no method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create this directory, or the named subdirectory, if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._resolve(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob pattern."""
        statuses = self._files.globStatus(self._resolve(pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as a single "{path,path}" string to avoid two JVM calls per entry.
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{serialized_paths[1:-1]}".split(f",{self.path}/")[1:])

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def modified_millis(self, name: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._resolve(name)).getModificationTime()

    def set_modified_millis(self, name: str, millis: int) -> None:
        """Set the modification time."""
        self._files.setTimes(self._resolve(name), millis, -1)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        self.create(new_name.rpartition("/")[0])
        if self.exists(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(
                f"could not publish {self / new_name}; is another writer at work?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging directory name and, on success, commit the directory to ``name`` with a single rename."""
        staging_dir = f"draft-{uuid.uuid4().hex}"
        yield staging_dir
        self.move(staging_dir, name)

    def _resolve(self, name: str):
        return self._path_type(self / name)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a descriptor set or a job specification."""
    parent_dir, separator, name = path.rpartition("/")
    return Folder(spark, parent_dir + separator or ".").read_bytes(name)
