"""Small-file I/O on any file system configured in Spark."""

import threading
import uuid

from pyspark.sql import SparkSession

# Some file systems overwrite an existing target on rename, so check and rename under a lock.
_RENAME_LOCK = threading.Lock()


class FilePath:
    """A path on a Hadoop-compatible file system, for metadata too small to need a Spark job."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "FilePath":
        return FilePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list["FilePath"]:
        statuses = self._system.listStatus(self._path)
        return [
            FilePath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def rename(self, name: str) -> None:
        """Rename the file within its parent directory."""
        target = FilePath(self._spark, self._path.getParent().toString()) / name
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {name}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create the file with ``text``, or return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self.exists() and self._system.rename(temp_path, self._path)
        if not self.exists():
            raise OSError(f"could not create {self}")
        return created

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist yet."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
