"""Table directories, accessed with the same file systems and credentials as Spark's own writes."""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory that may not exist yet. Meant for a table's top-level entries, not its data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _resolve(self):
        hadoop_path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names matching a glob; empty if the directory is missing."""
        fs, glob_path = (self / pattern)._resolve()
        statuses = fs.globStatus(glob_path)
        if statuses is None:
            return []
        # Fetch the paths as a single string, since each JVM call costs a Py4J round trip.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def last_number(self) -> int:
        """Return the highest file number, or 0 if there is none.

        Files must be numbered consecutively from 1. Uses exponential search to avoid a listing.
        """

        def is_missing(number: int) -> bool:
            return not (self / str(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def touch(self, name: str) -> None:
        """Create an empty file in this directory. This is atomic on every file system."""
        fs, hadoop_path = (self / name)._resolve()
        fs.create(hadoop_path).close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory. ``name`` must not exist yet."""
        fs, temp_path = (self / f".draft-{uuid4().hex}")._resolve()
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise FileExistsError(f"Could not create {name} in {self.path}")

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        fs, hadoop_path = self._resolve()
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def subfolder_until_exit(self, prefix: str) -> "Folder":
        """Create a temporary subdirectory with a fully qualified URI, deleted on JVM exit."""
        subfolder = Folder(self.spark, self.uri) / f"{prefix}-{uuid4().hex}"
        fs, hadoop_path = subfolder._resolve()
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return subfolder

    @contextmanager
    def subfolder_until_done(self, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        subfolder = self / f"{prefix}-{uuid4().hex}"
        fs, hadoop_path = subfolder._resolve()
        fs.mkdirs(hadoop_path)
        yield subfolder
        fs.delete(hadoop_path, True)
