"""File stream readers and file system operations that Spark's readers and writers lack."""

from copy import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Split a large backlog into micro-batches of this size, so a failure reprocesses only one batch.
MAX_BATCH_BYTES = 256 * 2**30


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age, in bounded micro-batches."""
    # By default Spark would ignore a file that is added with a week-old modification time.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


class SharedPath:
    """A path accessed through the Hadoop file system that Spark resolves for it."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._text = f"{self}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path())

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path())

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus((self / pattern)._path())
        if not statuses:
            return []
        # Fetch all paths as one string, since a Py4J call per path takes seconds on large listings.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path()):
            raise OSError(f"Could not create {self}")

    def rename(self, target: "SharedPath") -> None:
        """Move this directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path(), target._path()):
            raise OSError(f"Could not rename {self} to {target}")

    def delete(self) -> None:
        """Delete this directory recursively."""
        if not self._files.delete(self._path(), True):
            raise OSError(f"Could not delete {self}")

    def _path(self) -> JavaObject:
        return self._path_class(self._text)
