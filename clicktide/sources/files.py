"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible store."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return Hadoop's Path class and configuration, cached to avoid hundreds of JVM calls per batch."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class Location:
    """A file or directory on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> "Location":
        parent, separator, _ = self.path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}{name}")

    @cached_property
    def _handles(self) -> tuple:
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path

    def exists(self) -> bool:
        fs, path = self._handles
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._handles
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def file_names(self) -> Iterator[str]:
        """Lazily yield the names of all files in this directory and its subdirectories."""
        fs, path = self._handles
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                yield files.next().getPath().getName()

    def make_folder(self) -> "Location":
        fs, path = self._handles
        fs.mkdirs(path)
        return self

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._handles
        fs.create(path, False).close()

    def move_to(self, target: "Location") -> None:
        """Move this directory with a single rename. Fails if the target already exists."""
        fs, path = self._handles
        # If the target is created concurrently, Hadoop moves the source *into* it, hence the check afterwards.
        moved = not target.exists() and fs.rename(path, target._handles[1])
        if not moved or (target / path.getName()).exists():
            raise FileExistsError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created in this run."""
        fs, path = self._handles
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only on directories the caller created in this run."""
        fs, path = self._handles
        fs.deleteOnExit(path)


@contextmanager
def pending_beside(neighbour: Location) -> Iterator[Location]:
    """Yield a new hidden staging directory next to ``neighbour``, and delete it if the block raises."""
    staging_dir = neighbour.sibling(f"_pending-{uuid4().hex}").make_folder()
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise


@contextmanager
def appearing_at_once(target: Location) -> Iterator[Location]:
    """Yield a new hidden staging directory, and rename it to ``target`` if the block succeeds.

    Spark's readers skip names that start with an underscore, so the files become visible atomically.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    with pending_beside(target) as staging_dir:
        yield staging_dir
        staging_dir.move_to(target)
