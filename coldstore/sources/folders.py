"""Path utilities for Hadoop-compatible file systems, and shared scratch directories."""

import secrets
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from copy import copy

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Subdirectories created by this run's writes. `erase_own` never deletes anything else.
_OWN_FOLDERS: set[tuple[str, str]] = set()


class Location:
    """A path together with its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_children(self) -> bool:
        """Return whether this directory exists and is non-empty."""
        return self.exists() and self._files.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def children(self) -> list["Location"]:
        """Return this directory's entries, sorted by name."""
        return [self / name for name in self.names()]

    def read_text(self) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._files.createNewFile(self._path)

    def new_subfolder(self) -> "Location":
        """Create a uniquely named subdirectory. Names sort by creation time."""
        subdir = self / f"{time.time_ns()}-{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir

    def session_folder(self) -> "Location":
        """Create a subdirectory that is deleted when the Spark application exits."""
        subdir = self.new_subfolder()
        self._files.deleteOnExit(subdir._path)
        return subdir

    @contextmanager
    def work_folder(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted only if the block succeeds."""
        subdir = self.new_subfolder()
        yield subdir
        self._files.delete(subdir._path, True)

    @contextmanager
    def owning_new_subfolders(self) -> Iterator[None]:
        """Track subdirectories created during the block so that `erase_own` can delete them."""
        existing_names = set(self.names())
        parent = str(self)
        yield
        _OWN_FOLDERS.update(
            (parent, name) for name in set(self.names()) - existing_names
        )

    def erase_own(self, name: str) -> bool:
        """Delete a subdirectory if this run created it, and return whether it was deleted."""
        if (str(self), name) not in _OWN_FOLDERS:
            return False
        _OWN_FOLDERS.remove((str(self), name))
        return self._files.delete((self / name)._path, True)

    @contextmanager
    def flagged(self, name: str) -> Iterator[None]:
        """Create a new marker file that is deleted only if the block succeeds."""
        marker = self / name
        marker.write_text("")
        yield
        self._files.delete(marker._path, False)


def create_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with a random attempt ID, to avoid committing a killed application's output.

    Hadoop stages completed task output under `_temporary/<attempt>` and commits everything there.
    Spark's attempt ID is always 0, so a rerun would otherwise commit the failed run's rows too.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(str(Location(spark, configured_dir))):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldstore-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared scratch directory that is deleted when the application exits."""
    return str(Location(spark, get_checkpoint_folder(spark)).session_folder())
