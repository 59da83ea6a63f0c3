"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import secrets
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def append_options() -> dict[str, str]:
    """Return writer options for a single write to a previously used output directory."""
    return {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # A unique attempt ID prevents this write from committing files left by a killed job.
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


class Folder:
    """A directory path on a Hadoop file system. The directory need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_entry: str | None = None

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use by other libraries."""
        return self._system.makeQualified(self._locate()).toUri().toASCIIString()

    def has(self, pattern: str = "") -> bool:
        """Return whether the directory exists and contains a match for the name or glob, if given."""
        return bool(self._system.globStatus(self._locate(pattern)))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding hidden entries as Spark does."""
        entries = self._system.listStatus(self._locate()) if self.has() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not _is_hidden(name))

    def count_numbered(self, suffix: str = "") -> int:
        """Count entries numbered consecutively from 0, using binary search to avoid a listing."""

        def is_missing(index: int) -> bool:
            return not self._system.exists(self._locate(f"{index}{suffix}"))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def any_data_file(self) -> str | None:
        """Search recursively, stopping at the first non-hidden file, and return its relative path."""
        return self._file_below("") if self.has() else None

    def touch(self, name: str) -> None:
        """Create an empty file with the given name."""
        self._system.createNewFile(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file under a temporary name and rename it once complete."""
        with self.adding(name) as temp_path:
            with closing(
                self._system.create(self._new_path(temp_path), False)
            ) as stream:
                stream.write(text.encode())

    @contextmanager
    def adding(self, name: str, *, superseding: bool = False) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to the new entry ``name`` on success.

        With ``superseding``, also delete the previous entry this instance added with that flag.
        """
        temp_name = f".{uuid.uuid4().hex}"
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        yield f"{self.path}/{temp_name}"
        if self.has(name) or not self._system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"another writer has made {self.path}/{name}")
        if superseding:
            if self._own_entry is not None:
                self._system.delete(self._locate(self._own_entry), True)
            self._own_entry = name

    @contextmanager
    def work_folder(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        name = uuid.uuid4().hex
        self._system.mkdirs(self._locate(name))
        yield self / name
        self._system.delete(self._locate(name), True)

    def _file_below(self, prefix: str) -> str | None:
        entries = self._system.listStatusIterator(self._locate(prefix))
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if _is_hidden(name):
                continue
            if entry.isFile():
                return prefix + name
            if file_path := self._file_below(f"{prefix}{name}/"):
                return file_path
        return None

    def _locate(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")
