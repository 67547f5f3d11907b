"""Small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SINGLE_WRITER_CONF = "spark.rowrelay.singleWriter"

# Object stores where a rename can overwrite a file created by a concurrent writer.
_NON_ATOMIC_SCHEMES = {"s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss", "cosn", "obs"}
_PUBLISH_LOCK = threading.Lock()


class Files:
    def __init__(self, spark: SparkSession, fs_path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(fs_path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches_any(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def publish(self, path: str, text: str) -> ManagedPath | None:
        """Atomically create a file containing ``text``. Return None if any process has already created the path.

        Object stores can't guarantee this, so they are rejected unless the session enables single-writer mode.
        """
        scheme = self.scheme()
        is_single_writer = (
            self._spark.conf.get(SINGLE_WRITER_CONF, "false").lower() == "true"
        )
        if scheme in _NON_ATOMIC_SCHEMES and not is_single_writer:
            raise ValueError(
                f"commits on {scheme} can overwrite each other; use one process and set {SINGLE_WRITER_CONF}"
            )
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        commit_file = (
            self._link if scheme == "file" and not is_single_writer else self._fs.rename
        )
        with _PUBLISH_LOCK:
            committed = not self._fs.exists(target) and commit_file(temp_path, target)
        self._fs.delete(temp_path, False)
        if not committed and not self._fs.exists(target):
            raise OSError(f"could not create {path}")
        return ManagedPath(self, path) if committed else None

    def _link(self, source, target) -> bool:
        """Create a hard link, returning False if the target exists. A local rename would overwrite it."""
        nio_paths = [
            getattr(self._spark._jvm, "java.io.File")(path.toUri().getPath()).toPath()
            for path in (target, source)
        ]
        try:
            getattr(self._spark._jvm, "java.nio.file.Files").createLink(*nio_paths)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            return False
        return True

    def new_folder(self, parent: str, prefix: str) -> ManagedPath:
        return ManagedPath(self, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    @contextmanager
    def whole_folder(self, path: str) -> Iterator[str]:
        """Yield a hidden staging directory that is renamed to ``path`` on success and deleted on failure."""
        target = self._path(self.qualified(path))
        if self._fs.exists(target):
            raise FileExistsError(f"{path} exists already")
        staging_dir = self.new_folder(target.getParent().toString(), ".draft")
        try:
            yield f"{staging_dir.path}/data"
            if self._fs.exists(target) or not self._fs.rename(
                self._path(f"{staging_dir.path}/data"), target
            ):
                raise OSError(f"could not create {path}")
        finally:
            staging_dir.remove()


class ManagedPath:
    """A file or directory created by this run. These are the only paths the library deletes."""

    def __init__(self, files: Files, path: str):
        self.path = path
        self._fs = files._fs
        self._location = files._path(path)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
