"""File utilities for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Paths written by this process that `retire` has not yet cleaned up.
_made_in_this_run: set[str] = set()


def new_write_id() -> str:
    """Generate a unique write ID that sorts chronologically."""
    return f"w{time.time_ns() // 1000:x}{uuid.uuid4().hex[:12]}"


class Directory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._to_paths = getattr(
            spark._jvm, "org.apache.hadoop.util.StringUtils"
        ).stringToPath
        self._split = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").split
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, directory: str = "", prefix: str = "") -> list[str]:
        """List sorted entry names starting with `prefix`, or `[]` if the directory is missing."""
        parent = self._at(directory)
        try:
            names = self._listing(parent, parent) if self._fs.exists(parent) else []
        except Py4JJavaError:
            if self._fs.exists(parent):
                raise
            names = []
        return [name for name in names if name.startswith(prefix)]

    def children(self, directory: str, subdirs: Sequence[str]) -> list[str]:
        """List the entries of the given subdirectories as sorted `subdir/name` paths."""
        joined_paths = "\0".join(f"{self.path}/{directory}/{name}" for name in subdirs)
        return self._listing(
            self._at(directory), self._to_paths(self._split(joined_paths, "\0"))
        )

    def _listing(self, base_path, directories) -> list[str]:
        # Fetch all paths as one "{a,b}" string to avoid several JVM calls per path.
        listing = self._as_text(self._paths_of(self._fs.listStatus(directories)))[1:-1]
        return sorted(f",{listing}".split(f",{base_path}/")[1:])

    def read_text(self, name: str, absent: str | None = None) -> str:
        """Read a small UTF-8 file. If it is missing, return `absent` when given, or else raise."""
        try:
            stream = self._fs.open(self._at(name))
        except Py4JJavaError:
            if absent is None or self.exists(name):
                raise
            return absent
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target exists."""
        target_path = self._at(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._at(source), target_path
        ):
            raise FileExistsError(f"another writer has created {self.path}/{target}")

    def move(self, source: str, target: str) -> None:
        """Like `rename`, but a no-op if another process has already moved the source."""
        try:
            if self.exists(source):
                self.rename(source, target)
        except (FileExistsError, Py4JJavaError):
            if self.exists(source):
                raise

    def move_contents(self, source: str, target: str = "", skip: str = "") -> None:
        """Move the contents of `source` into `target`, merging subdirectories recursively."""
        existing_names = set(self.names(target))
        for name in self.names(source):
            source_path = f"{source}/{name}"
            target_path = f"{target}/{name}"
            if name in existing_names:
                self.move_contents(source_path, target_path)
            elif name != skip:
                self.move(source_path, target_path)

    def claim(self, *names: str) -> None:
        """Register paths as created by this run, allowing `retire` to delete them."""
        _made_in_this_run.update(f"{self.path}/{name}" for name in names)

    def retire(self, name: str, write_id: str) -> None:
        """Delete a path registered by `claim`, or else archive it in the hidden `_replaced` dir."""
        if f"{self.path}/{name}" in _made_in_this_run:
            self.remove(name)
            _made_in_this_run.discard(f"{self.path}/{name}")
        else:
            self.move(name, f"_replaced/{write_id}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Callers must only pass paths they created in this run."""
        self._fs.delete(self._at(name), True)
