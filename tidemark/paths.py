"""Small-file operations on any file system that Spark can access. This module never deletes anything."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @cached_property
    def hadoop_path(self):
        """The underlying Hadoop ``Path`` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return SharedPath(
            self.spark,
            self.system.makeQualified(self.hadoop_path).getParent().toString(),
        )

    def literal(self) -> str:
        """Return the path with glob characters escaped, because Spark's readers treat every path as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self.system.makeQualified(self.hadoop_path).depth()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries, or an empty list if the folder is missing."""
        statuses = self.system.listStatus(self.hadoop_path) if self.exists() else []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self) -> SharedPath:
        """Create the folder and its parents if they do not exist."""
        self.system.mkdirs(self.hadoop_path)
        return self

    def draft(self) -> SharedPath:
        """Return a unique, hidden sibling path for staging this path's content."""
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: SharedPath) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        if target.exists() or not self.system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(
                f"Could not publish {target}; is another writer at work?"
            )

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        if not self.exists():
            raise FileNotFoundError(f"There is no file {self}.")
        with closing(self.system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = self.draft()
        with closing(self.system.create(temp_path.hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_path.publish_as(self)
