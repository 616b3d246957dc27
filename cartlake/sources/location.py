"""Path operations on any storage that Spark supports: local disks, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._target = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._storage = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._target.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self._spark,
            self._storage.makeQualified(self._target).getParent().toString(),
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._storage.exists(self._target)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._storage.getFileStatus(self._target).isFile()

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri, other_uri = (
            f"{loc._storage.makeQualified(loc._target).toString()}/"
            for loc in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def names(self, pattern: str = "*") -> list[str]:
        """List the relative paths under this folder that match a glob pattern. A missing folder gives an empty list."""
        if not self.exists():
            return []
        statuses = (
            self._storage.listStatus(self._target)
            if pattern == "*"
            else self._glob(pattern)
        )
        # Fetch all paths as a single string, since every Py4J call is a socket round trip.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        prefix = self._storage.makeQualified(self._target).toString().rstrip("/")
        return sorted(f",{listing}".split(f",{prefix}/")[1:])

    def count(self, pattern: str) -> int:
        """Count the files and folders directly inside this folder that match the glob pattern."""
        return len(self._glob(pattern) or ())

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._storage.getContentSummary(self._target).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._storage.open(self._target)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        _create_file(self._storage, self._target, content)

    def can_concatenate(self) -> bool:
        """Return whether the file system supports concatenation, as HDFS and the local file system do."""
        return self._unchecked_storage().hasPathCapability(
            self._target, "fs.capability.paths.concat"
        )

    def concatenate(self, header: bytes, folder: Location) -> None:
        """Create this file by concatenating `header` and a staging folder's part files, which may be removed."""
        fs = self._unchecked_storage()
        merged_file = folder / "joined"
        _create_file(fs, (folder / "body-")._target, header)
        for name in folder.names("part-*"):
            # HDFS concat rejects empty source files.
            if (folder / name).size():
                (folder / name).move_to(folder / f"body-{name}")
        _create_file(fs, merged_file._target, b"")
        fs.concat(
            merged_file._target,
            self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
                folder._glob("body-*")
            ),
        )
        merged_file.move_to(self)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._storage.create(self._target, False).close()

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit, failing if it already exists."""
        if self.exists() or not self._storage.mkdirs(self._target):
            raise FileExistsError(f"Cannot create a new folder at {self.path}")
        self._storage.deleteOnExit(self._target)

    def move_to(self, destination: Location) -> None:
        """Rename this location to `destination`, which must not already exist."""
        self._storage.mkdirs(destination.parent._target)
        if destination.exists() or not self._storage.rename(
            self._target, destination._target
        ):
            raise OSError(f"Cannot move {self.path} to {destination.path}")

    def remove(self) -> None:
        """Delete this location recursively. Callers must only delete paths they created in the same run."""
        self._storage.delete(self._target, True)

    def _glob(self, pattern: str):
        return self._storage.globStatus((self / pattern)._target)

    def _unchecked_storage(self):
        """Return the file system, bypassing the checksum files that Hadoop maintains for local paths."""
        is_local = self._storage.getUri().getScheme() == "file"
        return self._storage.getRawFileSystem() if is_local else self._storage

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


def _create_file(fs, path, content: bytes) -> None:
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
