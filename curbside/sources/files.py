"""File operations missing from the DataFrame API, for any file system the session can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark import SparkContext


class HadoopFileSystem:
    """Lists folders and handles small text files through the session's Hadoop configuration."""

    def __init__(self, sc: SparkContext):
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at the location."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names_in(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
        fs, path = self._resolve(folder)
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def walk(self, folder: str) -> Iterator[tuple[tuple[str, ...], str]]:
        """Recursively yield the relative path segments and full location of every file, including hidden files."""
        fs, path = self._resolve(folder)
        for status in fs.listStatus(path):
            location = status.getPath().toString()
            files = self.walk(location) if status.isDirectory() else [((), location)]
            yield from (
                ((location.rpartition("/")[2], *segments), file_location)
                for segments, file_location in files
            )

    def size(self, location: str) -> int:
        """Return the total size of a file or folder in bytes."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def uri(self, location: str) -> str:
        """Convert a fully qualified location to the URI that Spark scans report."""
        return self._path(location).toUri().toString()

    def first_line(self, location: str) -> str:
        """Read only the first line of a UTF-8 file, decompressing it if needed."""
        fs, path = self._resolve(location)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        ).getCodec(path)
        stream = (
            fs.open(path) if codec is None else codec.createInputStream(fs.open(path))
        )
        with closing(
            self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
        ) as reader:
            return reader.readLine() or ""

    def create(self, location: str, content: str | bytes) -> None:
        """Create a small file atomically. Raise FileExistsError if the path already exists."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(location)

    def new_folder(self, parent: str) -> "OwnFolder":
        """Create a uniquely named folder inside `parent`."""
        fs, path = self._resolve(f"{parent}/curbside-{uuid.uuid4().hex}")
        fs.mkdirs(path)
        return OwnFolder(fs, path)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path


class OwnFolder:
    """A folder created by the current run. A run may only delete folders that it created."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path
        self.location: str = path.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)
