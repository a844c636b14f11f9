"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

_made_by_this_run: set[str] = set()


class HadoopFileSystem:
    """A Hadoop FileSystem API wrapper that uses the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as shown in Spark listings."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def total_bytes(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint that changes when ``path`` is replaced; empty if it is missing."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return ""
        status = fs.getFileStatus(hadoop_path)
        return f"{status.getPath().toString()} {status.getModificationTime()} {status.getLen()}"

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of immediate subfolders; empty if ``path`` doesn't exist."""
        fs, hadoop_path = self._locate(path)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def take_next_number(self, path: str) -> int:
        """Allocate the next sequence number, starting at 1.

        Each number is recorded as an empty subfolder, so the sequence persists across sessions.
        """
        next_number = max(map(int, self.subfolders(path)), default=0) + 1
        self.make_folder(f"{path}/{next_number}")
        return next_number

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, path: str) -> None:
        """Create a new folder and mark it as owned by this run, so ``discard`` can delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        _made_by_this_run.add(path)

    def discard(self, path: str) -> None:
        """Delete a folder that this run created with ``claim``. No-op for any other path."""
        if path in _made_by_this_run:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            _made_by_this_run.discard(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted recursively when the application exits."""
        self.claim(path)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not publish {path}")
