"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return len(self._files.globStatus(self._path) or []) > 0

    def store_and_path(self) -> tuple[str, str]:
        """Return the bucket or file system URI, such as ``s3a://logs``, and the path within it."""
        uri = self._files.makeQualified(self._path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: HadoopPath) -> bool:
        """Rename this path to ``target`` unless it already exists. Return True on success."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_into(self, target: HadoopPath) -> None:
        """Recursively move this directory's contents into ``target``. The move is resumable."""
        for status in self._files.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            source, destination = (
                HadoopPath(self._spark, f"{parent.path}/{name}")
                for parent in (self, target)
            )
            if source.rename_to(destination):
                continue
            if not status.isDirectory():
                raise OSError(f"cannot move {source.path} to {destination.path}")
            source.move_into(destination)

    def delete_on_exit(self) -> None:
        """Create this directory and delete it on application exit. Use only for new directories."""
        self.make_folder()
        self._files.deleteOnExit(self._path)
