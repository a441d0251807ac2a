"""File and directory operations on any Hadoop-compatible file system the session can write to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def remove(self) -> None:
        """Delete this path recursively. Use only on temporary directories the caller created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if the target exists."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")
        # If the target directory was created concurrently, Hadoop moved this path inside it, so roll back.
        _, nested_path = (target / path.getName())._resolve()
        if fs.exists(nested_path):
            fs.rename(nested_path, path)
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
