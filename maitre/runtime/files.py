"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.address = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, which is valid from any working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.address)


class OwnedFolder(SharedPath):
    """A new directory created by this process. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for recursive deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, fully qualified paths of the input files of ``df``."""
    return sorted(map(address_of, df.inputFiles()))


def address_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``SharedPath.absolute``."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}:{'//' if host else ''}{host}{unquote(path)}"
