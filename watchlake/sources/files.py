"""Folder listings and marker files on any Hadoop-compatible file system (HDFS, S3, local)."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """File system metadata operations that the DataFrame API lacks. Not used for row data."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files at or under a path or glob, or 0 if none."""
        fs, hadoop_path = self.resolve(path)
        matches = fs.globStatus(hadoop_path) or []
        return sum(
            fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the folders directly under `path`, or [] if it is missing."""
        fs, hadoop_path = self.resolve(path)
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(hadoop_path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target path must not already exist."""
        fs, source_path = self.resolve(source)
        target_path = self._hadoop_path(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, returning an empty string if it is missing."""
        fs, hadoop_path = self.resolve(path)
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        fs, hadoop_path = self.resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Create a small file by renaming a temporary one, so partial writes are never visible."""
        temp_path = f"{path}.draft"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def resolve(self, path: str) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
