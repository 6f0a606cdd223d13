"""Lightweight file operations on any file system that Spark supports. No operation deletes files."""

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the session's Hadoop FileSystem API, intended for listings and manifests rather than data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isDirectory(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._open(folder)
        if not fs.isDirectory(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, target: str) -> None:
        fs, hadoop_path = self._open(path)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not rename {path} to {target}.")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
