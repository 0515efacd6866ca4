"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips files over a week older than the newest one, but copied files
# often keep their original modification time.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._class("Path")
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _class(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a staging file and renaming it."""
        folder, name = path.rsplit("/", 1)
        staging_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(staging_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was created by another writer")

    def put(self, source: str, target: str) -> None:
        """Move a file to ``target`` in a single rename, overwriting any existing file."""
        options = self._gateway.new_array(self._class("Options$Rename"), 1)
        options[0] = self._class("Options$Rename").OVERWRITE
        rename = self._class("FileUtil").rename
        rename(self._hadoop, self._path(source), self._path(target), options)

    def copy(self, source: str, target: str) -> None:
        copy_args = self._hadoop, self._path(source), self._hadoop, self._path(target)
        self._class("FileUtil").copy(*copy_args, False, False, self._hadoop.getConf())

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move_into(self, source: str, folder: str, name: str) -> None:
        """Move a file or directory to ``folder/name``, creating ``folder`` if needed."""
        self.make_folder(folder)
        self.rename(source, f"{folder}/{name}")

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_ms, -1)

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)


def make_staging_path(path: str) -> str:
    """Return a unique sibling of ``path``, prefixed with an underscore so that Spark ignores it."""
    folder, separator, _ = path.rpartition("/")
    return f"{folder}{separator}_draft-{uuid.uuid4().hex}"


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet atomically. Skip the write if ``path`` exists, so retries are idempotent."""
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        staging_path = make_staging_path(path)
        df.write.partitionBy(*partition_by).parquet(staging_path)
        fs.rename(staging_path, path)
