"""A path on any Hadoop-compatible file system, with the file operations that jobs need."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.errors import MissingInputError
from sunledger.settings import get_default_task_count
from sunledger.tasks.files import LISTING_SCHEMA, list_folders, move_data_files


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system, which both Arrow and Hadoop can access."""
        return self.path.startswith("file:")

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size_bytes(self) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_micros(self) -> int:
        return 1000 * self._fs.getFileStatus(self._path).getModificationTime()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self, description: str) -> Location:
        if not self.exists():
            raise MissingInputError(f"{description} not found at {self.path}")
        return self

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is missing. Use only on small directories."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def any_data_file(self) -> list[str] | None:
        """Return the relative path segments of any non-hidden file, or None. Avoids fully listing large directories."""
        entries = self._fs.listStatusIterator(self._path) if self.exists() else None
        while entries and entries.hasNext():
            entry = entries.next()
            if (name := entry.getPath().getName()).startswith(("_", ".")):
                continue
            if (
                child_segments := (
                    [] if entry.isFile() else (self / name).any_data_file()
                )
            ) is not None:
                return [name, *child_segments]
        return None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_data_files_into(
        self, target: Location, depth: int, in_tasks: bool = False
    ) -> None:
        """Move data files ``depth`` directories deep to the same relative paths in ``target``, keeping existing files.

        ``in_tasks`` runs the moves on the executors. Use it for a single level of many directories on a
        mounted file system.
        """
        target.make_folder()
        if in_tasks:
            self._merge_in_tasks(target)
        else:
            self._merge(self._path, target._path, depth)

    def _merge_in_tasks(self, target: Location) -> None:
        schema = from_arrow_schema(LISTING_SCHEMA)
        root_df = (
            self.spark.range(1, numPartitions=1)
            .select(lit(""), lit(True), "id", "id")
            .toDF(*schema.names)
        )
        entries = root_df.mapInArrow(partial(list_folders, self.uri, False), schema)
        directories = entries.where(
            col("is_folder") & ~col("file_path").rlike(r"\A[_.]")
        )
        repartitioned = directories.repartition(
            get_default_task_count(self.spark), "file_path"
        )
        moved = repartitioned.mapInArrow(
            partial(move_data_files, self.uri, target.uri), schema
        )
        moved.write.format("noop").mode("append").save()

    def _merge(self, source: object, target: object, depth: int) -> None:
        for entry in self._fs.listStatus(source):
            source_path = entry.getPath()
            if (name := source_path.getName()).startswith(("_", ".")):
                continue
            target_path = target.suffix(f"/{name}")
            if depth and self._fs.exists(target_path):
                self._merge(source_path, target_path, depth - 1)
            elif not self._fs.rename(source_path, target_path):
                raise OSError(
                    f"could not move {source_path.toString()} to {target_path.toString()}"
                )

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on paths that the caller created in this run."""
        self._fs.deleteOnExit(self._path)
