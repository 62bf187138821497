"""Path utilities and marker files for any Hadoop-compatible file system."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches `path`, which may be a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of a file or directory as a naive UTC datetime."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return datetime(1970, 1, 1) + timedelta(
        milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def modified_since(spark: SparkSession, paths: Sequence[str], cutoff: datetime) -> bool:
    """Return whether any data file at or under `paths` was modified after `cutoff`. Reads file metadata only."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return not files.filter(
        files.modificationTime > cutoff.replace(tzinfo=UTC)
    ).isEmpty()


def list_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the files that match the glob `pattern`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


@dataclass(frozen=True)
class Marker:
    """A single-line marker file that records a job's progress."""

    spark: SparkSession
    path: str

    def read(self) -> str:
        """Return the stored line, or an empty string if the marker is missing, empty or partially written."""
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self.path)
        if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
            return ""
        stream = fs.open(hadoop_path)
        try:
            line, newline, _ = bytes(stream.readAllBytes()).partition(b"\n")
        finally:
            stream.close()
        return line.decode() if newline else ""

    def write(self, line: str) -> None:
        """Overwrite the marker with `line`."""
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self.path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def clear(self) -> None:
        """Clear the stored line, if any."""
        if self.read():
            self.write("")

    def run_once(self, step: Callable[[], object], version: str = "done") -> bool:
        """Run `step` unless it has already completed for this input `version`. Return whether it ran."""
        if self.read() == version:
            return False
        self.clear()
        step()
        self.write(version)
        return True


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
