"""Folder operations for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations needed to publish a table.

    A folder is published by creating an empty marker file in it. This is atomic on both HDFS and
    object stores, and avoids renaming or copying data.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def suffixes(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix removed."""
        file_system, path = self.resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder."""
        file_system, path = (self / name).resolve()
        file_system.create(path, True).close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Create or overwrite a small JSON metadata file in this folder."""
        file_system, path = (self / name).resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(json.dumps(metadata).encode())

    def read_note(self, name: str) -> dict | None:
        """Read a metadata file written by ``write_note``, or return ``None`` if it is missing."""
        file_system, path = (self / name).resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def file_status(self) -> dict:
        """Return the size and modification time of the file at this path."""
        file_system, path = self.resolve()
        status = file_system.getFileStatus(path)
        return {"bytes": status.getLen(), "modified_at": status.getModificationTime()}

    def publish(self) -> None:
        """Mark the contents as complete by writing the publish marker."""
        self.mark(_PUBLISHED_MARKER)

    def is_published(self) -> bool:
        """Return whether the publish marker exists."""
        return (self / _PUBLISHED_MARKER).exists()


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chaintally-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def unique_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the shared folder."""
    return shared_folder(spark) / f"chaintally-{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's root output folder, or a new unique one if ``output_dir`` is ``None``."""
    return (
        unique_folder(spark, "output")
        if output_dir is None
        else Folder(spark, str(output_dir))
    )
