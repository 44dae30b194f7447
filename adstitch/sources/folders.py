"""Hadoop file system paths and working directories in the cluster's shared storage."""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from adstitch.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.getFileStatus(path).isFile()

    def numbered_files(self, suffix: str) -> list[int]:
        """Return the number of each `<number><suffix>` file, or an empty list if the directory is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        # Fetch the listing as a single string to avoid one Py4J round trip per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return [
            int(number)
            for number in re.findall(rf"/([0-9]+){re.escape(suffix)}[,}}]", listing)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: Location) -> None:
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> OwnedLocation:
        """Create this file atomically. Fails if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{unique_suffix()}.draft")
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return OwnedLocation(self.spark, self.path)

    def new_folder(self, prefix: str) -> OwnedLocation:
        """Return a uniquely named location under this directory."""
        return OwnedLocation(self.spark, f"{self.path}/{prefix}-{unique_suffix()}")


class OwnedLocation(Location):
    """A file or directory created by this process. The library never deletes any other path."""

    def delete(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def delete_at_exit(self) -> None:
        fs, path = self._hadoop()

        def delete_if_jvm_alive() -> None:
            with suppress(Py4JError, OSError):
                fs.delete(path, True)

        atexit.register(delete_if_jvm_alive)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Location(spark, path)
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="adstitch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return Location(spark, sc.getCheckpointDir())


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the directory for a job's tables: `output_dir`, or a new persistent directory in shared storage."""
    folder = (
        Location(spark, output_dir)
        if output_dir
        else get_shared_folder(spark).new_folder("job")
    )
    logging.getLogger(__name__).info("The job's tables are in %s", folder.path)
    return folder
