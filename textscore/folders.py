"""Utilities for Hadoop-compatible file systems and shared scratch space.

Existing data is never overwritten or deleted. New content is written to a hidden staging path and renamed into place,
so readers never see partial writes. Like Spark's streaming checkpoints, this requires atomic renames.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop path wrapper with the file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._locate(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._locate(child.path)
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> Self:
        """Create the folder if the path does not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this path."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the folder."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file in the folder."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in the folder."""
        with self.publishing(name) as staging_path, closing(
            self._files.create(staging_path._location, False)
        ) as stream:
            stream.write(content)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Self]:
        """Yield a staging path that is renamed to ``name`` on success and deleted on failure."""
        with self.drafting() as staging_path:
            yield staging_path
            if not staging_path.move_to(self / name):
                raise FileExistsError(
                    f"Could not publish {self.path}/{name}; has another job written it?"
                )

    @contextmanager
    def drafting(self) -> Iterator[Self]:
        """Yield a new hidden staging path that is deleted on exit unless the caller has moved it."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(staging_path._location, True)

    def move_to(self, target: Self) -> bool:
        """Atomically rename this path to ``target`` and return whether it was moved.

        If ``target`` already exists or a concurrent writer creates it first, both paths are left unchanged.
        """
        if target.exists():
            return False
        self._files.mkdirs(target._location.getParent())
        if (
            not self._files.rename(self._location, target._location)
            and not target.exists()
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
        # If a concurrent writer created the target after the check, Hadoop moved this folder inside it. Roll back.
        if (nested_path := target / self._location.getName()).exists():
            self._files.rename(nested_path._location, self._location)
        return not self.exists()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which all executors can reach. It goes when the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        root = tempfile.gettempdir()
    folder = (Folder(spark, root) / f"textscore-{uuid.uuid4().hex}").create()
    folder._files.deleteOnExit(folder._location)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage, so later passes avoid recomputation, can prune columns, and tolerate executor loss.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder for temporary output if ``path`` is None."""
    return create_scratch_folder(spark) if path is None else Folder(spark, path)
