"""Materialize intermediate results on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder, escape_glob
from tillhouse.sources.frames import PARQUET_CODEC, create_local_dataframe


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid4().hex}"


class ScratchFolder(Folder):
    """A uniquely named temporary folder under the checkpoint directory or ``parent``.

    It is deleted when its ``with`` block exits, or otherwise when the application ends. These
    are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: Folder | None = None):
        path = (
            parent.child(f"_scratch-{uuid4().hex}")
            if parent
            else new_scratch_path(spark, "scratch")
        )
        super().__init__(spark, path)
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read it back with truncated lineage and known size."""
        path = self.child(uuid4().hex)
        rows.write.parquet(path, compression=PARQUET_CODEC)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def keep_pages(
        self, rows: Iterable[Sequence], schema: str, page_size: int
    ) -> DataFrame:
        """Materialize driver-side rows, such as a file listing, buffering one page at a time."""
        self.create(name := uuid4().hex)
        for page in batched(rows, page_size):
            writer = create_local_dataframe(self.spark, page, schema).coalesce(1).write
            writer.mode("append").parquet(self.child(name))
        return self.spark.read.schema(schema).parquet(escape_glob(self.child(name)))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._at(""))
        self._fs.delete(self._at(""), True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with `ScratchFolder.keep` so it stays readable after the job returns."""
    return ScratchFolder(rows.sparkSession).keep(rows)
