"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parcelyard.filesystem import FileSystem, literal_path

_scope = ContextVar("scratch_scope", default=f"parcelyard-{uuid4().hex}")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-process session may do without: it gets a new local folder, which is removed when the process ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="parcelyard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path. The folder persists unless allocated inside ``temporary_scratch``."""
    return f"{get_scratch_root(spark)}/{_scope.get()}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give the optimizer accurate size stats."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch folders allocated in this context under a temporary folder that is removed on exit."""
    root = get_scratch_root(spark)
    with FileSystem(spark, root).working_folder(root, "parcelyard") as folder:
        token = _scope.set(posixpath.basename(folder))
        try:
            yield
        finally:
            _scope.reset(token)
