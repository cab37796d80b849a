"""Store intermediate tables in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelftide.session import is_local
from shelftide.sources.filesystem import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a warehouse subfolder if all executors can access it."""
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.uri.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return warehouse.locate("shelftide-scratch")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the checkpoint folder and return its URI."""
    folder = Folder(spark, _checkpoint_root(spark)).new_subfolder(f"shelftide-{label}")
    created_folders = _scoped_folders.get()
    if created_folders is not None:
        created_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Folders created outside any scope are kept, because a lazy DataFrame may still read them.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once by writing them to a scratch folder as Parquet and reading them back.

    This truncates the lineage and gives Spark accurate size statistics. A later join broadcasts the
    result only if it is small, and otherwise uses a shuffle join, which can split skewed partitions.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
