"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import is_local, run_concurrently, session_settings
from cartlake.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# By default, shuffle files stay on executor disks until garbage collection finds them unreferenced.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, setting it on the SparkContext if needed.

    Only a local session may leave it unset. It then uses a temporary folder that is deleted on application exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = _create_folder(spark, tempfile.gettempdir(), "session")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint root that is deleted on application exit."""
    return _create_folder(spark, get_checkpoint_root(spark), purpose)


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = Location(spark, parent) / f"cartlake-{purpose}-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path


def materialize(rows: DataFrame, *more_rows: DataFrame) -> DataFrame:
    """Write `rows`, then `more_rows`, to one scratch table and return it for reuse by downstream steps.

    Readers benefit from column pruning, and Spark has accurate size statistics when planning joins.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    for df in (rows, *more_rows):
        df.write.mode("append").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_TABLES[table] = path
    return table


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_in_turn(*parts: DataFrame) -> DataFrame:
    """Materialize large DataFrames into one table sequentially, cleaning up shuffle files after each."""
    with session_settings(parts[0].sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(*parts)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. Call only after all their readers have finished."""
    for table in tables:
        Location(table.sparkSession, _SCRATCH_TABLES.pop(table)).remove()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage. The lower fixed overhead suits narrow DataFrames in loops."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
