"""Full-table reads and overwrites in any format that Spark has a connector for."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.location import Location

DEFAULT_FORMAT = "parquet"

# Plain file formats. Other formats, such as Delta, handle overwrites safely on their own.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")

# Sibling folder that stores a table's previous versions. Spark's readers skip names with a leading underscore.
VERSIONS_DIR = "_replaced"
_SWAP_BACKUP = "_outgoing"

# By default a file stream silently skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Matches the files and folders that Spark writes to an unpartitioned table.
_TABLE_FILES_GLOB = "{part-,_,.}*"


class MissingInputError(FileNotFoundError):
    """A required table or folder is missing or contains no readable data."""


@contextmanager
def expecting(what: str, path: str | list[str]) -> Iterator[None]:
    """Re-raise Spark's path-not-found and schema inference errors as a readable `MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingInputError(f"There is no {what} at {path}") from error


def read_table(
    spark: SparkSession,
    path: str,
    table_format: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the current contents of a table. With a `schema`, a table that has no files yet reads as empty."""
    reader = spark.read.format(table_format)
    if schema is not None and table_format == DEFAULT_FORMAT:
        reader = reader.schema(schema)
    with expecting(f"{table_format} table", path):
        try:
            return reader.load(str(path))
        except AnalysisException:
            backup = get_versions_folder(Location(spark, path)) / _SWAP_BACKUP
            if not backup.exists():
                raise
            return reader.load(f"{backup.path}/part-*")


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or below `path`, processing each file once, oldest first."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    with expecting("file or folder", path):
        return reader.parquet(str(path))


def table_overwrite(
    rows: DataFrame, path: str, table_format: str = DEFAULT_FORMAT, **options
) -> None:
    """Overwrite a table. A failed write leaves the existing table intact."""
    writer = rows.write.format(table_format).options(**options)
    if table_format in FILE_FORMATS:
        with replacing(Location(rows.sparkSession, path)) as staging:
            writer.save(staging.path)
    else:
        writer.mode("overwrite").save(str(path))


@contextmanager
def replacing(table: Location) -> Iterator[Location]:
    """Yield a staging folder that replaces the table if the block succeeds.

    To catch mistyped paths, raise `FileExistsError` if the target contains anything other than table files.
    """
    if table.is_file() or table.count("*") > table.count(_TABLE_FILES_GLOB):
        raise FileExistsError(
            f"Refusing to overwrite {table.path}, which holds something other than a table"
        )
    with staging_folder(table.parent) as staging:
        yield staging
        swap_table(staging, table)


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique staging path hidden from readers of `parent`, and delete anything left there on exit."""
    staging = parent / f"_writing-{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        staging.remove()


def swap_table(staging: Location, table: Location) -> None:
    """Replace a table with a fully written folder. The previous version is archived, not deleted."""
    finish_swap(table)
    if table.exists():
        table.move_to(get_versions_folder(table) / _SWAP_BACKUP)
    staging.move_to(table)
    finish_swap(table)


def finish_swap(table: Location) -> None:
    """Archive the backup from a completed swap, or restore it if the swap was interrupted."""
    versions_folder = get_versions_folder(table)
    if (backup := versions_folder / _SWAP_BACKUP).exists():
        backup.move_to(
            versions_folder / str(time.time_ns()) if table.exists() else table
        )


def get_versions_folder(table: Location) -> Location:
    """Return the folder of a table's previous versions, which are retained until their owner deletes them."""
    return table.parent / f"{VERSIONS_DIR}/{table.name}"


def validate_no_path_overlap(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if a job's table paths overlap, since overwriting one would destroy another."""
    for left, right in combinations([Location(spark, path) for path in paths], 2):
        if left.overlaps(right):
            raise FileExistsError(f"The tables at {left.path} and {right.path} overlap")
