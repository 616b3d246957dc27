"""Ingest drop folders of many small CSV files whose headers may differ.

An inbox is a DataFrame with one row per file (see `schema.INBOX_FILE`). Parsing requires no shuffle
and works in both batch and streaming queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.cells import split_cells, cast_cell
from cartlake.sources.location import Location
from cartlake.sources.tables import MAX_FILE_AGE_OPTIONS, MissingInputError

ORDERS_FOLDER = "orders"
ORDER_LINES_FOLDER = "order_lines"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_inbox(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read the files in the immediate subfolders of `root`, one row per file."""
    if not Location(spark, root).exists():
        raise MissingInputError(f"The inbox {root} does not exist")
    reader = (
        spark.readStream.options(**MAX_FILE_AGE_OPTIONS) if streaming else spark.read
    )
    files_df = (
        reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(f"{root}/*/*")
    )
    file_path = F.substring_index("path", "/", -2)
    return files_df.select(
        file_path.alias("file_path"),
        F.substring_index(file_path, "/", 1).alias("folder"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def filter_csv_files(inbox_df: DataFrame, folder: str) -> DataFrame:
    """Return the completed CSV files in `folder`, excluding logs, markers and in-progress uploads."""
    return inbox_df.filter(
        (F.col("folder") == folder) & F.col("file_path").endswith(".csv")
    )


def split_header_and_lines(files_df: DataFrame) -> DataFrame:
    """Add each file's `header` (an array of column names) and data `lines`, skipping empty lines."""
    text = F.regexp_replace("file_text", _BYTE_ORDER_MARK, "")
    lines = F.col("lines")
    return files_df.withColumn(
        "lines", F.array_remove(F.split(text, r"\r?\n"), "")
    ).withColumns(
        {
            "header": split_cells(F.get(lines, 0)),
            "lines": F.slice(lines, 2, F.size(lines)),
        }
    )


def parse_csv_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a typed row with its `file_path`, resolving columns by name in each header."""
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    lines_df = (
        split_header_and_lines(files_df)
        .withColumn("positions", positions)
        # With a plain `explode`, Spark would split every file a second time to filter out the empty ones.
        .select("file_path", "positions", F.explode_outer("lines").alias("line"))
        .filter(F.col("line").isNotNull())
    )
    typed_cols = [
        cast_cell(F.get("cells", F.col("positions")[index]), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return lines_df.withColumn("cells", split_cells(F.col("line"))).select(
        "file_path", *typed_cols
    )


def read_drop_folder(inbox_df: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Parse a drop folder's CSV files into one typed DataFrame. Raise `MissingInputError` if there are none."""
    files_df = filter_csv_files(inbox_df, folder)
    if files_df.isEmpty():
        raise MissingInputError(
            f"The drop folder '{folder}' is missing or holds no CSV file"
        )
    return parse_csv_files(files_df, schema)
