"""Read and write CSV files with headers. Large files are split across tasks, so multiline values are unsupported."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlake.functions.cells import cast_cell
from cartlake.sources.location import Location
from cartlake.sources.tables import expecting, replacing, staging_folder

# Escape quotes by doubling them, as in RFC 4180; Spark defaults to a backslash.
CSV_DIALECT = {"header": True, "escape": '"'}


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files with a common header, selecting the columns in `schema` by name.

    Extra columns are ignored. Missing columns and values that cannot be cast become null.
    A file with a different header fails the job instead of being read into the wrong columns.
    """
    reader = spark.read.options(**CSV_DIALECT)
    with expecting("CSV file", path):
        header = reader.csv(path).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = reader.schema(string_schema).option("enforceSchema", False).csv(path)
    missing_cols = {
        name: F.lit(None).cast("string") for name in schema.names if name not in header
    }
    typed_cols = [
        cast_cell(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return raw_df.withColumns(missing_cols).select(*typed_cols)


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a folder with CSV files, including headers. A failed write leaves the previous export intact.

    By default each task writes its own file. With `single_file` (e.g. for spreadsheets), the file system concatenates
    the part files; on a local disk this is a single-process copy. If concatenation is unsupported, as on object
    stores, a single task writes the file.
    """
    options = {
        **CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    with replacing(Location(df.sparkSession, path)) as staging:
        if single_file and staging.can_concatenate():
            header = io.StringIO()
            csv.writer(header, lineterminator="\n").writerow(df.columns)
            with staging_folder(staging) as parts_folder:
                df.write.options(**options).csv(parts_folder.path, header=False)
                (staging / "part-00000.csv").concatenate(
                    header.getvalue().encode(), parts_folder
                )
        else:
            (df.coalesce(1) if single_file else df).write.options(**options).csv(
                staging.path
            )
