"""Parse CSV cells written by spreadsheets and scripts into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from cartlake.functions.numbers import finite_or_null

# Matches a comma and the following cell, which is either fully quoted or extends to the next comma.
_CELL = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'
_QUOTED = r'(?s)\A *"(.*)" *\z'

# Tools that store integers as floats write 7 as 7.0.
_INTEGER = r"\A *-?[0-9]+(?:\.0)? *\z"
_DECIMAL = r"\A *[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(F.regexp_extract(cell, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(cell.rlike(_QUOTED), content).otherwise(cell)


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`. For numeric types, placeholders (`n/a`, `NaN`) and overflows become null."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        # Nearly all cells are plain digits, which a round-trip cast validates without the regex.
        fast_path = F.when(
            cell.try_cast(data_type).cast("string") == cell, cell.try_cast(data_type)
        )
        return fast_path.when(
            cell.rlike(_INTEGER), F.substring_index(cell, ".", 1).try_cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        return F.when(cell.rlike(_DECIMAL), finite_or_null(cell.try_cast(data_type)))
    return cell.try_cast(data_type)
