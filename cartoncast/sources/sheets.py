"""CSV reader for the legacy low-stock sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartoncast.errors import SchemaMismatchError
from cartoncast.sources.files import escape_glob
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS

_BYTE_ORDER_MARK = "\ufeff"


def read_sheet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV sheet as the named raw table, with all values as strings and rows numbered in file order.

    Header matching tolerates padding, case differences, spaces instead of underscores, and a shop or brand
    prefix. Values may span lines, so each file is read by a single task; a folder of files is read in parallel.
    """
    raw_df = spark.read.csv(
        escape_glob(str(path)), header=True, multiLine=True, escape='"'
    )
    headers = [
        "_".join(header.lstrip(_BYTE_ORDER_MARK).lower().split())
        for header in raw_df.columns
    ]
    _, *columns = StructType.fromDDL(RAW_TABLE_SCHEMAS[table_name]).names
    return raw_df.toDF(*(f"cell_{index}" for index in range(len(headers)))).selectExpr(
        "monotonically_increasing_id() AS line_no",
        *(
            f"cell_{_find_column_index(column, headers, path)} AS {column}"
            for column in columns
        ),
    )


def _find_column_index(column: str, headers: list[str], path: str) -> int:
    if column in headers:
        return headers.index(column)
    suffix = "_" + column.removeprefix("house_")
    matches = [index for index, header in enumerate(headers) if header.endswith(suffix)]
    if len(matches) != 1:
        raise SchemaMismatchError(
            f"{path} has no single column for {column} among {headers}"
        )
    return matches[0]
