"""CSV I/O for spreadsheet users: exports that round-trip losslessly, and manually maintained lists."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlens.operators.columns import require_columns
from lotlens.sources.stages import require_replaceable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(table: DataFrame, path: str) -> None:
    """Write ``table`` as CSV files with headers. Nulls are written as empty fields and empty strings as ``""``."""
    require_replaceable(table.sparkSession, path)
    table.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header or value that does not match ``schema``."""
    # The parser substitutes this sentinel for unquoted empty fields, the only way to distinguish nulls from "".
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(
        multiLine=True, nullValue=null_sentinel, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def read_spreadsheet_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV saved from a spreadsheet, selecting columns by header and casting them to ``column_types``.

    Blank cells are read as null.
    """
    df = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    require_columns(df, column_types, path)
    return df.select(
        *[df[name].cast(data_type) for name, data_type in column_types.items()]
    )
