"""Lossless export and import of history tables as JSON Lines or CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RAW_TEXT_COLUMN = "raw_text"
"""Corrupt record column added on read: the raw text of a malformed record, or null for a valid one."""

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _with_raw_text(schema: StructType) -> StructType:
    return StructType([*schema, StructField(RAW_TEXT_COLUMN, StringType())])


def to_json_line(df: DataFrame) -> Column:
    """Return a column that serializes each row as a single line of JSON."""
    return F.to_json(F.struct(*df.columns), _TIMESTAMP_OPTIONS)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as JSON Lines."""
    df.select(to_json_line(df)).write.text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new directory. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with the given schema plus :data:`RAW_TEXT_COLUMN`."""
    reader = spark.read.option("timeZone", "UTC")
    return reader.json(
        path, _with_raw_text(schema), columnNameOfCorruptRecord=RAW_TEXT_COLUMN
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with the given schema plus :data:`RAW_TEXT_COLUMN`, failing on a header mismatch.

    Values may span lines, so each file is read by a single task. Export large tables as multiple files.
    """
    # By default Spark also reads `""` as null. A random nullValue keeps empty strings distinct from nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(
        path, _with_raw_text(schema), columnNameOfCorruptRecord=RAW_TEXT_COLUMN
    )
