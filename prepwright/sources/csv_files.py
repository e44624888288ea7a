"""Readers for CSV files with a header row and RFC 4180 quoting."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    trim,
)
from pyspark.sql.types import StringType, StructType

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator stops the parser from normalizing CRLF inside a field.
LOSSLESS_DIALECT = {
    **DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# By default, Spark reads both an empty field and "" as null. With nullValue set to a sentinel
# that never occurs in the data, only the empty field is null.
READ_DIALECT = {**DIALECT, "nullValue": uuid.uuid4().hex}


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read back exactly the rows that ``sinks.exports.export_csv`` wrote."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.schema(schema).options(**LOSSLESS_DIALECT | READ_DIALECT)
    return reader.csv(folder, multiLine=has_string_columns, mode="FAILFAST")


def read_csv_inferred(spark: SparkSession, pattern: str) -> DataFrame:
    """Read CSV files with schema inference, which requires an extra scan of every file."""
    options = {**DIALECT, "multiLine": has_quoted_line_breaks(spark, pattern)}
    return spark.read.options(**options).csv(pattern, inferSchema=True)


def has_quoted_line_breaks(spark: SparkSession, pattern: str) -> bool:
    """Check whether any line has an unclosed quote, using a splittable scan with no CSV parsing."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(pattern).filter(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, pattern: str, column_types: Mapping[str, str], *, strict: bool
) -> DataFrame:
    """Read external CSV files, casting columns in ``column_types`` and leaving the rest as strings.

    Header names match regardless of case and order, but all files must have the same header. A
    value that cannot be cast fails a ``strict`` read and becomes null otherwise. Large files are
    split across tasks unless fields contain line breaks.
    """
    options = {**READ_DIALECT, "multiLine": has_quoted_line_breaks(spark, pattern)}
    raw_df = spark.read.options(**options).csv(pattern, enforceSchema=False)
    return cast_columns(raw_df, column_types, strict)


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool
) -> DataFrame:
    """Cast string columns. Unlike Spark's CSV parser, this accepts " 7", "7.0" and "nan"."""

    def cast_column(column: Column, data_type: str) -> Column:
        if data_type == "string":
            return column
        text = nullif(trim(column), lit(""))
        if data_type in ("int", "bigint"):
            text = regexp_replace(text, r"\.0+\z", "")
        return text.cast(data_type) if strict else text.try_cast(data_type)

    columns_to_cast = [
        name for name in map(str.lower, df.columns) if name in column_types
    ]
    return df.withColumns(
        {name: cast_column(col(name), column_types[name]) for name in columns_to_cast}
    )
