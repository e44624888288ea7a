"""Inspect a landing zone before ingestion: listings, encodings, previews and column types.

*Objects* are rows with ``file_id``, ``path``, ``modified_at`` and binary ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    substr,
    when,
)

from prepwright.functions.file_text import parse_csv_rows
from prepwright.functions.numbers import DECIMAL_PATTERN, plain_integer
from prepwright.functions.text import (
    BYTE_ORDER_MARK,
    decode_utf8,
    extension,
    file_name,
    folder_name,
)

# Ordered narrowest to widest: each type can hold the values of the preceding types.
WIDENING_TYPES = ("bigint", "double", "string")


def drop_folder_markers(objects: DataFrame) -> DataFrame:
    """Drop folder markers, the objects whose path ends in a slash."""
    return objects.filter(~col("path").endswith("/"))


def to_listing(objects: DataFrame) -> DataFrame:
    """Convert objects to a file listing, replacing ``content`` with its size in ``n_bytes``."""
    return objects.withColumn("n_bytes", octet_length("content").cast("bigint")).drop(
        "content"
    )


def list_files(listing: DataFrame, prefix: str) -> DataFrame:
    """List files under ``prefix`` recursively, with the components of their relative paths."""
    relative_path = substr("path", lit(len(prefix) + 1))
    return drop_folder_markers(listing.filter(col("path").startswith(prefix))).select(
        "file_id",
        relative_path.alias("relative_path"),
        folder_name(relative_path).alias("folder"),
        file_name(relative_path).alias("file_name"),
        extension(relative_path).alias("extension"),
        "n_bytes",
        "modified_at",
    )


def check_encoding(objects: DataFrame) -> DataFrame:
    """Report whether each file is UTF-8 and, if so, its BOM flag and character and line counts."""
    text = col("text")
    has_bom = col("has_bom")
    n_chars = col("n_chars")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n"), lit("")))
    has_unterminated_line = (n_chars > 0) & ~text.endswith("\n")
    return (
        drop_folder_markers(objects)
        .withColumn("text", decode_utf8(col("content")))
        .withColumn("has_bom", text.startswith(BYTE_ORDER_MARK))
        .withColumn("n_chars", length(text) - has_bom.cast("bigint"))
        .select(
            "file_id",
            octet_length("content").cast("bigint").alias("n_bytes"),
            text.isNotNull().alias("is_utf8"),
            has_bom,
            n_chars,
            (n_newlines + has_unterminated_line.cast("bigint")).alias("n_lines"),
        )
    )


def _parse_csv_records(objects: DataFrame, limit: int | None = None) -> DataFrame:
    """Parse UTF-8 CSV files into ``header`` and ``cells`` per record; record 0 is the header."""
    return (
        objects.filter(col("path").endswith(".csv"))
        .withColumn("rows", parse_csv_rows(decode_utf8(col("content")), limit))
        .withColumn("header", get("rows", 0))
        .select(
            "file_id", "header", posexplode_outer("rows").alias("record_no", "cells")
        )
    )


def preview_csv(objects: DataFrame, max_records: int = 5) -> DataFrame:
    """Return the ``header`` and raw ``cells`` of the first records in each CSV file."""
    preview = _parse_csv_records(objects, limit=max_records + 1).filter(
        col("record_no") > 0
    )
    return preview.select("file_id", "record_no", "header", "cells")


def infer_narrowest_type(cell: Column) -> Column:
    """Return an aggregate for the narrowest of ``WIDENING_TYPES`` that fits all non-empty cells.

    Defaults to string if there are no non-empty cells.
    """
    type_index = (
        when(plain_integer(cell, "bigint").isNotNull(), 0)
        .when(cell.rlike(DECIMAL_PATTERN), 1)
        .when(cell != "", 2)
    )
    return coalesce(get(lit(list(WIDENING_TYPES)), F.max(type_index)), lit("string"))


def infer_csv_types(objects: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV file."""
    cell = col("cell")
    raw_cell = get("cells", col("index"))
    return (
        _parse_csv_records(objects)
        .select("*", posexplode_outer("header").alias("index", "column_name"))
        .filter(col("index").isNotNull())
        .withColumn("cell", when((col("record_no") > 0) & (raw_cell != ""), raw_cell))
        .groupBy("file_id", (col("index") + 1).alias("column_no"), "column_name")
        .agg(
            infer_narrowest_type(cell).alias("inferred_type"),
            count(cell).alias("n_values"),
        )
    )
