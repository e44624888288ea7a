"""Parse CSV, JSON Lines and XML objects into records, aligned by name to one declared schema.

All formats are read in a single scan with no shuffle. JSON Lines is parsed entirely in the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    lit,
    nullif,
    posexplode_outer,
    split,
    transform,
    when,
)

from prepwright.functions import json_text
from prepwright.functions.file_text import parse_file_records
from prepwright.functions.numbers import plain_decimal, plain_integer
from prepwright.functions.text import decode_utf8, extension

FORMATS = ("csv", "json", "xml")
MANIFEST_SCHEMA = (
    "file_id bigint, path string, status string, n_records bigint, n_bad_lines bigint"
)

_CONVERSIONS = {
    "string": lambda cell: nullif(cell, lit("")),
    "int": plain_integer,
    "double": plain_decimal,
}


def has_format(formats: Sequence[str]) -> Column:
    """Return a case-sensitive predicate for objects whose file extension is in ``formats``."""
    return extension(col("path")).isin(*formats)


def parse_objects(
    objects: DataFrame, fields: Mapping[str, str], formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Parse each object into at least one row.

    Every row has ``file_id``, ``path``, ``source_format`` and one of these ``outcome`` values:

    * "record": ``fields`` hold the values and ``place`` the record or JSON line number. Values
      that are missing, empty or invalid for the field's type are null.
    * "bad_line": a JSON line that is not one object, with its ``place``, ``text`` and ``reason``.
    * "bad_file": a file with invalid UTF-8 or malformed XML, with the ``reason``.
    * "nothing": a blank line, a file with no records, or a file not in any of the ``formats``.
    """
    fmt = col("source_format")
    text = col("text")
    record = col("record")
    file_extension = when(has_format(formats), extension(col("path")))
    files = objects.withColumn("source_format", file_extension)
    files = files.withColumn("text", when(fmt.isNotNull(), decode_utf8(col("content"))))

    # Represent each JSON line as a single-value record until it is parsed.
    records = when(
        fmt == "json", transform(split(text, "\n"), lambda line: array(line))
    )
    file_error = when(fmt.isNotNull() & text.isNull(), "not UTF-8")
    if set(formats) != {"json"}:
        files = files.withColumn("file", parse_file_records(fmt, text, list(fields)))
        records = records.otherwise(col("file.records"))
        file_error = file_error.otherwise(col("file.fault"))
    df = files.withColumn("fault", file_error).select(
        "file_id",
        "path",
        fmt,
        "fault",
        posexplode_outer(records).alias("index", "record"),
    )
    line = when(fmt == "json", record[0])
    parsed = col("parsed")
    df = df.withColumn("parsed", json_text.parse_line(line))

    cells = when(
        fmt == "json", json_text.extract_fields(parsed, list(fields))
    ).otherwise(record)
    outcome = (
        when(col("fault").isNotNull(), "bad_file")
        .when(col("texts").isNotNull(), "record")
        .when(line.rlike(r"\P{IsWhite_Space}"), "bad_line")
        .otherwise("nothing")
    )
    df = df.withColumn("texts", cells).withColumn("outcome", outcome)
    is_bad_line = col("outcome") == "bad_line"
    typed_columns = [
        _CONVERSIONS[dtype](get("texts", index)).alias(name)
        for index, (name, dtype) in enumerate(fields.items())
    ]
    return df.select(
        "file_id",
        "path",
        "source_format",
        "outcome",
        (col("index") + 1).alias("place"),
        when(is_bad_line, "not one JSON object")
        .otherwise(col("fault"))
        .alias("reason"),
        when(is_bad_line, line).alias("text"),
        *typed_columns,
    )


def manifest(parsed: DataFrame) -> DataFrame:
    """Return each object's status ("loaded", "rejected" or "ignored") and row counts."""
    outcome = col("outcome")
    status = (
        when(col("source_format").isNull(), "ignored")
        .when(bool_or(outcome == "bad_file"), "rejected")
        .otherwise("loaded")
    )
    files = parsed.groupBy("file_id", "path", "source_format").agg(
        status.alias("status"),
        count_if(outcome == "record").alias("n_records"),
        count_if(outcome == "bad_line").alias("n_bad_lines"),
    )
    return files.drop("source_format")
