"""Combine CSV objects with differing headers into one table, inferring types from all values."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    nullif,
    posexplode,
    transform,
)

from prepwright.functions.file_text import parse_csv_rows
from prepwright.functions.text import decode_utf8
from prepwright.sources.objects import infer_narrowest_type
from prepwright.workspace import materialize

ORIGIN_COLUMNS = ("_file_id", "_record_no")
MAX_COLUMNS = 5_000


@dataclass(frozen=True)
class InferredCsv:
    """Parsed CSV ``files`` and their inferred column ``types``, ordered by header position.

    A column is bigint if all its values are plain 64-bit integers, double if all are plain
    decimals, and string otherwise or if it has no values. For duplicate names in a header, the
    first column is used. Missing and empty cells are null, and cells beyond the header are ignored.
    """

    files: DataFrame
    types: dict[str, str]

    @classmethod
    def of(cls, objects: DataFrame) -> "InferredCsv":
        """Parse the objects once and infer their combined schema.

        Raises ``ValueError`` above ``MAX_COLUMNS`` distinct names, a sign of missing headers.
        """
        text = decode_utf8(col("content"))
        rows = parse_csv_rows(text).alias("rows")
        parsed = objects.select(
            "file_id", "path", text.isNotNull().alias("is_utf8"), rows
        )
        files = materialize(parsed.withColumn("header", get("rows", 0)))

        headers = files.select(posexplode("header").alias("place", "name"))
        positions = headers.groupBy("name").agg(F.min("place").alias("place"))
        names = [
            row.name for row in positions.orderBy("place", "name").take(MAX_COLUMNS + 1)
        ]
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"The files have over {MAX_COLUMNS} columns. Do all have a header?"
            )

        cells = _align_cells(files, names).select(
            posexplode("cells").alias("place", "cell")
        )
        inferred = dict(
            cells.groupBy("place").agg(infer_narrowest_type(col("cell"))).collect()
        )
        return cls(
            files,
            {name: inferred.get(index, "string") for index, name in enumerate(names)},
        )

    @property
    def undecodable(self) -> DataFrame:
        """The files that yield no records because they are not valid UTF-8."""
        return self.files.filter("NOT is_utf8").select("file_id", "path")

    @property
    def records(self) -> DataFrame:
        """One row per record: file ID and record number (``ORIGIN_COLUMNS``), then typed columns.

        Names that are empty or collide case-insensitively are suffixed with "#" and their position.
        """
        name_counts = Counter(
            name.lower() for name in ("", *ORIGIN_COLUMNS, *self.types)
        )

        def cast_column(index: int, name: str) -> Column:
            cell = nullif(get("cells", index), lit("")).cast(self.types[name])
            return cell.alias(
                name if name_counts[name.lower()] == 1 else f"{name}#{index + 1}"
            )

        columns = [cast_column(index, name) for index, name in enumerate(self.types)]
        return _align_cells(self.files, list(self.types)).select(
            *ORIGIN_COLUMNS, *columns
        )


def _align_cells(files: DataFrame, names: list[str]) -> DataFrame:
    """Return the ``cells`` of each non-header record, reordered to match ``names``."""
    targets = lit(names).cast("array<string>")
    indices = transform(
        targets, lambda name: array_position("header", name).cast("int") - 1
    )
    records = files.withColumn("places", indices).select(
        "file_id", "places", posexplode("rows")
    )
    cells = transform("places", lambda index: get("col", index))
    return (
        records.filter("pos > 0")
        .select("file_id", "pos", cells)
        .toDF(*ORIGIN_COLUMNS, "cells")
    )
