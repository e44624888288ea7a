"""Parse CSV or XML file contents stored in a column into records of strings.

Spark's built-in readers take paths, apply one header to all CSV files, require an XML row tag, and
tolerate malformed input. These Arrow UDFs parse each file independently with the standard
library's strict parsers.
"""

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import from_arrow_type

_STRING_LIST_TYPE = pa.list_(pa.string())
_PARSED_FILE_TYPE = pa.struct(
    {"records": pa.list_(_STRING_LIST_TYPE), "fault": pa.string()}
)


def parse_csv_rows(text: Column, limit: int | None = None) -> Column:
    """Parse RFC 4180 CSV into rows of fields, including the header. Blank lines are skipped."""

    @arrow_udf("array<array<string>>")
    def parse_csv(texts: pa.Array) -> pa.Array:
        tables = [
            list(islice(_iter_csv_rows(text or ""), limit))
            for text in texts.to_pylist()
        ]
        return pa.array(tables, pa.list_(_STRING_LIST_TYPE))

    return parse_csv(text)


def parse_file_records(
    source_format: Column, text: Column, names: Sequence[str]
) -> Column:
    """Parse a CSV or XML file into ``records``, reporting XML parse errors in ``fault``.

    Each record lists the values of the fields in ``names``. Other formats give null ``records``.
    """
    parsers = {"csv": _iter_csv_records, "xml": _iter_xml_records}

    def parse_file(file_format: str, content: str | None) -> tuple:
        try:
            return (
                None if content is None else list(parsers[file_format](content, names))
            ), None
        except ElementTree.ParseError as error:
            return None, f"not well-formed XML: {error}"

    @arrow_udf(from_arrow_type(_PARSED_FILE_TYPE))
    def parse_files(formats: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_file, formats.to_pylist(), texts.to_pylist()), _PARSED_FILE_TYPE
        )

    return parse_files(source_format, when(source_format.isin(*parsers), text))


def _iter_csv_rows(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(
        None, csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
    )


def _iter_csv_records(text: str, names: Sequence[str]) -> Iterator[list]:
    rows = _iter_csv_rows(text)
    header = next(rows, [])
    column_indices = [
        header.index(name) if name in header else sys.maxsize for name in names
    ]
    for row in rows:
        yield [row[index] if index < len(row) else None for index in column_indices]


def _iter_xml_records(text: str, names: Sequence[str]) -> Iterator[list]:
    """Yield each record's values, matching fields by local name and ignoring namespaces."""
    for record in ElementTree.fromstring(text):
        values_by_name = {
            field.tag.rpartition("}")[2]: field.text for field in reversed(record)
        }
        yield [values_by_name.get(name) for name in names]
