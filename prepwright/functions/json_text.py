"""Strict parsing of one JSON object per line, preserving the original number formatting."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)

# Matches a string, or a number that is not used as an object key.
_SCALAR_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*:)"
)
# The parser stops after one value, so a sentinel is appended to detect trailing content.
_END_SENTINEL = uuid.uuid4().hex


def parse_line(line: Column) -> Column:
    """Parse a line into a variant for ``is_object`` and ``extract_fields``.

    Numbers are quoted to preserve their formatting.
    """
    quoted = regexp_replace(line, _SCALAR_PATTERN, '"$1$2"')
    parsed = try_parse_json(concat(lit("["), quoted, lit(f',"{_END_SENTINEL}"]')))
    return when(line.rlike(r"\A[ \t\r]*\{"), parsed)


def is_object(parsed: Column) -> Column:
    """Check whether the line was exactly one complete JSON object with no duplicate keys."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def extract_fields(parsed: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a string array; null if the line is not an object."""
    values = [try_variant_get(parsed, f'$[0]["{name}"]', "string") for name in names]
    return when(is_object(parsed), array(*values))
