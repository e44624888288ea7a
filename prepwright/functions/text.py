"""String expressions for tokenization, whitespace trimming, path parsing and UTF-8 decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARK = "\ufeff"


def tokenize_line(line: Column) -> Column:
    """Split on single spaces. Consecutive, leading and trailing spaces produce empty tokens."""
    return split(line, " ")


def tokenize_document(text: Column) -> Column:
    """Tokenize all lines of a document, returning null for empty text, which has no lines.

    Lines end in LF, CRLF or CR. A trailing line terminator does not start a new line.
    """
    single_line = regexp_replace(
        regexp_replace(text, r"(?:\r\n?|\n)\z", ""), r"\r\n?|\n", " "
    )
    return when(text != "", tokenize_line(single_line))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return regexp_replace(
        text, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def file_name(path: Column) -> Column:
    """Return the file name, the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory path, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extension(path: Column) -> Column:
    """Return the file extension after the last dot, preserving case; null if there is no dot."""
    name = file_name(path)
    return when(name.contains("."), substring_index(name, ".", -1))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as strict UTF-8, returning null if any byte sequence is invalid."""
    return try_validate_utf8(content.cast("string"))
