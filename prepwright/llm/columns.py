"""Expressions that several operators share."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    forall,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)


def pack_row(frame: DataFrame, /, **working: Column) -> DataFrame:
    """All columns as one struct, ``row``, so that none can clash with the ``working`` columns."""
    return frame.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in working.items())
    )


def unpack_row(frame: DataFrame, /, **results: Column) -> DataFrame:
    """The columns that were ``packed`` and the ``results``, which replace any of their name."""
    replacing = {name.lower(): name for name in results}
    names = frame.schema["row"].dataType.names
    own = {
        replacing.get(name.lower(), name): col("row").getField(name) for name in names
    }
    return frame.select(
        *(column.alias(name) for name, column in (own | results).items())
    )


def row_hash() -> Column:
    """A hash of everything in a ``packed`` row, whatever the types of its columns."""
    return xxhash64(col("row").cast("string"))


def sanitize_text(text: Column | str) -> Column:
    """A text as Python can take it: empty for null, with U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(text), lit(""))


def is_bounded_vector(vector: Column, limit: float) -> Column:
    """Whether a vector is there and has no component that is null, NaN or as large as ``limit``."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < limit), lit(False)
    )


def constant_array(numbers: Iterable[float], element_type: str = "bigint") -> Column:
    """A long array of numbers. Sent as one text, it is folded into a single literal of the plan."""
    text = ",".join(map(str, numbers))
    return (split(lit(text), ",") if text else array()).cast(f"array<{element_type}>")


def search_sorted_right(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are at most ``value``, by binary search; 0 for nulls."""

    def advance(count: Column, bit: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), bit)
        return when(get(ascending, further - 1) <= value, further).otherwise(count)

    top_bit = ceil(log2(greatest(size(ascending), lit(1)))).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), advance)
