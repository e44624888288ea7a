"""Read headerless census CSV files with the declared 15-column schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    greatest,
    least,
    lit,
    nullif,
    split,
    trim,
    when,
)

from prepwright.functions.numbers import parse_integer_part
from prepwright.operators.columns import trim_text, truncate_floats, with_computed_once
from prepwright.sinks.exports import export_parquet
from prepwright.sources.datasets import CENSUS_LINES, CENSUS_PEOPLE
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_lines, spread

FIELDS = list(CENSUS_PEOPLE.types)[1:]
NUMERIC_FIELDS = [name for name in FIELDS if CENSUS_PEOPLE.types[name] != "string"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns and add ``n_fields`` and ``is_malformed``.

    Numbers are truncated to integers and strings are trimmed. Empty, missing and unparseable
    fields become null. Only an unparseable number or a wrong field count makes a row malformed.
    """
    raw_fields = {
        name: nullif(get("_pieces", i), lit("")) for i, name in enumerate(FIELDS)
    }
    typed_fields = {
        n: parse_integer_part(text) if n in NUMERIC_FIELDS else trim(text)
        for n, text in raw_fields.items()
    }
    parsed = with_computed_once(
        lines.withColumn("_pieces", split("line", ",")), typed_fields
    )
    n_fields = array_size("_pieces")
    has_parse_error = greatest(
        *[raw_fields[name].isNotNull() & col(name).isNull() for name in NUMERIC_FIELDS]
    )
    validation_columns = {
        "n_fields": n_fields,
        "is_malformed": (n_fields != len(FIELDS)) | has_parse_error,
    }
    return parsed.withColumns(validation_columns).drop("_pieces")


def is_complete() -> Column:
    """Return a predicate for rows with no null fields. "?" and empty strings count as values."""
    return least(*[col(name).isNotNull() for name in FIELDS])


def read_typed(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Parse non-blank census lines and write them to Parquet; malformed rows keep the raw line."""
    require_disjoint_paths(spark, output, source)
    lines = spread(read_lines(spark, source, CENSUS_LINES)).filter(trim("line") != "")
    typed = parse_lines(lines).withColumn(
        "raw_line", when(col("is_malformed"), col("line"))
    )
    return export_parquet(typed.drop("line"), output, overwrite)


def clean_people(people: DataFrame) -> DataFrame:
    """Truncate floats to integers, drop incomplete rows and trim strings."""
    return trim_text(truncate_floats(people).filter(is_complete()))
