"""Count words in text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from prepwright.functions.text import tokenize_line
from prepwright.operators.words import count_words
from prepwright.sinks.exports import export_text, require_writable
from prepwright.sources.datasets import TEXT_LINES
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_lines
from prepwright.workspace import checkpoint

MIN_COUNT = 3


def count_line_words(lines: DataFrame) -> DataFrame:
    """Tokenize the ``line`` column and return each ``word`` with its count ``n``."""
    return count_words(lines, tokenize_line(col("line")))


def save_word_counts(
    spark: SparkSession, source: str, output: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Write counts of words occurring at least ``min_count`` times to a new directory.

    Each output line is a space-delimited word and count. This is unambiguous because words never
    contain spaces.
    """
    require_disjoint_paths(spark, output, source)
    require_writable(spark, output, overwrite=False)
    counts_df = count_line_words(read_lines(spark, source, TEXT_LINES))
    frequent_words_df = checkpoint(counts_df.filter(col("n") >= min_count))
    export_text(frequent_words_df, concat_ws(" ", "word", "n"), output)
    return frequent_words_df
