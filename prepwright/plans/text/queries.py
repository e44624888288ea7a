"""Word count jobs over the ``text_lines`` and ``documents`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from prepwright.functions.text import tokenize_document, tokenize_line
from prepwright.operators.profile import partition_sizes
from prepwright.operators.ranking import top_rows
from prepwright.operators.words import count_words, frequent_words
from prepwright.plans.text.counting import MIN_COUNT, save_word_counts
from prepwright.sources.datasets import DOCUMENTS, TEXT_LINES
from prepwright.sources.readers import spread
from prepwright.workspace import new_scratch_path

NUM_TOP_WORDS = 100


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the words that occur at least three times, with their counts."""
    return save_word_counts(
        spark, TEXT_LINES.path(data_dir), new_scratch_path(spark, "word-counts")
    )


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of all tokens, without counting rare words."""
    lines_df = TEXT_LINES.table(spark, data_dir)
    return frequent_words(
        lines_df, tokenize_line(col("line")), share=0.001, error=0.0002
    )


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words across all documents, ranked by count."""
    counts_df = count_words(
        spread(DOCUMENTS.table(spark, data_dir)), tokenize_document(col("text"))
    )
    return top_rows(
        counts_df.filter(col("n") >= MIN_COUNT), NUM_TOP_WORDS, [desc("n"), "word"]
    )


def text_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each input partition to detect skew before a long word count job."""
    return partition_sizes(TEXT_LINES.table(spark, data_dir))
