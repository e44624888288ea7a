"""Exact and approximate word counts. Case, punctuation and Unicode form are preserved."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

SKETCH_MERGE_GROUPS = 1024


def explode_words(df: DataFrame, words: Column) -> DataFrame:
    """Explode the ``words`` array into one ``word`` row per element."""
    return df.select(explode(words).alias("word"))


def count_words(df: DataFrame, words: Column) -> DataFrame:
    """Count each ``word`` as ``n``. Partial aggregation reduces a hot key to one row per task."""
    return explode_words(df, words).groupBy("word").agg(count("*").alias("n"))


def frequent_words(
    df: DataFrame, words: Column, share: float, error: float
) -> DataFrame:
    """Find all words with a relative frequency of at least ``share``, in one scan and fixed memory.

    ``n_estimate`` is within ``error * total_words`` of the true count, and no word with a frequency
    below ``share - error`` is returned. Each task builds a Misra-Gries sketch; the sketches are
    merged in two stages so that no task receives all of them.
    """
    # The sketch's error is at most 3.5 / sketch_size of the total, and it never underestimates.
    sketch_size = math.ceil(3.5 / (error / 2))
    top_k = math.ceil(1 / (share - error))
    merge_group = (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger")
    sketch = expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch")
    sketches_df = (
        explode_words(df, words)
        .select("word", merge_group)
        .groupBy("merger")
        .agg(sketch, count("*").alias("n"))
    )
    # Group by a constant because Spark fails to combine sketches when a partition is empty.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("n").alias("total_words"),
    )
    return (
        merged_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_words"
        )
        .filter(col("count") >= (share - error / 2) * col("total_words"))
        .select(
            col("item").alias("word"), col("count").alias("n_estimate"), "total_words"
        )
    )
