"""Exactly-once streaming sinks: append and merge."""

from pyspark.sql import DataFrame

from prepwright.sinks.merged import MergedTable, Transform
from prepwright.streaming.feeds import Feed


def append_rows(
    stream: DataFrame, feed: Feed, folder: str, split_by: str | None = None
) -> DataFrame:
    """Append the stream to the Parquet table ``folder/rows`` and return the table.

    Spark's file sink logs the files of committed batches, and readers see only those files.
    """
    spark = stream.sparkSession
    path = f"{folder}/rows"
    writer = stream.writeStream.format("parquet").option("path", path)
    feed.run(spark, writer.partitionBy(split_by) if split_by else writer, folder)
    return spark.read.schema(stream.schema).parquet(path)


def merge_rows(
    stream: DataFrame, feed: Feed, folder: str, aggregate: Transform, combine: Transform
) -> DataFrame:
    """Aggregate each micro-batch, merge it into ``folder/table`` and return the table.

    The table is the only state, so executors keep no per-key state and late rows are never dropped.
    """
    spark = stream.sparkSession
    table = MergedTable(spark, f"{folder}/table", aggregate(stream).schema, combine)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch:
            # A replayed batch must still run, or upstream stateful operators would miss its rows.
            batch.write.format("noop").mode("append").save()
        table.merge(aggregate(batch), batch_id)

    feed.run(spark, stream.writeStream.foreachBatch(merge_batch), folder)
    return table.read()
