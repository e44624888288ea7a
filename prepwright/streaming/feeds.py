"""File-based streaming sources."""

import math
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from prepwright.sources import files
from prepwright.sources.csv_files import READ_DIALECT, cast_columns
from prepwright.sources.datasets import Dataset
from prepwright.sources.folders import LISTING_SCHEMA, list_folder, with_content
from prepwright.sources.readers import read_file_lines, is_table, spread
from prepwright.workspace import freeing_working_files, materialize

MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A file source and its trigger settings; ``path`` is interpreted as in ``sources.readers``.

    Without ``every``, a job processes the available files and exits, which suits scheduled runs.
    With a trigger interval such as "1 minute", it keeps running.
    """

    path: str
    files_per_batch: int = 10_000
    every: str | None = None

    def rows(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Stream Parquet files, or CSV files whose header lists the dataset's columns in order."""
        reader = self._reader(spark)
        pattern = self._pattern(spark)
        if is_table(self.path):
            return reader.schema(dataset.schema).parquet(pattern)
        reader = reader.schema(", ".join(f"{name} string" for name in dataset.types))
        raw_df = reader.options(**READ_DIALECT).csv(
            pattern, multiLine=True, enforceSchema=False
        )
        return cast_columns(raw_df, dataset.types, strict=True)

    def lines(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Stream a table with a ``line`` column, or text files as one row per line."""
        if is_table(self.path):
            return self.rows(spark, dataset)
        return read_file_lines(self._reader(spark), self._pattern(spark))

    def take_objects(
        self,
        spark: SparkSession,
        dataset: Dataset,
        load: Callable[[DataFrame, int], None],
        folder: str,
    ) -> None:
        """Stream objects from a table or folder, calling ``load`` with each batch and its ID.

        Spark's file source skips empty and hidden files, so a folder's new files are logged in
        ``folder/arrivals`` and the stream reads that log instead.
        """
        if is_table(self.path):
            stream = self.rows(spark, dataset).writeStream
            writer = stream.foreachBatch(
                lambda batch, batch_id: load(spread(batch), batch_id)
            )
            return self.run(spark, writer, folder)

        files.require_disjoint_paths(spark, folder, self.path)
        reader = (
            self._reader(spark).option("maxFilesPerTrigger", 1).schema(LISTING_SCHEMA)
        )
        log_path = files.ensure_folder(spark, f"{folder}/arrivals")
        stream = reader.parquet(log_path).writeStream
        writer = stream.foreachBatch(
            lambda batch, batch_id: load(with_content(batch), batch_id)
        )
        return self.run(
            spark, writer, folder, lambda: self._note_arrivals(spark, log_path)
        )

    def run(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        folder: str,
        poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Run a streaming query over this feed, checkpointing under ``folder``.

        ``poll`` is called before the query starts and then once per trigger interval.
        """
        files.require_disjoint_paths(spark, folder, self.path)
        poll()
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/_progress"
        )
        try:
            if self.every:
                interval_end = timestamp_seconds(lit(0)) + lit(self.every).cast(
                    "interval"
                )
                (interval_seconds,) = (
                    spark.range(1).select(unix_seconds(interval_end)).first()
                )
                while not query.awaitTermination(max(1, interval_seconds)):
                    poll()
            query.awaitTermination()
        finally:
            query.stop()

    def _note_arrivals(self, spark: SparkSession, log_path: str) -> None:
        with freeing_working_files(spark):
            logged = spark.read.schema(LISTING_SCHEMA).parquet(log_path)
            new_files = materialize(
                list_folder(spark, self.path).join(logged, "path", "left_anti")
            )
            if n_batches := math.ceil(new_files.count() / self.files_per_batch):
                new_files.repartition(n_batches).write.parquet(log_path, mode="append")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        files.require_input(spark, self.path)
        # By default, Spark skips new files modified more than a week before the newest file.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )

    def _pattern(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since streaming sources reject plain file paths."""
        if not files.is_file(spark, self.path):
            return self.path
        parent, name = posixpath.split(self.path)
        return posixpath.join(parent, f"{{{name}}}")
