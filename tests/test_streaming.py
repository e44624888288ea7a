"""Tests that streaming results are consistent across micro-batches, restarts, and batch replays."""

import pytest
from pyspark.errors import StreamingQueryException

from prepwright.plans.text.sql import WORD_COUNTS_SQL
from prepwright.sources import datasets
from prepwright.streaming.feeds import Feed
from tests.helpers import to_pandas


def test_running_stream_discovers_new_files(spark, tmp_path):
    def process_batch(batch_df, _):
        contents.extend(bytes(row.content) for row in batch_df.collect())
        (tmp_path / "in" / "_later").touch()
        if len(contents) == 2:
            raise RuntimeError("stopped for the test")

    contents = []
    feed = Feed(str(tmp_path / "in"), every="1 second")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first").write_text("one")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        feed.take_objects(
            spark, datasets.CAR_FILES, process_batch, str(tmp_path / "out")
        )
    assert contents == [b"one", b""]
