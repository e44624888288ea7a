"""A Parquet table updated incrementally by merging each numbered batch exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prepwright.sources import files

SMALL_TABLE_BYTES = 64 * 2**20
MAX_WAITING_PARTS = 256

Transform = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A table stored in ``folder``; ``combine`` reduces existing and new rows to one row per key.

    A merge writes a new part before committing a manifest that lists the current parts, so a failed
    merge leaves the table readable. The previous version is retained for active readers. Older
    parts and manifests are deleted if this instance wrote them, so a run leaves a bounded number
    of them regardless of how many batches it merges.

    To avoid rewriting a large table for every small batch, batches are stored as delta parts and
    merged on read. They are compacted once they reach a quarter of the base part's size.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Transform,
        small_table_bytes: int = SMALL_TABLE_BYTES,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._small_table_bytes = small_table_bytes
        self._written: set[str] = set()
        self._last_batch = -1
        self._part_bytes: dict[str, int] = {}
        if manifest_names := files.list_child_names(spark, f"{folder}/_merged"):
            manifest = files.read_json(spark, f"{folder}/_merged/{manifest_names[-1]}")
            self._last_batch = manifest["batch"]
            self._part_bytes = manifest["parts"]

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._last_batch

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        df = self._stored_rows()
        return self._combine(df) if len(self._part_bytes) > 1 else df

    def merge(self, changes_df: DataFrame, batch_id: int, note: str = "") -> None:
        """Merge ``changes_df`` into the table, unless ``batch_id`` is already committed.

        The changes must match the table's schema, and batch IDs must increase. ``note`` is stored
        in the manifest for information only.
        """
        if batch_id <= self._last_batch:
            return
        part = f"{batch_id:010d}_{uuid.uuid4().hex}"
        should_compact = self._is_time_to_rewrite()
        df = (
            changes_df.unionByName(self._stored_rows())
            if should_compact
            else changes_df
        )
        self._combine(df).write.parquet(f"{self._folder}/{part}")

        part_bytes = {} if should_compact else dict(self._part_bytes)
        part_bytes[part] = files.size_in_bytes(self._spark, f"{self._folder}/{part}")
        manifest = {"batch": batch_id, "note": note, "parts": part_bytes}
        files.write_json(
            self._spark, f"{self._folder}/{_manifest_name(batch_id)}", manifest
        )

        self._remove_own_files_except(
            {_manifest_name(self._last_batch), *self._part_bytes}
        )
        self._written |= {_manifest_name(batch_id), part}
        self._last_batch, self._part_bytes = batch_id, part_bytes

    def _remove_own_files_except(self, retained_names: set[str]) -> None:
        for name in self._written - retained_names:
            files.remove_owned_path(self._spark, f"{self._folder}/{name}")
        self._written &= retained_names

    def _stored_rows(self) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in self._part_bytes]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _is_time_to_rewrite(self) -> bool:
        base_size, *delta_sizes = list(self._part_bytes.values()) or [0]
        return (
            base_size <= self._small_table_bytes
            or 4 * sum(delta_sizes) >= base_size
            or len(delta_sizes) >= MAX_WAITING_PARTS
        )


def _manifest_name(batch_id: int) -> str:
    return f"_merged/{batch_id:010d}.json"
