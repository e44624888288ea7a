"""Checkpointed pipeline stages that allow an interrupted run to resume."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prepwright import report
from prepwright.sinks.exports import export_csv, export_parquet
from prepwright.sources import files
from prepwright.sources.csv_files import read_exported_csv


@dataclass(frozen=True)
class StageRunner:
    """A single pipeline run, with tables in ``folder`` and completion markers in ``markers``."""

    spark: SparkSession
    folder: str
    markers: str

    def step[Result](self, name: str, action: Callable[[], Result]) -> Result:
        """Run ``action`` unless it already completed in this run, retrying once on failure.

        The result must be JSON-serializable. It is stored under ``name`` and returned.
        """
        marker_path = f"{self.markers}/steps/{name}.json"
        if not files.exists(self.spark, marker_path):
            try:
                result = action()
            except Exception as error:
                report.warning(f"Stage {name} failed and is tried once more", error)
                result = action()
            files.write_json(self.spark, marker_path, result)
        return files.read_json(self.spark, marker_path)

    def table(
        self, name: str, build: Callable[[], DataFrame], as_csv: bool = False
    ) -> DataFrame:
        """Run a step that writes the result of ``build``, then read it back from storage."""
        path = f"{self.folder}/{name}"
        export = export_csv if as_csv else export_parquet
        schema_json = self.step(
            name, lambda: export(build(), path, overwrite=True).schema.jsonValue()
        )
        schema = StructType.fromJson(schema_json)
        if as_csv:
            return read_exported_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)


@contextmanager
def staged_run(
    spark: SparkSession, folder: str, flow: str, inputs: Sequence[str]
) -> Iterator[StageRunner]:
    """Resume the last run in ``folder`` if it is incomplete and has the same ``flow`` and ``inputs``.

    Otherwise start a new run, which overwrites each stage as it executes.
    """
    for source in inputs:
        files.require_disjoint_paths(spark, folder, source)
    run_signature = {
        "flow": flow,
        "inputs": [files.fingerprint(spark, source) for source in inputs],
    }
    runs_dir = f"{folder}/_runs"
    run_id = max(map(int, files.list_child_names(spark, runs_dir)), default=0)
    if not _can_resume(spark, f"{runs_dir}/{run_id}", run_signature):
        run_id += 1
        files.write_json(spark, f"{runs_dir}/{run_id}/started.json", run_signature)
    yield StageRunner(spark, folder, f"{runs_dir}/{run_id}")
    files.write_json(spark, f"{runs_dir}/{run_id}/finished.json", run_signature)


def _can_resume(spark: SparkSession, marker_dir: str, run_signature: dict) -> bool:
    return (
        files.exists(spark, f"{marker_dir}/started.json")
        and not files.exists(spark, f"{marker_dir}/finished.json")
        and files.read_json(spark, f"{marker_dir}/started.json") == run_signature
    )
