"""ETL pipeline that loads CSV, JSON and XML files from a landing folder into the car tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepwright import report
from prepwright.operators.dedupe import keep_first
from prepwright.operators.ranking import add_global_row_numbers
from prepwright.plans.cars.listings import CAR_FIELDS, round_prices
from prepwright.session import run_concurrently
from prepwright.sinks.exports import export_parquet
from prepwright.sinks.tables import open_warehouse
from prepwright.sources.datasets import CAR_FILES
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_objects
from prepwright.sources.records import FORMATS, has_format, parse_objects

RAW_TABLE = "raw_car_data"
# One table for analysts and one for model training.
CAR_TABLES = ("car_data", "ml_car_data")
EXTRACTION_ORDER = ["source_format", "path", "file_id", "place"]


@dataclass(frozen=True)
class Extraction:
    """The parsed records and parse errors written by ``extract``."""

    outcomes: DataFrame

    @property
    def records(self) -> DataFrame:
        """The parsed car records, with the ``EXTRACTION_ORDER`` lineage columns."""
        records_df = self.outcomes.filter(col("outcome") == "record")
        return records_df.select(*EXTRACTION_ORDER, *CAR_FIELDS)

    @property
    def set_aside(self) -> DataFrame:
        """The rejected files and lines with the failure ``reason``; lines also include ``text``."""
        rejected_df = self.outcomes.filter(col("outcome").isin("bad_file", "bad_line"))
        return rejected_df.select(
            "file_id", "path", col("place").alias("line_no"), "reason", "text"
        )


def extract(
    spark: SparkSession, source: str, output_dir: str, formats: Sequence[str] = FORMATS
) -> Extraction:
    """Parse the files once and write records, bad lines and bad files separately to ``output_dir``."""
    objects_df = read_objects(spark, source, CAR_FILES, has_format(formats))
    parsed_df = parse_objects(objects_df, CAR_FIELDS, formats)
    outcomes_df = parsed_df.filter(col("outcome") != "nothing")
    return Extraction(
        export_parquet(outcomes_df, output_dir, overwrite=True, split_by="outcome")
    )


def load_raw_table(
    spark: SparkSession, source: str, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the raw table with all records from ``source``, numbered in extraction order."""
    require_disjoint_paths(spark, staging, source)
    records_df = extract(spark, source, f"{staging}/extracted").records
    numbered_df = add_global_row_numbers(records_df, EXTRACTION_ORDER, "position")
    return open_warehouse(spark, warehouse).replace(RAW_TABLE, numbered_df)


def run_etl(
    spark: SparkSession, source: str, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Extract car records, stage the first per model, and load the raw table and ``CAR_TABLES``."""
    require_disjoint_paths(spark, staging, source)
    tables = open_warehouse(spark, warehouse)
    extraction = extract(spark, source, f"{staging}/extracted")
    cars_df = round_prices(
        keep_first(extraction.records, ["car_model"], EXTRACTION_ORDER)
    )
    raw_df, staged_df, n_rejected = run_concurrently(
        spark,
        [
            lambda: tables.replace(RAW_TABLE, extraction.records),
            lambda: export_parquet(
                cars_df.select(*CAR_FIELDS, "file_id"), f"{staging}/cars", True
            ),
            extraction.set_aside.count,
        ],
    )
    load_tasks = [partial(tables.replace, table, staged_df) for table in CAR_TABLES]
    n_raw, n_staged, loaded_df, _ = run_concurrently(
        spark, [raw_df.count, staged_df.count, *load_tasks]
    )
    report.log_value("Files and lines set aside", n_rejected)
    report.log_value("Rows", {"before": n_raw, "after": n_staged})
    return loaded_df
