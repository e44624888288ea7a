"""Car jobs that run on the ``car_files`` and ``car_listings`` tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, sha2, struct, substr

from prepwright.operators.dedupe import deduplicate_by_id
from prepwright.operators.frequencies import column_modes, estimate_distinct
from prepwright.plans.cars import etl, inspection, landing, listings
from prepwright.plans.cars.listings import CAR_FIELDS
from prepwright.sinks.exports import export_csv
from prepwright.sources import objects
from prepwright.sources.datasets import CAR_FILES, CAR_LISTINGS
from prepwright.sources.files import qualify_path
from prepwright.sources.folders import with_content
from prepwright.sources.inferred_csv import ORIGIN_COLUMNS
from prepwright.sources.readers import spread
from prepwright.sources.records import FORMATS
from prepwright.workspace import new_scratch_path

LANDING_PREFIX = "landing/cars/"
CELL_SCHEMA = """struct<column_name: string, column_type: string,
    bigint_value: bigint, double_value: double, string_value: string>"""


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under the landing prefix, with relative paths and sizes."""
    file_listing = objects.to_listing(CAR_FILES.table(spark, data_dir))
    return inspection.list_landing_files(file_listing, LANDING_PREFIX)


def landing_folder_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the landing prefix to a directory and return each file's size and SHA-256 digest."""
    source = CAR_FILES.path(data_dir)
    folder = qualify_path(spark, new_scratch_path(spark, "mirror"))
    mirrored_files = with_content(
        landing.mirror_prefix(spark, source, LANDING_PREFIX, folder)
    )
    relative_path = substr("path", lit(len(folder) + 2)).alias("relative_path")
    return mirrored_files.select(
        relative_path, "n_bytes", sha2("content", 256).alias("sha256")
    )


def file_decode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file is valid UTF-8 and count its bytes, characters and lines."""
    return objects.check_encoding(CAR_FILES.table(spark, data_dir))


def csv_object_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the header and first five records of each CSV file before loading."""
    return objects.preview_csv(CAR_FILES.table(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to reveal schema mismatches between files."""
    return objects.infer_csv_types(spread(CAR_FILES.table(spark, data_dir)))


def csv_inferred_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into one table with an inferred schema and return one row per cell."""
    source = CAR_FILES.path(data_dir)
    folder = new_scratch_path(spark, "tables")
    table = landing.load_csv_table(spark, source, "inferred_csv_data", folder)
    columns = table.dtypes[len(ORIGIN_COLUMNS) :]
    table = table.toDF("file_id", "record_no", *map(str, range(len(columns))))

    def build_cell_struct(value: Column, name: str, dtype: str) -> Column:
        value_fields = [
            value if field_type == dtype else lit(None)
            for field_type in objects.WIDENING_TYPES
        ]
        return struct(lit(name), lit(dtype), *value_fields).cast(CELL_SCHEMA)

    cells = [
        build_cell_struct(col(str(index)), *column)
        for index, column in enumerate(columns)
    ]
    return table.select(
        "file_id", "record_no", inline(array(*cells).cast(f"array<{CELL_SCHEMA}>"))
    )


def _extract(
    spark: SparkSession, data_dir: str, formats: Sequence[str]
) -> etl.Extraction:
    return etl.extract(
        spark, CAR_FILES.path(data_dir), new_scratch_path(spark, "cars"), formats
    )


def _select_numbered_records(records: DataFrame) -> DataFrame:
    return records.select("file_id", col("place").alias("record_no"), *CAR_FIELDS)


def car_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cars from all CSV files, aligning columns by name. Non-UTF-8 files are quarantined."""
    return _select_numbered_records(_extract(spark, data_dir, ["csv"]).records)


def car_xml_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cars from all XML files, regardless of row tag. Malformed files are quarantined."""
    return _select_numbered_records(_extract(spark, data_dir, ["xml"]).records)


def car_json_lines_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON line into a car record. Invalid lines are flagged and quarantined."""
    outcome = col("outcome")
    lines = _extract(spark, data_dir, ["json"]).outcomes.filter(outcome != "bad_file")
    is_valid = (outcome == "record").alias("is_valid")
    return lines.select("file_id", col("place").alias("line_no"), is_valid, *CAR_FIELDS)


def car_files_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and lines quarantined as unreadable, for the dealers to resend."""
    return _extract(spark, data_dir, FORMATS).set_aside


def car_files_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from all three formats into the raw table, numbered in extraction order."""
    folder = new_scratch_path(spark, "cars")
    raw = etl.load_raw_table(
        spark, CAR_FILES.path(data_dir), folder, f"{folder}/tables"
    )
    return raw.select("position", "file_id", "source_format", *CAR_FIELDS)


def car_files_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL pipeline and return the loaded cars table."""
    folder = new_scratch_path(spark, "cars")
    return etl.run_etl(spark, CAR_FILES.path(data_dir), folder, f"{folder}/tables")


def car_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing per model in extraction order, with its price rounded."""
    return listings.first_listing_per_model(CAR_LISTINGS.table(spark, data_dir))


def car_table_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of first listings by incrementally merging monthly batches of the feed."""
    source = CAR_LISTINGS.path(data_dir)
    return listings.merge_new_listings(spark, source, new_scratch_path(spark, "cars"))


def car_dedupe_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count after deduplicating by model, per feed and overall."""
    estimates = estimate_distinct(
        CAR_LISTINGS.table(spark, data_dir), "car_model", "source_format"
    )
    return estimates.withColumnRenamed("estimate", "models_estimate")


def car_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mode of model, year, price and fuel over deduplicated listings."""
    fields = list(CAR_FIELDS)
    deduplicated = deduplicate_by_id(
        CAR_LISTINGS.table(spark, data_dir), listings.ID, fields
    )
    return column_modes(deduplicated, fields)


def car_model_price_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each listing's model as that model's mean price."""
    return listings.encode_model_by_price(CAR_LISTINGS.table(spark, data_dir))


def car_price_repair_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and cap each listing's price using the exact quartiles of its model."""
    return listings.repair_prices(CAR_LISTINGS.table(spark, data_dir))


def car_sources_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CSV and JSON feeds by model, including models present in only one feed."""
    return listings.compare_feeds(CAR_LISTINGS.table(spark, data_dir), "csv", "json")


def csv_stage_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listings through CSV and return them as the next stage would read them."""
    return export_csv(
        CAR_LISTINGS.table(spark, data_dir), new_scratch_path(spark, "listings")
    )
