"""Unit tests for operator behaviour that is not visible in query results."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, length

from prepwright import report
from prepwright.functions.numbers import grid_bin
from prepwright.operators.encoding import CategoryIndex, OneHot
from prepwright.operators.fills import fill_missing, fit_modes_and_means
from prepwright.plans.cars.listings import CAR_FIELDS, first_listing_per_model
from prepwright.plans.census.reading import read_typed
from prepwright.plans.credit.cleaning import prepare_with_holdout
from prepwright.plans.heart import cleaning
from prepwright.sinks.exports import export_csv
from prepwright.sources.datasets import CENSUS_LINES, CREDIT_APPLICATIONS, HEART_EXAMS
from prepwright.sources.inline import inline_table
from prepwright.sources.records import parse_objects
from prepwright.workspace import get_shared_folder
from tests.helpers import collect_rows


@pytest.fixture
def homes(spark):
    categories = ["Owned", "rented", "Rented", "Rented", "a.b", None]
    return inline_table(spark, enumerate(categories), "id int, home string")


def test_one_hot_adds_boolean_columns_and_drops_first_category(homes):
    encoded_df = OneHot.learn(homes, ["home"]).apply(homes)
    assert encoded_df.columns == ["id", "home_Rented#0", "home_a.b", "home_rented#2"]
    flags = ["".join("01"[flag] for flag in row[1:]) for row in encoded_df.collect()]
    assert flags == ["000", "001", "100", "100", "010", "000"]


def test_one_hot_rejects_too_many_categories(homes):
    with pytest.raises(ValueError, match="over 2 indicator columns"):
        OneHot.learn(homes, ["home"], max_indicators=2)


def test_category_index_assigns_unique_index_per_known_category(homes):
    indexed_df = CategoryIndex.learn(homes.filter("id > 0"), ["home"]).apply(homes)
    assert [row.home for row in indexed_df.collect()] == [0, 3, 1, 1, 2, 0]
    with pytest.raises(ValueError, match="over 3 categories"):
        CategoryIndex.learn(homes, ["home"], max_categories=3)


def test_imputation_ignores_missing_values_uses_lowest_mode_and_keeps_fractional_mean(
    spark,
):
    rows = zip([None, None, None, 10, 9], [1, 2, None, None, 2], [math.nan, None] * 3)
    df = inline_table(spark, rows, "tied int, whole int, empty double")
    fill_values = fit_modes_and_means(df, modes=["tied"], means=["whole", "empty"])
    assert fill_values == {"tied": 9, "whole": 5 / 3, "empty": None}
    assert collect_rows(fill_missing(df, fill_values))[2] == fill_values


def test_grid_bin_is_left_inclusive_and_returns_null_on_overflow(spark):
    df = inline_table(spark, [(x,) for x in (-0.1, 0.5, 1e300, -math.inf)], "x double")
    assert [n for (n,) in df.select(grid_bin(col("x"), 0.5)).collect()] == [
        -1,
        1,
        None,
        None,
    ]


def test_parse_objects_handles_oversized_and_malformed_content(spark):
    # Synthetic, intentionally malformed file contents.
    files = [
        (1, "long.csv", b'car_model\n"' + b"x\n" * 200_000 + b'"'),
        (
            2,
            "odd.json",
            b'{"car_model": "\\ud83d"}\n' + b"[" * 200_000 + b'\n{"price": NaN}',
        ),
    ]
    objects_df = inline_table(
        spark, files, "file_id bigint, path string, content binary"
    )
    actual = (
        parse_objects(objects_df, CAR_FIELDS)
        .select("outcome", length("car_model"))
        .collect()
    )
    assert actual == [
        ("record", 400_000),
        ("record", 1),
        ("bad_line", None),
        ("bad_line", None),
    ]


def test_export_csv_requires_overwrite_to_replace_output(homes, tmp_path):
    output_path = str(tmp_path / "stage")
    export_csv(homes, output_path)
    with pytest.raises(FileExistsError):
        export_csv(homes, output_path)
    assert export_csv(homes.limit(2), output_path, overwrite=True).count() == 2


def test_validation_error_lists_failed_checks(spark, small_dir):
    uncleaned_df = cleaning.filter_valid_exams(HEART_EXAMS.table(spark, small_dir))
    with pytest.raises(ValueError, match="slope has gaps.*oldpeak is out of bounds"):
        cleaning.validate_cleaned_exams(uncleaned_df, {"slope": 1})


def test_report_title_indicates_truncation(spark, reported):
    report.table("Ids", spark.range(1000))
    assert len(reported()["Ids (first 200 rows)"]) == 200


def test_log_full_table_paginates_all_rows(spark, reported):
    report.log_full_table("Ids", spark.range(450))
    assert [row["id"] for page in reported().values() for row in page] == list(
        range(450)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_first_listing_preserves_nulls_and_includes_duplicates_in_row_counts(
    spark, reported
):
    rows = [(1, "json", "a", 2001, 1.0, "gas"), (3, "csv", "a", 2003, 3.0, None)]
    rows += [(2, "csv", "a", None, None, None)] * 2 + [
        (4, "xml", None, 2004, 4.0, "gas")
    ]
    fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in CAR_FIELDS.items())
    listings_df = inline_table(
        spark, rows, f"listing_id bigint, source_format string, {fields_ddl}"
    )
    assert sorted(first_listing_per_model(listings_df).collect()) == [
        (*rows[2], 3),
        (*rows[4], 1),
    ]
    assert reported()["Rows"] == {"before": 5, "after": 2}

    assert first_listing_per_model(listings_df.limit(0)).isEmpty()
    assert reported()["Rows"] == {"before": 0, "after": 0}
