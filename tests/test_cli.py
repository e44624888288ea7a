"""End-to-end tests that run jobs through the CLI on raw input files."""

import csv
import os

import pandas as pd
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from prepwright import cli
from prepwright.plans.census.sql import ENRICHED_LINES
from prepwright.plans.credit import sql as credit_sql
from prepwright.plans.heart.sql import CLEANED_EXAMS_SQL
from prepwright.sources import datasets, readers
from tests.helpers import add_rows, assert_same_rows, run_sql, read_table_rows

pytestmark = pytest.mark.usefixtures("same_session")


@pytest.fixture
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def run(*args):
    cli.main([str(arg) for arg in args])


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return directory


def write_csv(path, rows, header=str):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [map(header, rows[0]), *(row.values() for row in rows)]
        )
    return path


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_prints_usage(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(job, "--help")
    assert f"usage: prepwright {job}" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["credit-load", "credit-clean"])
def test_missing_input_exits_with_error_message(job, tmp_path):
    with pytest.raises(SystemExit, match="Input not found: .*absent.csv"):
        run(job, tmp_path / "absent.csv")


def test_credit_load_casts_values_and_rejects_lossy_casts(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": "Target,AMT_CREDIT,other\n1.0, 7 ,x\n,nan,y\n"}
    )
    run("credit-load", source)
    loaded_df = spark.table("initial_data_table").orderBy("application_id")
    assert str(
        [tuple(row) for row in loaded_df.select("target", "amt_credit").collect()]
    ) == ("[(1, 7.0), (None, nan)]")
    with pytest.raises(Exception, match="'1.5' .* cannot be cast to .INT"):
        run("credit-load", write_files(source, {"a.csv": "target\n1.5\n"}))


def test_credit_load_preserves_extra_columns_and_multiline_values(spark, tmp_path):
    text = 'application_id,Extra.Note,TARGET\n7,"two\nlines",1\n8, 007,0\n'
    run("credit-load", write_files(tmp_path / "in", {"a.csv": text}))
    loaded_df = spark.table("initial_data_table")
    assert loaded_df.columns[:3] == ["application_id", "Extra.Note", "target"]
    assert sorted(row[:3] for row in loaded_df.collect()) == [
        (7, "two\nlines", 1),
        (8, " 007", 0),
    ]


def test_csv_load_infers_schema(spark, tmp_path, reported):
    text = 'id,a b.c,Id,,_file_id\n1,2.5,"x\ny",,9\n2,3,z\n'
    run("csv-load", write_files(tmp_path, {"_any.csv": text}) / "_any.csv", "any_table")
    loaded_df = spark.table("any_table").drop("_file_id")
    assert dict(loaded_df.dtypes) == {
        "_record_no": "int",
        "id#1": "bigint",
        "a b.c": "double",
        "Id#3": "string",
        "#4": "string",
        "_file_id#5": "bigint",
    }
    assert sorted(loaded_df.collect()) == [
        (1, 1, 2.5, "x\ny", None, 9),
        (2, 2, 3.0, "z", None, None),
    ]
    assert len(reported()["Sample of any_table"]) == 2
    with pytest.raises(SystemExit, match="Input not found"):
        run("csv-load", tmp_path / "absent.csv", "any_table")


def test_long_reports_are_written_without_truncation(spark, small_dir, tmp_path):
    applications = read_table_rows(small_dir, datasets.CREDIT_APPLICATIONS)[:300]
    rows = [
        row | {"name_income_type": f"kind {n}"} for n, row in enumerate(applications)
    ]
    run("credit-clean", add_rows(tmp_path, datasets.CREDIT_APPLICATIONS, rows))
    counts_df = spark.table("final_data_table_value_counts")
    assert counts_df.filter("column_name = 'name_income_type'").count() == 300

    lines = "".join(f"1,a,1,a,1,status {n},a,a,a,a,1,1,1,a,low\n" for n in range(300))
    run(
        "census-export",
        write_files(tmp_path / "in", {"a.csv": lines}),
        tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/_reports/gain_by_status").count() == 300


def test_writes_via_jdbc_when_warehouse_is_a_jdbc_url(spark, small_dir, monkeypatch):
    def fake_jdbc_write(writer, url, table, mode, properties):
        calls.append((url, table, mode, writer._df.count()))

    def fake_jdbc_read(reader, url, table):
        calls.append((url, table))
        return spark.range(1)

    # Dummy JDBC URL; no connection is opened.
    url = "jdbc:postgresql://database.example.org/loans"
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    source = datasets.CREDIT_APPLICATIONS.path(small_dir)
    run("credit-load", source, "--table", "loans", "--warehouse", url)
    assert calls == [
        (url, "loans", "overwrite", 0),
        (
            url,
            "loans",
            "append",
            len(read_table_rows(small_dir, datasets.CREDIT_APPLICATIONS)),
        ),
        (url, "loans"),
        (url, "(SELECT * FROM loans ORDER BY application_id LIMIT 5) AS first_rows"),
    ]


def test_named_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    run("query", "credit_scatter_bins", small_dir, tmp_path / "out")
    expected = run_sql(small_dir, credit_sql.SCATTER_BINS_SQL)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    with pytest.raises(SystemExit, match="Choose from: .*word_count"):
        run("query", "unknown", small_dir, tmp_path / "other")


def test_selects_best_models_and_reports_runs_without_valid_accuracy(
    spark, tmp_path, reported
):
    metrics_csv = """flow_run_id,model,metric,value,reported_at
1,svm_fe2,accuracy,0.8,2025-01-01 10:00:00
1,logistic_fe1,accuracy,0.8,2025-01-01 10:00:00
2,svm_fe1,accuracy,0.9,2025-01-01 10:00:00
2,svm_fe1,accuracy,,2025-01-01 10:00:00
3,svm_fe1,auc,0.7,2025-01-01 10:00:00
"""
    run(
        "best-models",
        write_files(tmp_path / "in", {"a.csv": metrics_csv}),
        tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/winners").collect() == [
        (1, "logistic_fe1", 0.8, 2)
    ]
    assert reported()["Runs without a valid accuracy"] == [
        {"flow_run_id": 2},
        {"flow_run_id": 3},
    ]


def test_word_count(tmp_path):
    files = {"a.txt": "to be  to\n\nbe To", "b.txt": "to ", "c.md": "be"}
    input_dir = write_files(tmp_path / "in", files)
    run("word-count", input_dir / "*.txt", tmp_path / "out")
    lines = [
        line
        for part in tmp_path.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == [" 3", "to 3"]
    with pytest.raises(SystemExit, match="exists already"):
        run("word-count", input_dir / "*.txt", tmp_path / "out")
    with pytest.raises(ValueError, match="must lie outside the input"):
        run("word-count", input_dir / "*.txt", input_dir / "counts")


def test_stream_word_count_ingests_late_file_with_old_mtime(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": "x y x"})
    run("stream-word-count", input_dir, tmp_path / "out")
    os.utime(write_files(input_dir, {"b.txt": "x y x"}) / "b.txt", (1, 1))
    for _ in range(2):
        run("stream-word-count", input_dir, tmp_path / "out", "--files-per-batch", 1)
    latest_snapshot = max(tmp_path.glob("out/table/0*"))
    assert dict(spark.read.parquet(str(latest_snapshot)).collect()) == {"x": 4, "y": 2}


def test_preview_and_inspect_report_schemas_and_file_stats(tmp_path, reported):
    landing_dir = write_files(
        tmp_path, {"a.csv": "price,fuel\n1,CNG\n2.5,\n", "b.csv": "price\nask\n"}
    )
    run("csv-preview", landing_dir / "a.csv", "--rows", 1)
    run("cars-inspect", landing_dir)
    assert reported()["Types"] == {"price": "double", "fuel": "string"}
    assert reported()["First rows"] == [{"price": 1.0, "fuel": "CNG"}]
    assert reported()["Files"] == [{"extension": "csv", "n": 2, "n_bytes": 32}]
    assert len(reported()["CSV files by column and type"]) == 3


def test_toy_batch_and_streaming_jobs_process_generated_samples(spark, tmp_path):
    run("toy-generate", 300, tmp_path / "samples")
    run("toy-features", tmp_path / "samples", tmp_path / "stages")
    run("stream-toy-scores", tmp_path / "samples", tmp_path / "scores")
    features_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("stages/featured/*.csv")))
    assert sorted(features_pdf.sample_id) == list(range(300))
    assert (features_pdf.new_feature == features_pdf.feature1 / 2).all()
    assert spark.read.parquet(f"{tmp_path}/scores/rows").dropna().count() == 300


def test_ingests_car_files_from_directory(spark, tmp_path):
    files = {
        "dealer one/b.csv": "price,car_model\n1.125,ritz\n3,ritz\n",
        "a.json": '{"car_model": "ritz", "price": 9}\n{"car_model": "sx4", "fuel": "CNG"}\n{',
        "c.xml": "<all><car><car_model>ciaz</car_model><price>2.675</price></car></all>",
        "notes.txt": "not a car",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    for _ in range(2):
        run("cars-etl", landing_dir, tmp_path / "staging")
        prices = spark.table("ml_car_data").select("car_model", "price").collect()
        assert sorted(prices) == [("ciaz", 2.68), ("ritz", 1.12), ("sx4", None)]

    run("stream-car-files", landing_dir, tmp_path / "stream")
    manifest_df = spark.read.parquet(f"{tmp_path}/stream/manifest").orderBy("path")
    actual = manifest_df.select("status", "n_records", "n_bad_lines").collect()
    assert actual == [
        ("loaded", 2, 1),
        ("loaded", 1, 0),
        ("loaded", 2, 0),
        ("ignored", 0, 0),
    ]


def test_reads_hidden_empty_and_namespaced_files(
    spark, tmp_path, monkeypatch, reported
):
    files = {
        "_b.csv": "car_model\nb\n",
        "_dealer/100% c.csv": "car_model\nc\n",
        "d.xml": '<all xmlns="urn:cars"><car><car_model>d</car_model></car></all>',
        "e.xml": "",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    run("cars-etl", landing_dir, tmp_path / "staging")
    assert sorted(row.car_model for row in spark.table("car_data").collect()) == [
        "b",
        "c",
        "d",
    ]
    assert reported()["Files and lines set aside"] == 1

    for new_files in ({}, {"z/.late.json": '{"car_model": "z"}'}):
        run(
            "stream-car-files", write_files(landing_dir, new_files), tmp_path / "stream"
        )
    manifest_df = spark.read.parquet(f"{tmp_path}/stream/manifest").orderBy("path")
    actual = manifest_df.select("status", "n_records").collect()
    assert actual == [*[("loaded", 1)] * 3, ("rejected", 0), ("loaded", 1)]

    run("landing-mirror", landing_dir, "_dealer/", tmp_path / "copy")
    assert [path.name for path in (tmp_path / "copy").iterdir()] == ["100% c.csv"]

    monkeypatch.setattr(readers, "with_content", None)
    run("cars-inspect", landing_dir, "--list-only")
    sizes = {
        row["extension"]: (row["n"], row["n_bytes"]) for row in reported()["Files"]
    }
    assert sizes == {"csv": (2, 24), "xml": (2, len(files["d.xml"])), "json": (1, 18)}


def test_census_export(small_dir, tmp_path, reported):
    lines = [
        row["line"] + "\n" for row in read_table_rows(small_dir, datasets.CENSUS_LINES)
    ]
    files = {
        "a.csv": "".join(lines[:99]),
        "b.csv": "".join(lines[99:]),
        "c.txt": lines[0],
    }
    source = write_files(tmp_path / "in", files) / "*.csv"
    output = tmp_path / "out"
    run("census-export", source, output)
    with pytest.raises(SystemExit, match="exists already"):
        run("census-export", source, output)
    run("census-export", source, output, "--overwrite")

    exported_pdf = pd.concat(map(pd.read_csv, output.glob("*.csv")))
    expected_pdf = pd.DataFrame(run_sql(small_dir, ENRICHED_LINES)).drop(
        columns="line_id"
    )
    assert set(exported_pdf) == set(expected_pdf) and len(exported_pdf) == len(
        expected_pdf
    )
    assert exported_pdf.age_x_fnlwgt.sum() == expected_pdf.age_x_fnlwgt.sum()
    assert len(reported()["Missing values and row count"]) == 15
    assert [row["marital_status"] for row in reported()["Five divorced people"]] == [
        "Divorced"
    ] * 5


def test_credit_jobs_write_expected_tables_and_reports(
    spark, small_dir, tmp_path, reported
):
    applications = read_table_rows(small_dir, datasets.CREDIT_APPLICATIONS)
    source = write_csv(tmp_path / "in" / "credit.csv", applications, header=str.upper)
    for _ in range(2):
        run("credit-load", source, "--table", "raw_credit")
    assert_same_rows(spark.table("raw_credit"), applications)
    assert len(reported()["Sample of raw_credit"]) == 5

    run("credit-clean", source)
    assert_same_rows(
        spark.table("final_data_table"), run_sql(small_dir, credit_sql.FINAL_TABLE_SQL)
    )
    reports = reported()
    missing_counts = run_sql(small_dir, credit_sql.MISSING_BEFORE_AND_AFTER_SQL)
    assert_same_rows(reports["Missing before and after filling"], missing_counts)
    assert_same_rows(
        reports["Still missing"],
        [row for row in missing_counts if row["missing_after"]],
    )
    num_invalid_targets = sum(row["target"] not in (0, 1) for row in applications)
    assert reports["Targets that are neither 0 nor 1"] == num_invalid_targets
    outliers = run_sql(small_dir, credit_sql.OUTLIER_VALUES_SQL)
    assert sum(row["n"] for row in reports["Outliers"]) == len(outliers)
    assert_same_rows(
        reports["Statistics"], run_sql(small_dir, credit_sql.CLEANED_STATISTICS_SQL)
    )
    assert sum(row["is_mode"] for row in reports["Value counts and modes"]) == 9
    reported_counts = [
        r
        for r in reports["Value counts and modes"]
        if r["column_name"] == "housetype_mode"
    ]
    table_counts = (
        spark.table("final_data_table").groupBy("housetype_mode").count().collect()
    )
    assert {row["value"]: row["n"] for row in reported_counts} == dict(table_counts)


def test_heart_clean_does_not_split_records_on_quoted_newlines(
    spark, small_dir, tmp_path
):
    exams = read_table_rows(small_dir, datasets.HEART_EXAMS)
    exams[3]["note"] = 'said "two\nlines",\r\nthen three'
    run("heart-clean", write_csv(tmp_path / "in" / "a.csv", exams), tmp_path / "out")
    cleaned_df = spark.read.parquet(f"{tmp_path}/out/cleaned")
    assert_same_rows(cleaned_df, run_sql(small_dir, CLEANED_EXAMS_SQL))


def test_heart_clean_generates_missing_exam_ids(spark, small_dir, tmp_path, reported):
    exams = sorted(
        read_table_rows(small_dir, datasets.HEART_EXAMS),
        key=lambda exam: exam["exam_id"],
    )
    row_number_by_id = {exam.pop("exam_id"): i for i, exam in enumerate(exams, 1)}
    rows = [
        {k: v for k, v in exam.items() if k not in ("file_id", "note")}
        for exam in exams
    ]
    write_csv(tmp_path / "in" / "a.csv", rows[:100])
    write_csv(tmp_path / "in" / "b.csv", rows[100:])
    run("heart-clean", tmp_path / "in", tmp_path / "out")

    cleaned_rows = run_sql(small_dir, CLEANED_EXAMS_SQL)
    expected = [
        row | {"exam_id": row_number_by_id[row["exam_id"]]} for row in cleaned_rows
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/cleaned"), expected)
    num_rejected = spark.read.parquet(f"{tmp_path}/out/scraps").count()
    assert reported()["Scraps set aside"] == num_rejected == len(exams) - len(expected)
    assert reported()[f"Columns absent from {tmp_path}/in"] == ["note"]
