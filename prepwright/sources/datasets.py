"""Explicit schemas for the input tables. They avoid an inference scan and keep types stable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """A named input table. The first column of its ``schema`` is the primary key."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to SQL type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def row_id(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.types))

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a directory of Parquet tables."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


CAR_LISTINGS = Dataset(
    "car_listings",
    """listing_id bigint, source_format string, car_model string, year_of_manufacture int,
    price double, fuel string, remarks string, listed_at timestamp_ntz,
    received_at timestamp_ntz""",
)
CAR_FILES = Dataset(
    "car_files",
    "file_id bigint, path string, modified_at timestamp_ntz, content binary",
)
CENSUS_LINES = Dataset("census_lines", "line_id bigint, line string")
CENSUS_PEOPLE = Dataset(
    "census_people",
    """person_id bigint, age int, workclass string, fnlwgt float, education string,
    education_num float, marital_status string, occupation string, relationship string,
    race string, sex string, capital_gain float, capital_loss float, hours_per_week float,
    native_country string, income string""",
)
CREDIT_APPLICATIONS = Dataset(
    "credit_applications",
    """application_id bigint, applied_at timestamp_ntz, target int, code_gender string,
    flag_own_car string, flag_own_realty string, name_income_type string, housetype_mode string,
    name_education_type string, name_housing_type string, name_family_status string,
    cnt_children int, cnt_fam_members double, amt_income_total double, amt_credit double,
    totalarea_mode double, ext_source_1 double, ext_source_2 double, ext_source_3 double,
    days_employed int, days_birth int, amt_req_credit_bureau_year double""",
)
HEART_EXAMS = Dataset(
    "heart_exams",
    """exam_id bigint, file_id bigint, age string, sex int, painloc int, painexer int, cp int,
    trestbps int, smoke int, fbs int, prop int, nitr int, pro int, diuretic int, thaldur double,
    thalach int, exang int, oldpeak double, slope int, target int, chol string, cigs string,
    note string""",
)
STAT_PAGES = Dataset(
    "stat_pages",
    "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
)
TEXT_LINES = Dataset("text_lines", "line_id bigint, line string")
DOCUMENTS = Dataset("documents", "doc_id bigint, text string")
TOY_SAMPLES = Dataset(
    "toy_samples", "sample_id bigint, feature1 int, feature2 int, label int"
)
REGRESSION_POINTS = Dataset(
    "regression_points",
    "point_id bigint, feature1 double, feature2 double, label double",
)
MODEL_PREDICTIONS = Dataset(
    "model_predictions",
    """prediction_id bigint, run_id bigint, model string, params string, fold int, label int,
    prediction int, score double, scored_at timestamp_ntz""",
)
TASK_METRICS = Dataset(
    "task_metrics",
    """message_id bigint, flow_run_id bigint, model string, metric string, value double,
    reported_at timestamp_ntz""",
)
