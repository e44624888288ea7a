"""Loan application columns, grouped by role."""

ID_COLUMN = "application_id"

# Expected to be binary; target-encoded.
FLAG_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
NOMINAL_COLUMNS = [
    "name_income_type",
    "housetype_mode",
    "name_education_type",
    "name_housing_type",
    "name_family_status",
]
STRING_COLUMNS = [*FLAG_COLUMNS, *NOMINAL_COLUMNS]
CATEGORICAL_COLUMNS = ["target", *STRING_COLUMNS]

SCORE_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]
# Stored as negative day offsets from the application date.
DAY_COUNT_COLUMNS = ["days_employed", "days_birth"]
NUMERIC_COLUMNS = [
    "cnt_children",
    "cnt_fam_members",
    "amt_income_total",
    "amt_credit",
    "totalarea_mode",
    *SCORE_COLUMNS,
    *DAY_COUNT_COLUMNS,
    "amt_req_credit_bureau_year",
]
VALUE_COLUMNS = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]

# Imputation strategies for columns with many missing values. A missing enquiry count means zero.
MODE_IMPUTED_COLUMNS = ["housetype_mode"]
MEDIAN_IMPUTED_COLUMNS = [*SCORE_COLUMNS, "totalarea_mode"]
CONSTANT_FILL_VALUES = {"amt_req_credit_bureau_year": 0.0}
IMPUTED_COLUMNS = [
    *MODE_IMPUTED_COLUMNS,
    *MEDIAN_IMPUTED_COLUMNS,
    *CONSTANT_FILL_VALUES,
]
