"""Independent DuckDB SQL reference queries for the credit jobs."""

from prepwright.plans.credit.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from prepwright.plans.sql_parts import (
    FENCE_EXPRS,
    QUARTILE_EXPRS,
    clip_expr,
    summary_stats_sql,
    expand_template,
    mode_sql,
    number,
    union,
)

_SIGNED_VALUES_SQL = union(
    f"""SELECT application_id, applied_at, '$' AS column_name, {number("$")} AS value
    FROM credit_applications""",
    NUMERIC_COLUMNS,
)
_ABS_DAY_VALUES_SQL = f"""
SELECT * REPLACE (if(column_name LIKE 'days_%', abs(value), value) AS value) FROM ({_SIGNED_VALUES_SQL})
"""
_MEDIAN_IMPUTED_COLUMNS = [
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "totalarea_mode",
]
_CAPPED_VALUE_EXPR = clip_expr("value", "lower_fence", "upper_fence")
_PIVOT_EXPRS = expand_template(
    "max(value) FILTER (column_name = '$') AS $", NUMERIC_COLUMNS
)
_TRAIN_FILTER = "applied_at < TIMESTAMP '2025-05-01'"


def _fences_sql(relation: str, fit_filter: str = "true") -> str:
    return f"""SELECT *, {FENCE_EXPRS}
        FROM (SELECT column_name, {QUARTILE_EXPRS} FROM {relation} WHERE {fit_filter} GROUP BY 1)"""


def _cleaning_ctes(fit_filter: str = "true") -> str:
    """Build the ``filled``, ``fences`` and ``capped`` CTEs over long-format values."""
    return f"""
    WITH raw AS ({_ABS_DAY_VALUES_SQL}),
    filled AS (
        SELECT application_id, applied_at, column_name, coalesce(value, CASE
            WHEN column_name IN ({expand_template("'$'", _MEDIAN_IMPUTED_COLUMNS)}) THEN median
            WHEN column_name = 'amt_req_credit_bureau_year' THEN 0 END) AS value
        FROM raw LEFT JOIN ({_fences_sql("raw", fit_filter)}) USING (column_name)),
    fences AS ({_fences_sql("filled", fit_filter)}),
    capped AS (
        SELECT application_id, column_name, {_CAPPED_VALUE_EXPR} AS value
        FROM filled LEFT JOIN fences USING (column_name))
    """


def _target_encoding_exprs(columns: list[str], fit_filter: str = "true") -> str:
    mean_expr = f"avg(target) FILTER ({fit_filter}) OVER (PARTITION BY $)"
    return expand_template(
        f"CASE WHEN $ IS NOT NULL THEN {mean_expr} END AS $", columns
    )


def _box_stats_sql(relation: str) -> str:
    return f"""
    SELECT column_name, count(value) AS n, q1, median, q3, lower_fence, upper_fence,
        min(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_low,
        max(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_high,
        count(*) FILTER (value < lower_fence) AS n_below,
        count(*) FILTER (value > upper_fence) AS n_above
    FROM {relation} JOIN ({_fences_sql(relation)}) USING (column_name) GROUP BY ALL
    """


def imputation_exprs(fit_table: str) -> str:
    """Build expressions for the six imputed columns, with fill values fitted on ``fit_table``."""
    median_sql = f"(SELECT median({number('$')}) FROM {fit_table})"
    return f"""
    coalesce(housetype_mode, {mode_sql("housetype_mode", fit_table)}) AS housetype_mode,
    {expand_template(f"coalesce({number('$')}, {median_sql}) AS $", _MEDIAN_IMPUTED_COLUMNS)},
    coalesce({number("amt_req_credit_bureau_year")}, 0) AS amt_req_credit_bureau_year
    """


def missing_flags_sql(table: str) -> str:
    """Build a query returning an ``is_missing`` flag per application and value column."""
    select_prefix = "SELECT applied_at, '$' AS column_name"
    categorical_sql = union(
        f"{select_prefix}, $ IS NULL AS is_missing FROM {table}", CATEGORICAL_COLUMNS
    )
    numeric_sql = union(
        f"{select_prefix}, {number('$')} IS NULL FROM {table}", NUMERIC_COLUMNS
    )
    return f"{categorical_sql} UNION ALL {numeric_sql}"


IMPUTED_COLUMNS_SQL = f"""
SELECT application_id, {imputation_exprs("credit_applications")} FROM credit_applications
"""

FINAL_TABLE_SQL = f"""
{_cleaning_ctes()}
SELECT * FROM (
    SELECT application_id, target, {_target_encoding_exprs(FLAG_COLUMNS)}, name_income_type,
        coalesce(housetype_mode, {mode_sql("housetype_mode", "credit_applications")})
            AS housetype_mode,
        name_education_type, name_housing_type, name_family_status
    FROM credit_applications)
JOIN (SELECT application_id, {_PIVOT_EXPRS} FROM capped GROUP BY 1) USING (application_id)
"""

PREPARED_WITH_HOLDOUT_SQL = f"""
{_cleaning_ctes(_TRAIN_FILTER)}
SELECT * FROM (
    SELECT application_id, if({_TRAIN_FILTER}, 'train', 'test') AS split, target,
        {_target_encoding_exprs(FLAG_COLUMNS, _TRAIN_FILTER)}
    FROM credit_applications)
JOIN (SELECT application_id, {_PIVOT_EXPRS} FROM capped GROUP BY 1) USING (application_id)
"""

CAPPED_VALUES_SQL = f"""
WITH raw AS ({_SIGNED_VALUES_SQL})
SELECT application_id, {_PIVOT_EXPRS} FROM (
    SELECT application_id, column_name, {_CAPPED_VALUE_EXPR} AS value
    FROM raw JOIN ({_fences_sql("raw")}) USING (column_name))
GROUP BY 1
"""

CLEANED_STATISTICS_SQL = _cleaning_ctes() + summary_stats_sql(
    "capped", "column_name", QUARTILE_EXPRS
)

OUTLIER_VALUES_SQL = f"""
{_cleaning_ctes()}
SELECT application_id, column_name, value, if(value < lower_fence, 'low', 'high') AS side,
    {_CAPPED_VALUE_EXPR} AS fence
FROM filled JOIN fences USING (column_name) WHERE value NOT BETWEEN lower_fence AND upper_fence
"""

BOX_STATS_SQL = f"WITH raw AS ({_ABS_DAY_VALUES_SQL}) {_box_stats_sql('raw')}"

CLEANED_BOX_STATS_SQL = f"{_cleaning_ctes()} {_box_stats_sql('capped')}"

TARGET_ENCODING_SQL = f"SELECT application_id, target, {_target_encoding_exprs(STRING_COLUMNS)} FROM credit_applications"

ONE_HOT_SQL = f"""
WITH cells AS ({
    union("SELECT application_id, '$' AS name, $ AS value FROM credit_applications", NOMINAL_COLUMNS)
}),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({NOMINAL_COLUMNS}, name), value) - 1)::INT AS place
    FROM (
        SELECT name, value FROM cells WHERE value IS NOT NULL GROUP BY name, value
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY value) > 1))
SELECT application_id,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
    coalesce(list(name || '_' || value ORDER BY place) FILTER (place IS NOT NULL), [])
        AS hot_columns,
    (SELECT count(*)::INT FROM indicators) AS width
FROM cells LEFT JOIN indicators USING (name, value) GROUP BY application_id
"""

MISSING_BEFORE_AND_AFTER_SQL = f"""
WITH filled AS (
    SELECT * REPLACE ({imputation_exprs("credit_applications")}) FROM credit_applications)
SELECT column_name,
    count(*) FILTER (is_missing AND is_raw) AS missing_before,
    count(*) FILTER (is_missing AND NOT is_raw) AS missing_after,
    100 * avg(is_missing::INT) FILTER (is_raw) AS pct_before,
    100 * avg(is_missing::INT) FILTER (NOT is_raw) AS pct_after
FROM (
    SELECT *, true AS is_raw FROM ({missing_flags_sql("credit_applications")})
    UNION ALL SELECT *, false FROM ({missing_flags_sql("filled")}))
GROUP BY 1
"""

RUNNING_PROFILE_SQL = summary_stats_sql(
    f"""(SELECT DISTINCT date_trunc('month', applied_at)::DATE AS month FROM credit_applications)
    JOIN ({_SIGNED_VALUES_SQL}) ON applied_at < month + INTERVAL 1 MONTH""",
    "month, column_name",
    "count(*) - count(value) AS missing",
)

VALUE_COUNTS_SQL = union(
    """SELECT '$' AS column_name, $::VARCHAR AS value, count(*) AS n,
        (row_number() OVER (ORDER BY count(*) DESC, $))::INT AS rank,
        row_number() OVER (ORDER BY count(*) DESC, $) = 1 AS is_mode
    FROM credit_applications WHERE $ IS NOT NULL GROUP BY $""",
    CATEGORICAL_COLUMNS,
)

SCATTER_BINS_SQL = f"""
WITH bins AS (
    SELECT application_id, column_name, TRY_CAST(floor(value / CASE
        WHEN column_name LIKE 'ext_%' THEN 0.03125
        WHEN column_name LIKE 'days_%' THEN 365
        WHEN column_name = 'amt_income_total' THEN 25000
        WHEN column_name = 'amt_credit' THEN 50000 END) AS BIGINT) AS bin
    FROM ({_ABS_DAY_VALUES_SQL}))
SELECT x_column, y_column, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM (VALUES ('ext_source_2', 'ext_source_3'), ('amt_income_total', 'amt_credit'),
    ('days_birth', 'amt_credit'), ('days_employed', 'days_birth')) AS pairs(x_column, y_column)
JOIN bins x ON x.column_name = x_column
JOIN bins y ON y.column_name = y_column AND y.application_id = x.application_id
WHERE x.bin IS NOT NULL AND y.bin IS NOT NULL GROUP BY ALL
"""
