"""Independent DuckDB SQL reference queries for the heart jobs."""

from prepwright.plans.heart.cleaning import FEATURE_COLUMNS, FLAG_COLUMNS
from prepwright.plans.sql_parts import (
    clip_expr,
    expand_template,
    mode_sql,
    number,
    parse_padded_decimal_expr,
)

_AGE_EXPR = parse_padded_decimal_expr("heart_exams.age")
_PAGE_AGE_BAND_EXPR = """CASE WHEN years BETWEEN 15 AND 17 THEN '15–17'
    WHEN years BETWEEN 18 AND 24 THEN '18–24' WHEN years BETWEEN 25 AND 34 THEN '25–34'
    WHEN years BETWEEN 35 AND 44 THEN '35–44' WHEN years BETWEEN 45 AND 54 THEN '45–54'
    WHEN years BETWEEN 55 AND 64 THEN '55–64' WHEN years BETWEEN 65 AND 74 THEN '65–74'
    WHEN years >= 75 THEN '75 years and over' END"""
_FIXED_AGE_BAND_EXPR = """CASE WHEN years BETWEEN 18 AND 24 THEN '18–24'
    WHEN years BETWEEN 25 AND 44 THEN '25–44' WHEN years BETWEEN 45 AND 64 THEN '45–64'
    WHEN years >= 65 THEN '65 and above' END"""
_EXAMS_WITH_YEARS_SQL = f"(SELECT *, trunc({_AGE_EXPR}) AS years FROM heart_exams)"
_MANUAL_ENTRY_COLUMNS = ["age", "chol", "cigs"]
_PARSE_NUMBER_TEMPLATE = r"""CASE
    WHEN regexp_full_match(heart_exams.$, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(heart_exams.$ AS DOUBLE))
    THEN TRY_CAST(heart_exams.$ AS DOUBLE) END"""


def _cleaned_exams_sql(row_filter: str) -> str:
    mode_fill_expr = f"coalesce($, {mode_sql('$', 'exams')})"
    mode_columns = [
        "age",
        "sex",
        "painloc",
        "painexer",
        "cp",
        "trestbps",
        "exang",
        "slope",
        "target",
    ]
    return f"""
    WITH exams AS (
        SELECT heart_exams.age IS NOT NULL AND {_AGE_EXPR} IS NULL AS is_scrap,
            row_number() OVER (PARTITION BY file_id ORDER BY exam_id) AS place,
            * REPLACE (
                {_AGE_EXPR} AS age, {clip_expr("trestbps", "100", "NULL")} AS trestbps,
                {clip_expr(number("oldpeak"), "0", "4")} AS oldpeak, {number("thaldur")} AS thaldur)
        FROM heart_exams)
    SELECT exam_id, smoke, {expand_template(f"{mode_fill_expr} AS $", mode_columns)},
        {expand_template(f"{clip_expr(mode_fill_expr, 'NULL', '1')} AS $", FLAG_COLUMNS)},
        {expand_template("coalesce($, (SELECT avg($) FROM exams)) AS $", ["thaldur", "thalach", "oldpeak"])}
    FROM exams WHERE {row_filter}
    """


CLEANED_EXAMS_SQL = _cleaned_exams_sql("NOT is_scrap")

CLEANED_FIRST_ROWS_SQL = _cleaned_exams_sql("place <= 899")

FIRST_ROWS_SQL = """
SELECT exam_id, file_id, age, target, count(*) OVER (PARTITION BY file_id) AS file_rows,
    (row_number() OVER (PARTITION BY file_id ORDER BY exam_id))::INT AS position
FROM heart_exams QUALIFY position <= 899
"""

COERCED_NUMBERS_SQL = f"""
SELECT exam_id, {expand_template(f"{_PARSE_NUMBER_TEMPLATE} AS $", _MANUAL_ENTRY_COLUMNS)},
    {expand_template(f"(heart_exams.$ IS NOT NULL AND {_PARSE_NUMBER_TEMPLATE} IS NULL)::INT", _MANUAL_ENTRY_COLUMNS, " + ")}
        AS n_coerced
FROM heart_exams
"""

FEATURE_VECTORS_SQL = f"""
SELECT exam_id, target AS label,
    flatten([{expand_template(f"if({number('$')} IS NULL, ['$'], [])", FEATURE_COLUMNS)}]) AS missing_columns,
    CASE WHEN len(missing_columns) = 0 THEN [{expand_template("$::DOUBLE", FEATURE_COLUMNS)}] END AS features
FROM (SELECT * REPLACE ({_AGE_EXPR} AS age) FROM heart_exams)
"""

SMOKING_BY_AGE_AND_SEX_SQL = f"""
SELECT exam_id, band, smoke,
    coalesce(smoke, rate::DOUBLE * CASE sex WHEN 0 THEN 1 WHEN 1 THEN 1.32 END) AS smoke_source_2
FROM (SELECT *, {_FIXED_AGE_BAND_EXPR} AS band FROM {_EXAMS_WITH_YEARS_SQL})
LEFT JOIN (VALUES ('18–24', 0.048), ('25–44', 0.125), ('45–64', 0.151), ('65 and above', 0.087))
    AS rates(band, rate) USING (band)
"""

SMOKING_BY_BAND_SQL = f"""
SELECT scheme, coalesce(named, 'none') AS band, count(*) AS n,
    count(*) - count(smoke) AS n_missing, avg(smoke) AS smoke_mean
FROM (
    SELECT *, 'source_1' AS scheme, {_PAGE_AGE_BAND_EXPR} AS named FROM {_EXAMS_WITH_YEARS_SQL}
    UNION ALL SELECT *, 'source_2', {_FIXED_AGE_BAND_EXPR} FROM {_EXAMS_WITH_YEARS_SQL})
WHERE years IS NOT NULL GROUP BY 1, 2
"""
