"""Independent DuckDB reference queries for the census jobs."""

from prepwright.plans.census.reading import FIELDS, NUMERIC_FIELDS
from prepwright.plans.sql_parts import (
    QUARTILE_EXPRS,
    SUMMARY_EXPRS,
    expand_template,
    number,
    parse_padded_decimal_expr,
    union,
)

_STRING_FIELDS = [name for name in FIELDS if name not in NUMERIC_FIELDS]
_PAIRS = [
    (a, b) for index, a in enumerate(NUMERIC_FIELDS) for b in NUMERIC_FIELDS[index:]
]
_PRODUCTS = ", ".join(f"{a}::BIGINT * {b} AS {a}_x_{b}" for a, b in _PAIRS)
_TRUNCATED = expand_template("TRY_CAST(trunc($::DOUBLE) AS INT) AS $", NUMERIC_FIELDS)
_TRIMMED = expand_template("trim($, ' ') AS $", _STRING_FIELDS)
_PARSED = f"TRY_CAST(trunc({parse_padded_decimal_expr('cells.$')}) AS INT)"
_COMPLETE = expand_template("$ IS NOT NULL", FIELDS, " AND ")
_PEOPLE = (
    f"(FROM (SELECT {_TRUNCATED}, {_TRIMMED} FROM census_people) WHERE {_COMPLETE})"
)

STATISTICS = """(
    SELECT marital_status_statistics, men::DOUBLE AS male, women::DOUBLE AS female
    FROM (VALUES ('Never-married', 47.35, 41.81), ('Married-AF-spouse', 67.54, 68.33),
        ('Widowed', 3.58, 11.61), ('Divorced', 10.82, 15.09))
        AS published(marital_status_statistics, men, women))
"""

TYPED_LINES = f"""
WITH pieces AS (
    SELECT line_id, string_split(line, ',') AS piece FROM census_lines WHERE trim(line, ' ') <> ''),
cells AS (
    SELECT line_id, len(piece)::INT AS n_fields,
        {", ".join(f"nullif(piece[{i}], '') AS {name}" for i, name in enumerate(FIELDS, 1))}
    FROM pieces)
SELECT line_id, {expand_template(f"{_PARSED} AS $", NUMERIC_FIELDS)}, {_TRIMMED}, n_fields,
    n_fields <> 15 OR {expand_template(f"(cells.$ IS NOT NULL AND {_PARSED} IS NULL)", NUMERIC_FIELDS, " OR ")}
        AS is_malformed
FROM cells
"""

COMPLETE_LINES = (
    f"SELECT * EXCLUDE (n_fields, is_malformed) FROM ({TYPED_LINES}) WHERE {_COMPLETE}"
)

ENRICHED_LINES = f"""
SELECT *, {_PRODUCTS}
FROM ({COMPLETE_LINES}) FULL JOIN {STATISTICS} ON marital_status = marital_status_statistics
"""

MISSING_COUNTS = f"""
SELECT column_name, n_rows - present AS missing, n_rows,
    100 * (n_rows - present) / nullif(n_rows, 0) AS missing_pct
FROM (
    {union("SELECT '$', count($), count(*) FROM census_people", _STRING_FIELDS)} UNION ALL
    {union(f"SELECT '$', count({number('$')}), count(*) FROM census_people", NUMERIC_FIELDS)}
) AS counts(column_name, present, n_rows)
"""

PAIRWISE_PRODUCTS_SQL = f"""
SELECT *, {_PRODUCTS} FROM (SELECT person_id, {_TRUNCATED} FROM census_people)
"""

GAIN_BY_MARITAL_STATUS_SQL = f"""
SELECT marital_status, count(*) AS n, avg(capital_gain) AS average_capital_gain
FROM {_PEOPLE} GROUP BY 1
"""

MIDDLE_AGE_SUMMARY_SQL = f"""
WITH enriched AS (
    SELECT *, {_PRODUCTS}
    FROM {_PEOPLE} LEFT JOIN {STATISTICS} ON marital_status = marital_status_statistics
    WHERE age BETWEEN 30 AND 50)
{
    union(
        f'''SELECT '$' AS column_name, {SUMMARY_EXPRS}, {QUARTILE_EXPRS}
        FROM (SELECT $::DOUBLE AS value FROM enriched)''',
        [*NUMERIC_FIELDS, *map("_x_".join, _PAIRS), "male", "female"],
    )
}
"""
