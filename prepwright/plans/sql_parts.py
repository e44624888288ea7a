"""DuckDB SQL fragments shared by the ``sql`` modules, which favour readability over speed."""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Expand a query template for each name and combine the queries with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def number(expr: str) -> str:
    """Build an expression that casts to DOUBLE and converts NaN to null."""
    return f"(CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def parse_padded_decimal_expr(expr: str) -> str:
    """Build an expression that parses an optionally space-padded plain decimal; null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    is_decimal = rf"regexp_full_match({trimmed}, '-?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({trimmed} AS DOUBLE) END"


def clip_expr(expr: str, lower: str, upper: str) -> str:
    """Build an expression that clips a value to the given bounds, preserving nulls."""
    return f"if({expr} < {lower}, {lower}, if({expr} > {upper}, {upper}, {expr}))"


def mode_sql(column: str, table: str) -> str:
    """Build a subquery for a column's mode, ignoring nulls. Ties resolve to the smallest value."""
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def summary_stats_sql(relation: str, by: str, extra_aggs: str) -> str:
    """Build a query for summary statistics per group of ``relation``.

    Includes ``SUMMARY_EXPRS``, bias-corrected skewness and excess kurtosis, and ``extra_aggs``.
    """
    g1 = "avg(distance ** 3) / avg(distance ** 2) ** 1.5"
    g2 = "(avg(distance ** 4) / avg(distance ** 2) ** 2 - 3)"
    return f"""
    SELECT {by}, {extra_aggs}, {SUMMARY_EXPRS},
        CASE WHEN n < 3 THEN NULL WHEN min = max THEN 0
            ELSE {g1} * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
        CASE WHEN n < 4 THEN NULL WHEN min = max THEN 0
            ELSE ((n + 1) * {g2} + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY {by}) AS distance FROM {relation})
    GROUP BY {by}
    """


# Aggregate expressions over the ``value`` column.
QUARTILE_EXPRS = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""
SUMMARY_EXPRS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, max(value) AS max"""
FENCE_EXPRS = "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
