"""DuckDB SQL least-squares fit using Cramer's rule. Assumes the two features are not collinear."""

LEAST_SQUARES_SQL = """
WITH points AS (
    SELECT feature1 AS a, feature2 AS b, label AS y FROM regression_points
    WHERE NOT (isnan(feature1) OR isnan(feature2) OR isnan(label))),
moments AS (
    SELECT *, var_pop(a) OVER () AS aa, var_pop(b) OVER () AS bb, covar_pop(a, b) OVER () AS ab,
        covar_pop(a, y) OVER () AS ay, covar_pop(b, y) OVER () AS yb
    FROM points),
fitted AS (
    SELECT *, (ay * bb - yb * ab) / (aa * bb - ab * ab) AS wa,
        (yb * aa - ay * ab) / (aa * bb - ab * ab) AS wb, y - wa * a - wb * b AS rest
    FROM moments)
SELECT count(*) AS n, avg(rest) AS intercept, max(wa) AS coef_feature1, max(wb) AS coef_feature2,
    stddev_pop(rest) AS rmse, 1 - var_pop(rest) / nullif(var_pop(y), 0) AS r2
FROM fitted
"""
