"""Independent DuckDB SQL reference implementation of the input validation rules."""

from prepwright.plans.sql_parts import number, parse_padded_decimal_expr

RULE_VIOLATIONS_SQL = f"""
SELECT 'credit_target' AS rule, application_id AS row_id FROM credit_applications
    WHERE coalesce(target, -1) NOT IN (0, 1)
UNION ALL SELECT 'heart_age', exam_id FROM heart_exams
    WHERE age IS NOT NULL AND {parse_padded_decimal_expr("age")} IS NULL
UNION ALL SELECT 'heart_trestbps', exam_id FROM heart_exams WHERE trestbps < 100
UNION ALL SELECT 'heart_oldpeak', exam_id FROM heart_exams
    WHERE {number("oldpeak")} NOT BETWEEN 0 AND 4
UNION ALL SELECT 'heart_flags', exam_id FROM heart_exams
    WHERE fbs > 1 OR prop > 1 OR nitr > 1 OR pro > 1 OR diuretic > 1
"""
