"""Independent DuckDB SQL reference implementation of the toy pipeline's feature stage."""

FEATURED_SAMPLES_SQL = """
SELECT *, feature1 / 2 AS new_feature FROM (
    SELECT sample_id, coalesce(feature1, avg(feature1) OVER ()) AS feature1,
        coalesce(feature2, avg(feature2) OVER ()) AS feature2,
        coalesce(label, avg(label) OVER ()) AS label
    FROM toy_samples)
"""
