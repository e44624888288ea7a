"""Independent DuckDB reference queries for the final output of the streaming jobs."""

from prepwright.plans.cars.sql import ROUNDED_PRICE
from prepwright.plans.census.sql import COMPLETE_LINES, STATISTICS
from prepwright.plans.credit.sql import imputation_exprs, missing_flags_sql
from prepwright.plans.evaluation.sql import LABELED_PREDICTIONS_SQL

EARLIEST_LISTINGS_SQL = f"""
SELECT listing_id, car_model, year_of_manufacture, {ROUNDED_PRICE}, fuel, listed_at
FROM car_listings
QUALIFY row_number() OVER (PARTITION BY car_model ORDER BY listed_at NULLS LAST, listing_id) = 1
"""

INGESTED_CENSUS_SQL = f"""
SELECT * EXCLUDE (marital_status_statistics)
FROM ({COMPLETE_LINES}) LEFT JOIN {STATISTICS} ON marital_status = marital_status_statistics
"""

IMPUTED_APPLICATIONS_SQL = f"""
WITH earlier AS (FROM credit_applications WHERE applied_at < TIMESTAMP '2025-04-01')
SELECT application_id, {imputation_exprs("earlier")},
    abs(days_employed::BIGINT) AS days_employed, abs(days_birth::BIGINT) AS days_birth
FROM credit_applications
"""

DAILY_MISSING_SQL = f"""
SELECT applied_at::DATE AS day, column_name, count(*) AS n_rows,
    count(*) FILTER (is_missing) AS missing, 100 * avg(is_missing::INT) AS missing_pct
FROM ({missing_flags_sql("credit_applications")}) GROUP BY 1, 2
"""

DAILY_ACCURACY_SQL = f"""
SELECT scored_at::DATE AS day, model, count(*) AS n,
    count(*) FILTER (label = prediction) AS n_correct, avg((label = prediction)::INT) AS accuracy
FROM {LABELED_PREDICTIONS_SQL} GROUP BY 1, 2
"""
