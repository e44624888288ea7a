"""Independent DuckDB reference queries for the car jobs."""

from prepwright.plans.sql_parts import (
    FENCE_EXPRS,
    QUARTILE_EXPRS,
    clip_expr,
    expand_template,
    mode_sql,
    number,
)

_LISTINGS = f"""
WITH listings AS (SELECT DISTINCT * REPLACE ({number("price")} AS price) FROM car_listings)
"""
_CENTS = "TRY_CAST(price::VARCHAR AS DECIMAL(35, 20)) * 100"

ROUNDED_PRICE = f"""coalesce((
    floor({_CENTS}) + CASE WHEN {_CENTS} - floor({_CENTS}) = 0.5 THEN abs(floor({_CENTS}) % 2)
        ELSE round({_CENTS} - floor({_CENTS})) END)::DOUBLE / 100, {number("price")}) AS price
"""


def _first_listings_sql(window_expr: str) -> str:
    return f"""
    {_LISTINGS}
    SELECT listing_id, source_format, car_model, year_of_manufacture, {ROUNDED_PRICE}, fuel,
        {window_expr}
    FROM listings WINDOW model AS (PARTITION BY car_model)
    QUALIFY row_number() OVER (PARTITION BY car_model ORDER BY source_format, listing_id) = 1
    """


FIRST_LISTINGS = _first_listings_sql("count(*) OVER model AS n_listings")

MERGED_LISTINGS = _first_listings_sql(
    "date_trunc('month', min(received_at) OVER model)::DATE AS first_batch"
)

COLUMN_MODES = f"""
{_LISTINGS}
SELECT {
    expand_template(
        f'''{mode_sql("$", "listings")} AS $_mode,
        (SELECT count(*) FROM listings WHERE $ = {mode_sql("$", "listings")}) AS $_n''',
        ["car_model", "year_of_manufacture", "price", "fuel"],
    )
}
"""

MEAN_PRICES = f"""
{_LISTINGS}
SELECT listing_id, car_model, model_mean_price, coalesce(prices, 0) AS model_prices
FROM listings LEFT JOIN (
    SELECT car_model, avg(price) AS model_mean_price, count(price) AS prices
    FROM listings GROUP BY 1) USING (car_model)
"""

REPAIRED_PRICES = f"""
{_LISTINGS},
models AS (
    SELECT *, {FENCE_EXPRS} FROM (
        SELECT model, {QUARTILE_EXPRS} FROM (SELECT car_model AS model, price AS value FROM listings)
        GROUP BY 1))
SELECT listing_id, car_model, q1, median, q3,
    coalesce({clip_expr("price", "lower_fence", "upper_fence")}, median) AS price_repaired
FROM listings JOIN models ON car_model IS NOT DISTINCT FROM model
"""

FEED_COMPARISON = f"""
{_LISTINGS},
{
    expand_template(
        '''$_feed AS (
            SELECT car_model AS $_model, count(*) AS $_listings, avg(price) AS $_mean_price
            FROM listings WHERE source_format = '$' GROUP BY 1)''',
        ["csv", "json"],
    )
}
SELECT *, CASE WHEN json_listings IS NULL THEN 'csv_only'
    WHEN csv_listings IS NULL THEN 'json_only' ELSE 'both' END AS presence
FROM csv_feed FULL JOIN json_feed ON csv_model = json_model
"""

ALL_LISTINGS = "SELECT * FROM car_listings"

LANDING_FILES = """
WITH files AS (
    SELECT *, string_split(path, '/')[3:] AS parts FROM car_files
    WHERE starts_with(path, 'landing/cars/') AND NOT ends_with(path, '/'))
SELECT file_id, array_to_string(parts, '/') AS relative_path,
    coalesce(array_to_string(array_pop_back(parts), '/'), '') AS folder, parts[-1] AS file_name,
    CASE WHEN contains(parts[-1], '.') THEN string_split(parts[-1], '.')[-1] END AS extension,
    octet_length(content) AS n_bytes, modified_at
FROM files
"""

ENCODINGS = """
WITH decoded AS (
    SELECT *, try(decode(content)) AS whole FROM car_files WHERE NOT ends_with(path, '/')),
texts AS (
    SELECT *, starts_with(whole, chr(65279)) AS has_bom, if(has_bom, whole[2:], whole) AS body
    FROM decoded)
SELECT file_id, octet_length(content) AS n_bytes, whole IS NOT NULL AS is_utf8, has_bom,
    length(body) AS n_chars,
    len(string_split(body, chr(10))) - (body = '' OR ends_with(body, chr(10)))::INT AS n_lines
FROM texts
"""
