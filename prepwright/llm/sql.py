"""DuckDB versions of the corpus queries that can be expressed in SQL."""

from prepwright.llm.queries import BLOCKED_DOMAINS, URL_RULES

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS integers
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.integers, c.integers)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER by_score::INT AS rank, vec_id, score
FROM scores
WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS line_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
    FROM (
        SELECT *, trimmed <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.01 AS removed
        FROM counted
    )
    GROUP BY doc_id
)
SELECT doc_id, source, text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(removed_lines, 0)::INT AS removed_lines
FROM pages LEFT JOIN cleaned USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
blocklist AS (SELECT unnest({list(BLOCKED_DOMAINS)}) AS blocked),
urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), listed AS (
    SELECT *, EXISTS (FROM blocklist WHERE ends_with('.' || host, '.' || blocked)) AS is_listed
    FROM urls
)
SELECT page_id, host, path, domain || prefix AS rule,
    coalesce(verdict, if(is_listed, 'block', 'allow')) AS verdict
FROM listed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
