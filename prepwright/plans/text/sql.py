"""Independent DuckDB SQL reference queries for the word count jobs."""

WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
GROUP BY word HAVING n >= 3
"""

TOP_WORDS_SQL = r"""
WITH pieces AS (SELECT regexp_split_to_array(text, '\r\n|\r|\n') AS piece FROM documents),
lines AS (SELECT unnest(if(piece[-1] = '', array_pop_back(piece), piece)) AS line FROM pieces),
counts AS (
    SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
    GROUP BY word HAVING n >= 3)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM counts QUALIFY rank <= 100
"""
