"""Test data and reference implementations for the corpus operator tests."""

import random
import re

from pyspark.sql.functions import lit

from prepwright.sources.inline import inline_table
from tests.helpers import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Intermediate and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = """row id key group size weight kept Score shard slot position epoch host path rule
    lines site tile target count before token_ids decoded n_tokens component_id a.b""".split()

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi ta to ra no shi".split(),
    "bb": "ber sch ung ein lich ver keit auf ö ß".split(),
    "cc": "ло ва ни ко ст пр ый ет за мы".split(),
}


def generate_words(seed, num_words, language="aa"):
    """Generate random words in one of the synthetic languages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def create_documents_df(spark, texts):
    """Create a (doc_id, text) DataFrame from a list of texts or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return inline_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add the ``CONFLICTING_COLUMNS`` to ``df``, each set to the sentinel value "mine"."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows, *overwritten):
    """Assert that ``with_conflicting_columns`` values are unchanged, except in ``overwritten``."""
    column_names = [name.lower() for name in rows[0]]
    assert len(column_names) == len(set(column_names))
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert {row[name] for row in rows for name in preserved} == {"mine"}


def collect_by_id(df):
    """Collect a DataFrame's rows into a dictionary keyed by the first column."""
    return {next(iter(row.values())): row for row in collect_rows(df)}


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component using union-find."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in ids}


def assert_no_python_operators(df):
    """Assert that the physical plan has no Python, pandas or Arrow operators."""
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )
