"""Job reporting: metrics and small tables, sent to the ``prepwright`` logger.

Each log record also carries the raw ``title`` and ``content``, so a handler can forward them to a
monitoring system without parsing text.
"""

import logging
from collections.abc import Iterable, Mapping
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame

LOG = logging.getLogger("prepwright")
MAX_DISPLAY_ROWS = 200


def log_value(title: str, content: object) -> None:
    """Log a single number, name or small mapping."""
    LOG.info("%s: %s", title, content, extra={"title": title, "content": content})


def warning(title: str, content: object) -> None:
    """Log a recoverable problem that an operator should review."""
    LOG.warning("%s: %s", title, content, extra={"title": title, "content": content})


def records(title: str, content: Iterable[Mapping]) -> None:
    """Log records that are already on the driver as a table."""
    content = list(content)
    text = (
        pd.DataFrame(content).to_string(index=False, max_colwidth=60)
        if content
        else "(none)"
    )
    LOG.info("%s:\n%s", title, text, extra={"title": title, "content": content})


def table(title: str, df: DataFrame) -> None:
    """Log up to ``MAX_DISPLAY_ROWS`` rows of a DataFrame, noting any truncation in the title."""
    rows = df.take(MAX_DISPLAY_ROWS + 1)
    if len(rows) > MAX_DISPLAY_ROWS:
        title = f"{title} (first {MAX_DISPLAY_ROWS} rows)"
    records(title, (row.asDict() for row in rows[:MAX_DISPLAY_ROWS]))


def log_full_table(title: str, df: DataFrame) -> None:
    """Log every row of a DataFrame in pages, fetching one partition at a time."""
    pages = batched((row.asDict() for row in df.toLocalIterator()), MAX_DISPLAY_ROWS)
    records(title, next(pages, []))
    for page_number, page in enumerate(pages, 2):
        records(f"{title} (page {page_number})", page)
