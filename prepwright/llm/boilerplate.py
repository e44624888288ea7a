"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from prepwright.llm.columns import search_sorted_right, pack_row, row_hash, unpack_row
from prepwright.operators.joins import GroupLookup


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str,
    *,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    spare_whole_pages: bool = False,
    text: str = "text",
) -> DataFrame:
    """Drop from ``text`` the lines found on over ``max_ratio`` of their ``site``'s pages.

    ``site`` is a column or an expression, such as ``url_filter.url_host``. A line must also be on
    ``min_pages`` pages, or a small site would lose everything. ``n_lines`` (before) and
    ``removed_lines`` are added. Lines end in LF and are compared without the spaces, tabs and CRs
    at their ends; blank ones stay, and so do the order and the bytes of all that stay.

    Every row is a page, a repeated one too, and counts once for a line however often it holds it.
    Rows without a site form one site. A null text stays null and has no lines. A page with nothing
    but boilerplate becomes blank, unless ``spare_whole_pages`` leaves it as it is. Use that before
    removing duplicate documents, so that one copy of a much-copied document survives.

    Only 64-bit hashes of lines are counted. If the sites' lists are small enough to broadcast, the
    texts are not shuffled at all; otherwise the pages of large sites are salted.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie in (0, 1].")
    site = col(site) if isinstance(site, str) else site
    pages = pack_row(docs, site=site, text=col(text), lines=split(text, "\n"))
    lists = _boilerplate_by_site(pages, max_ratio, min_pages)
    pages = lists.attach(pages.withColumn("draw", row_hash()), "site", "draw")

    def is_listed(key: Column) -> Column:
        listed = col("boilerplate")
        return coalesce(
            get(listed, search_sorted_right(listed, key) - 1) == key, lit(False)
        )

    marks = transform(_line_hashes(col("lines")), is_listed)
    kept = array_compact(zip_with("lines", marks, lambda line, mark: when(~mark, line)))
    pages = pages.withColumn("kept", kept).withColumn(
        "cleaned", array_join("kept", "\n")
    )

    spared = lit(spare_whole_pages) & ~col("cleaned").rlike(r"[^ \t\r\n]")
    n_lines = coalesce(array_size("lines"), lit(0))
    removed = when(~spared, n_lines - array_size("kept"))
    return unpack_row(
        pages,
        **{text: when(spared, col("text")).otherwise(col("cleaned"))},
        n_lines=n_lines,
        removed_lines=coalesce(removed, lit(0)),
    )


def _line_hashes(lines: Column) -> Column:
    """The hash of each line; null for a blank one."""
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> GroupLookup:
    """Each site's sorted ``boilerplate`` keys.

    However large a site is, its list is no longer than 1 / ``max_ratio`` of its average pages.
    """
    sites = pages.groupBy("site").agg(count("*").alias("group_rows"))
    sites = sites.filter(col("group_rows") >= min_pages)
    totals = GroupLookup.of(sites.withColumn("site_pages", col("group_rows")), "site")

    keys = array_compact(array_distinct(_line_hashes(col("lines"))))
    counts = (
        pages.select("site", explode(keys).alias("key")).groupBy("site", "key").count()
    )
    repeated = totals.attach(counts.filter(col("count") >= min_pages), "site", "key")
    frequent = repeated.filter(col("count") / col("site_pages") > max_ratio)

    # Sites without any boilerplate are listed too, so that their pages are salted like others.
    listed = frequent.unionByName(totals.table, allowMissingColumns=True).groupBy(
        "site"
    )
    lists = listed.agg(
        F.max("site_pages").alias("group_rows"),
        sort_array(collect_list("key")).alias("boilerplate"),
    )
    return GroupLookup.of(lists, "site")
