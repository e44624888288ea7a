"""Allowing and blocking URLs by host and path, with built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from prepwright.llm.cascade import Cascade
from prepwright.llm.columns import constant_array, pack_row, unpack_row
from prepwright.operators.joins import join_group_aggregates
from prepwright.workspace import checkpoint

# The cascade is part of the plan. For this many entries it stays under 16 MB, whatever the corpus.
MAX_CASCADE_ENTRIES = 2_000_000

_RULE_KINDS = ("allow", "block", "listed")


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(_lower_ascii(host), lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, deciding ``rule`` and ``verdict`` (allow or block).

    ``rules`` has the columns verdict, host and path, and ``blocklist`` has host and path. An entry
    fits its host and all subdomains, if the URL's path starts with its own; a null path is an
    empty one and fits all. The longest fitting rule, written as host and path, decides. Of equally
    long ones that is the one with the longer host, and of equal ones the one that blocks. Without
    a rule, a URL is blocked if an entry of the blocklist fits it and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. A port or user
    name is part of the host. Entries without a host, or whose path does not begin with a slash,
    fit nothing, and repeated ones count once. Repeated pages get the same verdict.

    A URL's keys are its host's suffixes with its path's prefixes. A Bloom filter cascade over the
    keys of all pages tells exactly which of them are entries, so the pages are neither joined nor
    shuffled. Only for more than ``MAX_CASCADE_ENTRIES`` does a join take its place.
    """
    entries = _union_rules_and_blocklist(rules, blocklist)
    n_entries, depths, lengths = entries.agg(
        count("*"),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()
    listed = entries.select(_key(col("kind"), concat("host", "path")).alias("key"))
    rows = pack_row(pages, host=url_host(url), path=url_path(url))
    rows = rows.withColumn("keys", _keys(depths, lengths))

    if n_entries <= MAX_CASCADE_ENTRIES:
        cascade = Cascade.of(listed, rows.select(explode("keys").alias("key")))
        rows = rows.withColumn("fitting", F.filter("keys", cascade.contains))
    else:
        places = rows.select("host", "path", explode("keys").alias("key"))
        hits = places.join(listed, "key", "left_semi").groupBy("host", "path")
        fitting = hits.agg(collect_set("key").alias("fitting"))
        rows = join_group_aggregates(rows, fitting, ["host", "path"], "left")

    rows = rows.withColumn("best", array_max(transform("fitting", _rule_precedence)))
    return unpack_row(
        rows,
        host=col("host"),
        path=col("path"),
        rule=when(col("best.is_rule"), col("best.entry")),
        verdict=when(col("best.blocks"), "block").otherwise("allow"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _union_rules_and_blocklist(
    rules: DataFrame, blocklist: DataFrame | None
) -> DataFrame:
    """The rules and the blocklist as one table of kind, host and path."""
    known = coalesce(col("verdict").isin("allow", "block"), lit(False))
    if wrong := rules.filter(~known).first():
        raise ValueError(f"A rule's verdict must be allow or block: {wrong}")
    entries = rules.select(col("verdict").alias("kind"), "host", "path")
    if blocklist is not None:
        entries = entries.union(blocklist.select(lit("listed"), "host", "path"))
    entries = entries.withColumn("host", _lower_ascii(col("host"))).fillna("", ["path"])
    can_fit = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    return checkpoint(entries.filter(can_fit))


def _key(kind: Column, entry: Column) -> Column:
    return concat(kind, lit(" "), entry)


def _keys(depths: list[int], lengths: list[int]) -> Column:
    """The key of every entry that would fit a row and has a depth and a path length in use."""

    def combined(ones: Column, others: Column, combine) -> Column:
        return flatten(
            transform(ones, lambda a: transform(others, lambda b: combine(a, b)))
        )

    def entry(depth: Column, length: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -depth)
        return concat(suffix, left(col("path"), length))

    within = F.filter(
        constant_array(lengths, "int"), lambda length: length <= F.length("path")
    )
    entries = combined(constant_array(depths, "int"), within, entry)
    return combined(
        entries, lit(list(_RULE_KINDS)), lambda text, kind: _key(kind, text)
    )


def _rule_precedence(key: Column) -> Column:
    """A fitting key, taken apart so that the deciding one is the greatest."""
    kind, entry = (get(split(key, " ", 2), part) for part in (0, 1))
    return struct(
        (kind != "listed").alias("is_rule"),
        F.length(entry).alias("length"),
        F.length(substring_index(entry, "/", 1)).alias("host_length"),
        (kind != "allow").alias("blocks"),
        entry.alias("entry"),
    )
