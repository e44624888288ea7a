"""Test URL rules against a brute-force reference and check the Bloom filter cascade is exact."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from prepwright.llm import cascade, url_filter
from prepwright.llm.queries import URL_RULES
from prepwright.sources.inline import inline_table
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_operators,
    with_conflicting_columns,
)

RULES_SCHEMA = "verdict string, host string, path string"
RULES = [*URL_RULES, ("allow", "both.org", "/"), ("block", "both.org", "/")]
RULES += [("allow", "a.tie.org", "/"), ("block", "tie.org", "/en")]
BLOCKLIST = [("bad.net", ""), ("bad.com", ""), ("half.org", "/es/ x")]

# All URLs are synthetic test data.
HOSTS = """example.com www.example.com a.WWW.Example.com wwwexample.com com telecom x.net bad.net
    m.bad.net notbad.net bad.com half.org both.org a.tie.org example.com:80 É.com .com""".split()
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/en/1?x=/fr/",
    "/es/ x#top",
    "/fr/",
    "?q=/en/",
    "#/en/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.com/en/",
    "://",
    "a://x.net/fr/?u=http://b.com/",
    "x\n://a\n.com/\n",
]
URLS += [URLS[3], "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000]


def brute_force(url, rules, blocklist):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches(domain, prefix):
        return f".{host}".endswith(f".{domain}") and path.startswith(prefix)

    matched_rules = [
        (len(h + p), len(h), verdict, h + p) for verdict, h, p in rules if matches(h, p)
    ]
    if matched_rules:
        return host, path, max(matched_rules)[3], max(matched_rules)[2]
    return (
        host,
        path,
        None,
        "block" if any(matches(*entry) for entry in blocklist) else "allow",
    )


def run_url_filter(spark, urls, rules, blocklist):
    return url_filter.classify_urls(
        with_conflicting_columns(
            inline_table(spark, [(url,) for url in urls], "url string")
        ),
        inline_table(spark, rules, RULES_SCHEMA),
        inline_table(spark, blocklist, "host string, path string"),
    )


@pytest.mark.parametrize("by_cascade", [True, False])
def test_verdicts_match_brute_force_reference(spark, monkeypatch, by_cascade):
    if not by_cascade:
        monkeypatch.setattr(url_filter, "MAX_CASCADE_ENTRIES", 3)
    noop_entries = [(None, None), ("", ""), ("x.ne", "t"), ("BAD.net", None)]
    result_df = run_url_filter(spark, URLS, RULES, BLOCKLIST + noop_entries)
    assert_no_python_operators(result_df)
    assert bool(re.search("Join|Exchange", get_physical_plan(result_df))) != by_cascade

    rows = collect_rows(result_df)
    assert len(rows) == len(URLS)
    assert_conflicting_columns_preserved(rows, "host", "path", "rule")
    for row in rows:
        actual = row["host"], row["path"], row["rule"], row["verdict"]
        assert actual == brute_force(row["url"], RULES, BLOCKLIST)


def test_handles_empty_urls_rules_and_blocklist(spark):
    assert run_url_filter(spark, [], RULES, BLOCKLIST).isEmpty()
    assert {
        row.verdict for row in run_url_filter(spark, URLS[:5], [], []).collect()
    } == {"allow"}


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, URLS, [("deny", "com", "/")], [])


def test_multi_level_cascade_membership_is_exact(spark, monkeypatch):
    monkeypatch.setattr(cascade, "LEAST_HASHES", 4)
    universe_df = spark.range(30_000).select(col("id").alias("key"))
    members_df = spark.range(0, 45_000, 15).select(col("id").alias("key"))
    filters = cascade.Cascade.of(members_df, universe_df)
    assert len(filters.levels) >= 4
    assert 64 * sum(len(level.words) for level in filters.levels) < 16 * 3000
    assert universe_df.filter(
        filters.contains(col("key")) != (col("key") % 15 == 0)
    ).isEmpty()
