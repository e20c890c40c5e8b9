"""Tests that URL rules and blocklists match a linear search despite Bloom filter false positives.

All URLs and credentials here are fake.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeflume.llm.queries import URL_RULES
from lakeflume.llm.url_filter import MAX_BLOCKS, BlockedBloomFilter, filter_urls
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan


def run_url_filter(spark, urls, rules=URL_RULES, listed=(), max_blocks=MAX_BLOCKS):
    return filter_urls(
        add_conflicting_columns(create_df(spark, "url string", zip(urls))),
        create_df(spark, "host string, path string, verdict string", rules),
        create_df(spark, "url string", zip(listed)),
        max_blocks,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://example.net/EN/#://b.org/fr/", "example.net", "/EN/", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        (
            "ftp://É.org/fr/" + "x" * 99_999,
            "É.org",
            "/fr/" + "x" * 99_999,
            "org/fr/",
            "allow",
        ),
        ("http://example.net?q", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("example.net/a", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected])
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert {row.hits for row in result_df.collect()} == {"hits"}


def test_blocklist_matches_canonical_urls_and_rules_take_precedence(spark):
    blocklist = [
        "http://a.test/page/?b=2&a=1",
        "https://www.spam.test",
        "http://x.org/",
        None,
        "junk",
    ]
    expected = [
        ("https://user@WWW.A.test:8080/page?a=1&utm_source=feed&b=2#top", "block"),
        ("http://a.test/page?a=1", "allow"),
        ("http://m.a.test/page?a=1&b=2", "allow"),
        ("http://deep.m.spam.test./any/page", "block"),
        ("http://nospam.test/", "allow"),
        ("http://x.org/en/", "block"),
        ("http://x.org/fr/", "allow"),
        (None, "allow"),
    ]
    result_df = run_url_filter(spark, [url for url, _ in expected], listed=blocklist)
    assert_same_rows(result_df.select("url", "verdict"), expected)


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_random_rules_match_brute_force_even_with_saturated_bloom_filter(
    spark, max_blocks
):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    def get_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (-len(domain + prefix), verdict != "block", domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *min(matching_rules, default=(None, "allow"))[-2:]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    result_df = run_url_filter(
        spark, urls, [*rules, (None, "/", "block")], max_blocks=max_blocks
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [get_expected_row(*p) for p in url_parts],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(22_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 2000"), 2000)
    matched_df = keys_df.filter(bloom.might_contain(F.col("key")))
    assert matched_df.filter("id < 2000").count() == 2000 and matched_df.count() < 2200


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, ["http://example.net/"], rules=[]).first().verdict
        == "allow"
    )


def test_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(run_url_filter(spark, ["http://example.net/"])),
    )
