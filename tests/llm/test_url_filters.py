"""Tests that Bloom filter cascade lookups are exact and URL verdicts match brute-force rule evaluation."""

from random import Random

import pytest
from pyspark.sql.functions import col

from examlake.llm import queries, url_filters
from examlake.llm.url_filters import BloomCascade, filter_urls
from tests.building import make_df
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.building import (
    run_corpus_sql,
    plan_uses_operator,
    with_conflicting_columns,
)

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def keys(spark, start: int, end: int, step: int = 1):
    return spark.range(start, end, step).select(col("id").cast("string").alias("key"))


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = keys(spark, 0, 100_000)
    cascade = BloomCascade.build(keys(spark, 0, 120_000, 7), universe_df)
    key = col("key")
    is_member = key.cast("int") % 7 == 0
    assert len(cascade.levels) >= 4
    assert (
        universe_df.where(cascade.levels[0].might_contain(key) != is_member).count()
        > 1000
    )
    assert universe_df.where(cascade.contains(key) != is_member).count() == 0
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 120_000 / 7


def test_rejects_key_set_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "MAX_LEVEL_BITS", 1024)
    with pytest.raises(ValueError, match="don't fit"):
        BloomCascade.build(keys(spark, 0, 1000), keys(spark, 0, 10))


def test_random_rules_and_urls_match_brute_force(spark):
    rng = Random(1)

    def make_host_path(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = {
        rule: rng.choice(["allow", "block"])
        for _ in range(300)
        if len("".join(rule := make_host_path(3, 4))) > 3
    }
    host_paths = [make_host_path(5, 7) for _ in range(3000)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        url = f"http://{host.upper()}{path}?q=/"
        expected.append(
            (
                url,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages_df = make_df(spark, PAGES_SCHEMA, [(0, row[0]) for row in expected])
    result_df = filter_urls(
        pages_df,
        make_df(
            spark, RULES_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
        ),
        "block",
    )
    assert_rows(result_df, expected, *VERDICT_COLUMNS)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("NET", "/", "block"),
        ("ok.net", None, "allow"),
        ("two.org", "x", "allow"),
        ("two.org", "/x", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "perhaps"),
    ]
    long_host = "a." * 100_000 + "net"
    long_path = "/" + "p" * 1_000_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net#/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        *[("x://É.Net/A\nb?u=http://ok.net/", "É.net", "/A\nb", "net/", "block")] * 2,
        ("://www.ok.net/any", "www.ok.net", "/any", "ok.net", "allow"),
        ("http://two.org/xy", "two.org", "/xy", "two.org/x", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(None, row[0]) for row in expected]),
        "host key Verdict length",
    )
    assert_rows(
        filter_urls(pages_df, make_df(spark, RULES_SCHEMA, rules)),
        expected,
        *VERDICT_COLUMNS,
    )


def test_handles_empty_inputs(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.net/")])
    rules_df = make_df(spark, RULES_SCHEMA, [("net", "/", "block")])
    assert_rows(
        filter_urls(pages_df, rules_df.limit(0)), [(None, "allow")], "rule", "verdict"
    )
    assert_rows(filter_urls(pages_df.limit(0), rules_df), [])


def test_sample_pages_match_reference_sql_without_join(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert not plan_uses_operator(
        result_df, "Join", "Exchange", "Python", "Arrow", "Pandas"
    )
    assert_tables_equal(
        result_df, run_corpus_sql(corpus_dir, queries.URL_VERDICTS_SQL, "pages")
    )
