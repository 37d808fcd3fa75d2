"""Tests for URL filtering. The URLs and rules are synthetic."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skirmish.llm import url_filters
from tests.expected import assert_same_rows, run_sql
from tests.llm.corpora import to_multiset

PAGE_SCHEMA = "page_id long, url string"


def parse_rule_lines(spark, lines):
    return url_filters.parse_rules(
        spark.createDataFrame([(line,) for line in lines], "value string")
    )


def test_verdicts_match_reference_sql_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = url_filters.url_verdicts(spark, medium_dir).drop("canonical_rule")

    expected = run_sql(url_filters.VERDICTS_SQL, medium_dir)
    expected = [row | {"verdict": row["verdict"] or "allow"} for row in expected]
    assert_same_rows(verdicts_df.toArrow().to_pylist(), expected)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/" + "x/" * 50_000
    cases = [
        (None, "", "", None, "allow", None),
        ("", "", "", None, "allow", None),
        ("example.net/de/", "", "", None, "allow", None),
        (
            "HTTP://Www.Example.NET/en/A?q=/de/",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
            None,
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block", None),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block", None),
        ("http://planet/x://a.net/", "planet", "/x://a.net/", None, "allow", None),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow", None),
        ("http://a.net?x", "a.net", "", None, "block", "net/"),
        ("http://me@a.net.:80/", "me@a.net.:80", "/", None, "block", "net/"),
        ("http://a.net@a.org/", "a.net@a.org", "/", None, "allow", None),
        (
            "x://example.com/a/..//%64e/.",
            "example.com",
            "/a/..//%64e/.",
            None,
            "block",
            "example.com/de/",
        ),
        ("http://example.com/%zz/de/", "example.com", "/%zz/de/", None, "allow", None),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/", "block", None),
    ]
    cases += cases[-3:]
    pages_df = spark.createDataFrame([(None, case[0]) for case in cases], PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: F.lit("extra") for name in ("host", "verdict", "winner", "row")}
    )
    rules_df = parse_rule_lines(spark, url_filters.DEFAULT_RULES)

    verdict_rows = url_filters.evaluate_urls(pages_df, rules_df).collect()
    allowed_rows = url_filters.drop_blocked(pages_df, rules_df).collect()

    assert to_multiset(verdict_rows) == to_multiset((None, *case[1:]) for case in cases)
    assert to_multiset(allowed_rows) == to_multiset(
        (None, case[0], *["extra"] * 4) for case in cases if case[4] == "allow"
    )


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(4, 1 << 20), (1, 0)])
def test_rule_evaluation_matches_brute_force(
    spark, spread_out, monkeypatch, prefix_bytes, broadcast_bytes
):
    # With a one-byte hash prefix, most hits are false positives that only the full digest rejects.
    monkeypatch.setattr(url_filters, "PREFIX_BYTES", prefix_bytes)
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        path = "/" + "".join(rng.choices("xyé/", k=rng.randint(0, max_path_length)))
        return host, re.sub("/+", "/", path)

    rules = [
        (*generate_host_and_path(4, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [generate_host_and_path(6, 7) for _ in range(600)] + [("a.b", "/x")] * 300
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(None, "block"))[-2:],
                None,
            )
        )
    pages = [
        (page_id, f"https://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]

    verdicts_df = url_filters.evaluate_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        spark.createDataFrame(
            [*rules, (None, None, None)], "host string, path string, verdict string"
        ),
        default="block",
    )

    assert to_multiset(verdicts_df.collect()) == to_multiset(expected)


def test_parses_rules_and_rejects_invalid_lines(spark):
    lines = [
        "# ads",
        None,
        " ",
        "*.ads.test",
        "allow\tads.test/about  # harmless",
        "block .b.test/",
    ]

    assert sorted(parse_rule_lines(spark, lines).collect()) == [
        ("ads.test", "", "block"),
        ("ads.test", "/about", "allow"),
        ("b.test", "/", "block"),
    ]
    with pytest.raises(SparkRuntimeException, match="deny a.test"):
        parse_rule_lines(spark, ["deny a.test"]).collect()


def test_handles_empty_pages_or_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.net/")], PAGE_SCHEMA)

    assert (
        url_filters.evaluate_urls(
            pages_df.limit(0), parse_rule_lines(spark, ["net"])
        ).collect()
        == []
    )
    assert (
        url_filters.evaluate_urls(pages_df, parse_rule_lines(spark, [])).first().verdict
        == "allow"
    )
