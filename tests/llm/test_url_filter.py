"""Tests for URL filter verdicts, checked against brute-force rule matching."""

import random

import pytest

from itinera.llm import digest_array, queries
from itinera.llm.sql_equivalents import URL_VERDICTS
from itinera.llm.url_filter import RULE_SCHEMA, index_rules, with_url_verdicts
from tests.llm.support import SAMPLE_FOLDER, get_executed_plan
from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows


@pytest.fixture(scope="module")
def rules(spark):
    return index_rules(create_df(spark, queries.URL_RULES, RULE_SCHEMA))


def test_query_matches_sql_without_shuffle(spark):
    result_df = queries.url_verdicts(spark, SAMPLE_FOLDER)
    assert_matches_sql(result_df, SAMPLE_FOLDER, URL_VERDICTS)
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "html" not in get_executed_plan(result_df)


def test_handles_edge_case_and_very_long_urls(spark, rules):
    long_host = "a." * 200_000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x\n://É.org/fr/é\n://b.net/#/",
            "É.org",
            "/fr/é\n://b.net/",
            "org/fr/",
            "allow",
        ),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
    ]
    assert_rows_equal(
        with_url_verdicts(
            create_df(spark, [row[:1] for row in expected], "url string"), rules
        ),
        expected,
    )


@pytest.mark.parametrize("key_bits", [4, 64])
def test_sharded_index_matches_brute_force_despite_key_collisions(
    spark, monkeypatch, key_bits
):
    monkeypatch.setattr(digest_array, "_SHARD_BYTES", 2000)
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randrange(1, 4)))

    verdict_by_rule = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    expected = []
    for host, path in (generate_host_and_path() for _ in range(1500)):
        matching_rules = [
            rule
            for rule in verdict_by_rule
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"https://{host}{path}",
                host,
                path,
                longest_match and "".join(longest_match),
                verdict_by_rule.get(longest_match, "block"),
            )
        )
    rules_df = create_df(
        spark,
        [(*rule, verdict) for rule, verdict in verdict_by_rule.items()],
        RULE_SCHEMA,
    )
    index = index_rules(rules_df, key_bits=key_bits)
    assert len(index.entries.files) > 1
    assert_rows_equal(
        with_url_verdicts(
            create_df(spark, [row[:1] for row in expected], "url string"),
            index,
            "block",
        ),
        expected,
    )


def test_handles_edge_case_and_duplicate_rules(spark):
    edge_case_rules = [
        ("A.it", None, "block"),
        ("b.it", "/", "allow"),
        ("b.it", "/", "block"),
    ]
    edge_case_rules += [(None, "/", "block"), ("c.it", "/", None)]
    pages_df = create_df(
        spark, [("x://a.it",), ("x://b.it/",), ("x://c.it/",)], "url string"
    )
    result_df = with_url_verdicts(
        pages_df, index_rules(create_df(spark, edge_case_rules * 2, RULE_SCHEMA))
    )
    assert_rows_equal(
        result_df.select("rule", "verdict"),
        [("a.it", "block"), ("b.it/", "block"), (None, "allow")],
    )


def test_preserves_duplicates_and_overwrites_conflicting_columns(spark, rules):
    pages_df = create_df(
        spark,
        [(None, "x://a.net/", 1, 2)] * 2,
        "page_id long, url string, host int, verdict int",
    )
    assert_rows_equal(
        with_url_verdicts(pages_df, rules),
        [(None, "x://a.net/", "a.net", "block", "/", "net/")] * 2,
    )


def test_handles_empty_tables(spark, rules):
    assert (
        collect_rows(with_url_verdicts(create_df(spark, [], "url string"), rules)) == []
    )
    empty_index = index_rules(create_df(spark, [], RULE_SCHEMA))
    result_df = with_url_verdicts(
        create_df(spark, [("x://a.net/",)], "url string"), empty_index
    )
    assert collect_rows(result_df.select("rule", "verdict")) == [(None, "allow")]


def test_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="allowed"):
        index_rules(create_df(spark, queries.URL_RULES, RULE_SCHEMA), max_bytes=10)
