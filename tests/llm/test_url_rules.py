"""Tests for URL rules against hand-written cases and brute-force matching."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import pytest

from cohortline.llm.queries import SITE_RULES
from cohortline.llm.url_rules import (
    UrlRule,
    find_candidate_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.helpers import get_physical_plan, settings
from tests.llm.corpora import (
    assert_no_python_or_cross_join,
    table,
    add_conflicting_columns,
)

RULES_SCHEMA = "pattern string, verdict string, priority int"
CASES = [
    (
        "http://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=http://org/fr/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://a.org/x.net/", "a.org", "/x.net/", None, "allow"),
    ("x://É.example.com/de/\n", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("http://my-casino.com", "my-casino.com", "", "*^casino^*", "block"),
    ("http://casinos.com/casino", "casinos.com", "/casino", None, "allow"),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
    ("http://a.b/(c+)", "a.b", "/(c+)", "a.b/(c+)", "block"),
    ("http://net" + "/a" * 50_000, "net", "/a" * 50_000, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts_match_expected_cases(spark):
    extra_rules = [
        ("a.b/(c+)", "allow"),
        *((rule, "block") for rule in ("*^casino^*", "a.b/(c+)")),
    ]
    extra_rules.append((None, "block"))
    rules = create_rule_table(
        spark, [*SITE_RULES, *SITE_RULES, *(UrlRule(*rule) for rule in extra_rules)]
    )
    pages = table(spark, [case[:1] for case in CASES] * 2, "url string")
    verdicts_df = apply_url_rules(
        add_conflicting_columns(pages, "host", "pattern", "target", "token"), rules
    )
    actual = verdicts_df.select("url", "host", "path", "pattern", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(CASES * 2, key=str)
    assert_no_python_or_cross_join(get_physical_plan(verdicts_df))


@pytest.mark.parametrize("broadcast_rows", ["1000000", "2"])
def test_indexed_rule_lookup_matches_brute_force(spark, broadcast_rows):
    rng = random.Random(4)

    def join_random_parts(separator: str, *extra_parts: str) -> str:
        parts = ["a", "ab", "b1", "c-d", *extra_parts]
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    patterns = {
        f"{join_random_parts('.', 'a*', '*b')}/{join_random_parts('/', '*', 'b*')}"
        for _ in range(80)
    }
    urls = {(join_random_parts("."), "/" + join_random_parts("/")) for _ in range(300)}

    def matches_url(pattern: str, host: str, path: str) -> bool:
        rule_host, _, rule_path = pattern.partition("/")
        host_globs = rule_host, f"*.{rule_host}"
        return any(fnmatchcase(host, glob) for glob in host_globs) and fnmatchcase(
            path, f"/{rule_path}*"
        )

    patterns_by_precedence = sorted(patterns, key=lambda rule: (len(rule), rule))
    expected = {
        url: rule
        for rule in patterns_by_precedence
        for url in urls
        if matches_url(rule, *url)
    }
    with settings(spark, {"spark.cohortline.broadcastRows": broadcast_rows}):
        pages = table(
            spark, [(f"https://{host}{path}",) for host, path in urls], "url string"
        )
        verdicts_df = apply_url_rules(
            pages, table(spark, [(rule, "block", 0) for rule in patterns], RULES_SCHEMA)
        )
        actual = {
            (row.host, row.path): row.pattern
            for row in verdicts_df.collect()
            if row.pattern
        }
    assert actual == expected and 20 < len(actual) < len(urls)


def test_candidate_rules_are_selected_by_rare_tokens(spark):
    rules = table(
        spark, [(f"site{i}.example.com", "block", 0) for i in range(50)], RULES_SCHEMA
    )
    targets = table(
        spark, [(f"site{i}.example.com/",) for i in range(80)], "target string"
    )
    assert find_candidate_rules(targets, rules).count() == 50


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        table(spark, [], "url string"), create_rule_table(spark, SITE_RULES)
    ).isEmpty()
    pages = table(spark, [("http://a.net/",)], "url string")
    assert (
        apply_url_rules(pages, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
