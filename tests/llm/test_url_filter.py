"""Test URL parsing, rule matching and classification. All URLs are synthetic."""

import random

import pytest

from showloom.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import VOCABULARY, table

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "docs.example.org", "/es"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]
CASES = [
    (
        "HTTPS://WWW.Example.ORG/es/Ä?x=/1#y",
        "www.example.org",
        "/es/Ä",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/es", "example.org", "/es", "org/", ALLOW),
    (
        "http://docs.example.org/es/1",
        "docs.example.org",
        "/es/1",
        "docs.example.org/es",
        ALLOW,
    ),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
    ("http://example.org?next=http://b.org/", "example.org", "", None, ALLOW),
    ("http://Ü.example.org:80/es/\n1#a?b", "Ü.example.org:80", "/es/\n1", None, ALLOW),
    ("://tie.test", "tie.test", "", "tie.test", BLOCK),
    ("://tie.test", "tie.test", "", "tie.test", BLOCK),
    ("file:///" + "a" * 100_000, "", "/" + "a" * 100_000, None, ALLOW),
    ("example.org/es/1", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def create_labelled_urls_df(spark, seed, count):
    """Generate labelled URLs, a third of which are blocked due to a keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host, folder, page = rng.sample(VOCABULARY, 3)
        host += {0: "casino", 2: "jackpot"}.get(i % 6, "")
        folder += {1: "jackpot", 3: "casino"}.get(i % 6, "")
        rows.append((f"https://{host}.test/{folder}/{page}", i % 6 < 2))
    return table(
        spark,
        [*rows, (None, False), ("https://unlabelled.test/", None)],
        "url string, blocked boolean",
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    allow_all_model = fit_url_model(table(spark, [], "url string, blocked int"))
    classified_df = classify_urls(
        table(spark, [case[:1] for case in CASES], "url string"), allow_all_model, RULES
    )
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)


def test_classifies_unseen_urls_and_distinguishes_host_from_path(spark):
    model = fit_url_model(create_labelled_urls_df(spark, 1, 2000), max_rows=600)
    classified_df = classify_urls(
        create_labelled_urls_df(spark, 2, 600).dropna(), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 0.98 * 600
    overridden_df = classify_urls(
        create_labelled_urls_df(spark, 2, 60), model, [UrlRule(ALLOW, "test")]
    )
    assert collect_sorted(overridden_df.select("verdict").distinct()) == [(ALLOW,)]


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValueError, match="Every rule"):
        classify_urls(table(spark, [], "url string"), None, [UrlRule("deny", "org")])
