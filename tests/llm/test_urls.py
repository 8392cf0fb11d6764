"""Tests for URL classification against a brute-force check of every rule on every URL. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from snapledger.llm.urls import classify_urls
from tests.llm.corpus import ascii_lower, documents
from tests.support import bag

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.b/x",
        "://",
        "x://a",
        "x://A.B?/x",
        "x://a.b#/x",
        "x://.a/",
        "x://a./x",
        "x://a:80/x",
    ),
    *("x://É.a/é", "x://a/x\ny", "x://b/?u=y://a/x", "x://a.b/" + "x" * 100_000),
]


def apply_url_rules(spark, urls, rules, **options):
    pages_df = documents(spark, [(url,) for url in urls], "url STRING")
    return classify_urls(
        pages_df,
        documents(spark, rules, "host STRING, path STRING, verdict STRING"),
        **options,
    )


def reference_url_verdict(url: str | None, rules) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            ascii_lower(domain) + (prefix or ""),
            verdict,
        )
        for domain, prefix, verdict in rules
        if domain
        and verdict
        and f".{host}".endswith(f".{ascii_lower(domain)}")
        and path.startswith(prefix or "")
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def make_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "A", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("xy/é", k=rng.randint(0, max_length)))

    rules = [
        (make_host(3), make_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    rules += [
        ("b", None, "block"),
        (None, "/", "block"),
        ("a", "/", None),
        ("a", "/#", "block"),
        ("", "", "block"),
    ]
    urls = [
        f"https://{make_host(4)}{make_path(5)}{rng.choice(['', '?q', '#f'])}"
        for _ in range(1500)
    ]
    urls += [*EDGE_CASE_URLS, *[urls[0]] * 700]
    actual_df = apply_url_rules(spark, urls, rules)
    assert bag(actual_df.select("url", "host", "path", "rule", "verdict")) == bag(
        reference_url_verdict(u, rules) for u in urls
    )
    assert bag(actual_df.select("key", "document").distinct()) == bag([("own", "own")])


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    verdicts_df = apply_url_rules(spark, ["x://a/"], [], default="block").select(
        "rule", "verdict"
    )
    assert bag(verdicts_df) == bag([(None, "block")])
    assert apply_url_rules(spark, [], [("a", "/", "block")]).collect() == []
