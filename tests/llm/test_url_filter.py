import random
import re

import pytest

from flowtally.frames import create_small_dataframe
from flowtally.llm.queries import URL_RULES
from flowtally.llm.url_filter import UrlRule, TermBlocklist, classify_urls
from tests.support import assert_same_rows, get_query_plan, collect_rows


def make_urls_df(spark, urls):
    return create_small_dataframe(
        spark,
        ((url, 7, 7, 7) for url in urls),
        "url string, host int, rule int, name int",
    )


def test_url_rules_take_precedence_over_term_blocklist(spark):
    long_path = "/" + "a" * 1_000_000
    # All URLs are synthetic test data.
    cases = [
        (
            "http://A.Example.NET/en/xxx",
            "a.example.net",
            "/en/xxx",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("ftp://org/fr/#/de/", "org", "/fr/", "org/fr/", "allow"),
        ("http://É.planet/a\nb?u=http://net/", "É.planet", "/a\nb", None, "allow"),
        *[
            (
                "https://example.com/de/",
                "example.com",
                "/de/",
                "example.com/de/",
                "block",
            )
        ]
        * 2,
        ("http://x.test/%58XX1", "x.test", "/%58XX1", None, "block"),
        ("http://online-casino.test", "online-casino.test", "", None, "block"),
        ("http://poker.test/?q=jackpot", "poker.test", "/", None, "block"),
        ("http://free-casino.test", "free-casino.test", "", None, "block"),
        ("http://payday.test/loans", "payday.test", "/loans", None, "block"),
        (
            "http://cheap.test/win-a-free-trip",
            "cheap.test",
            "/win-a-free-trip",
            None,
            "allow",
        ),
        ("http://casino.test/casino", "casino.test", "/casino", None, "allow"),
        ("http://adult.test/bonus", "adult.test", "/bonus", None, "allow"),
        ("http://sussex.test/xxxl/poker", "sussex.test", "/xxxl/poker", None, "allow"),
        (f"http://x.test{long_path}#warez", "x.test", long_path, None, "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, (case[0] for case in cases)), URL_RULES
    )
    assert_same_rows(
        collect_rows(classified_df.select("url", "host", "path", "rule", "verdict")),
        cases,
    )
    assert "Exchange" not in get_query_plan(classified_df)


def test_blocklist_hits_match_per_term_regex_search(spark):
    blocklist = TermBlocklist(["ab", "a b"], {"a": 1.0, "b": 0.5, "bab": 2.0})
    rng = random.Random(1)
    urls = ["".join(rng.choices("aabb-/1é", k=12)) for _ in range(500)]

    def build_expected_row(url):
        def count_matches(term):
            return len(
                re.findall(f"(?<![abé])(?={term}(?![abé]))", url.replace("-", " "))
            )

        weights = [
            weight for term, weight in blocklist.soft.items() if count_matches(term)
        ]
        return (
            url,
            sum(map(count_matches, blocklist.strict)),
            len(weights),
            float(sum(weights)),
        )

    classified_df = classify_urls(make_urls_df(spark, urls), vocabulary=blocklist)
    hits_df = classified_df.select("url", "strict_hits", "soft_terms", "soft_weight")
    assert_same_rows(collect_rows(hits_df), list(map(build_expected_row, urls)))


def test_accepts_empty_inputs_and_rejects_invalid_rules(spark):
    assert classify_urls(make_urls_df(spark, [])).count() == 0
    assert (
        classify_urls(make_urls_df(spark, ["xxx"]), (), TermBlocklist((), {}))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError):
        UrlRule("deny", "net")
