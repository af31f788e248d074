"""Test that URL filtering applies matching rules and otherwise falls back to the model. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, check_operator_contract, table
from tillwatch.llm.jobs import URL_RULES
from tillwatch.llm.url_examples import generate_training_urls
from tillwatch.llm.url_filter import UrlRule, fit_url_model, classify_urls


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_training_urls(spark))


def collect_url_verdicts(spark, model, urls, rules=()):
    return collect_sorted(
        classify_urls(
            table(spark, "page_id bigint, url string", enumerate(urls)), model, rules
        )
    )


def test_url_parsing_and_rule_matching(spark, model):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://casino.notexample.org/es/": (
            "casino.notexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        "ftp://com/de/\nx://y": ("com", "/de/\nx://y", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "https://poker-palace.example.com/en/7": (
            "poker-palace.example.com",
            "/en/7",
            None,
            "block",
        ),
        "https://poker-palace.example.com/fr/7": (
            "poker-palace.example.com",
            "/fr/7",
            "com/fr/",
            "allow",
        ),
    }
    results = collect_url_verdicts(spark, model, cases, URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == list(
        cases.values()
    )


def test_rule_precedence(spark, model):
    rules = [UrlRule("block", "test", "/ab"), UrlRule("allow", "a.test")]
    rules += [UrlRule("allow", "b.test"), UrlRule("block", "b.test")]
    assert [
        row.verdict
        for row in collect_url_verdicts(
            spark, model, ["x://a.test/ab", "x://b.test/"], rules
        )
    ] == ["allow", "block"]


def test_classifies_held_out_urls(spark, model):
    is_correct = (F.col("verdict") == "block") == F.col("blocked")
    assert (
        classify_urls(generate_training_urls(spark, 2000, seed=1), model)
        .filter(is_correct)
        .count()
        > 0.97 * 2000
    )


def test_model_distinguishes_host_and_path_features(spark):
    labelled_urls = [(f"x://zork{i}.test/page", True) for i in range(30)] + [
        (None, True)
    ]
    labelled_urls += [(f"x://page{i}.test/zork", False) for i in range(30)] + [
        ("x://a", None)
    ]
    custom_model = fit_url_model(
        table(spark, "url string, blocked boolean", labelled_urls * 2)
    )
    results = collect_url_verdicts(
        spark, custom_model, ["x://zork.test/page", "x://page.test/zork"]
    )
    assert [row.verdict for row in results] == ["block", "allow"]


def test_empty_training_set_allows_all_urls(spark):
    untrained_model = fit_url_model(table(spark, "url string, blocked boolean", []))
    assert [
        (row.score, row.verdict)
        for row in collect_url_verdicts(spark, untrained_model, ["x://casino.test/"])
    ] == [(0, "allow")]


def test_handles_edge_case_rows(spark, model):
    long_url = f"x://a.test/{'casino/' * 10**5}"
    results = check_operator_contract(
        spark, lambda df: classify_urls(df, model, URL_RULES), long_url, "url"
    )
    for row in (results["null"], results["empty"]):
        assert (row.host, row.path, row.rule, row.verdict) == ("", "", None, "allow")
    assert (results["text"].score, results["text"].verdict) == (1, "block")
