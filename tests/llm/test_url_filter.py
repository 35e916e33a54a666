import random

import pytest

from creaseline.llm.queries import URL_RULES
from creaseline.llm.url_filter import Rule, UrlModel, classify_urls, train_url_model
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support.compare import assert_rows

ALLOW_ALL = UrlModel(None, 0.0)
# All URLs are synthetic test data.
CASES = [
    (
        "https://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/x", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "x://m.example.com/de/a\nb#c",
        "m.example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    (
        "://É.org/fr/http://example.net/",
        "É.org",
        "/fr/http://example.net/",
        "org/fr/",
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_url_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def examples(spark, count, seed):
    rng, rows = random.Random(seed), []
    for index in range(count):
        blocked = index % 3 == 0
        parts = rng.sample(["news", "wiki", "docs", "shop", "blog", "maps"], 2)
        if blocked:
            parts[rng.randrange(2)] = rng.choice(["casino", "pills"])
        url = f"http://{parts[0]}{rng.randrange(999)}.example/{parts[1]}/{rng.randrange(999)}"
        rows.append((url, blocked))
    return spark.createDataFrame(
        [*rows, (None, True), ("x", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(examples(spark, 400, seed=1), max_examples=300)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    classified = classify_urls(
        make_url_df(spark, [case[0] for case in CASES * 2]), URL_RULES, ALLOW_ALL
    )
    assert_rows(classified, "url host path rule verdict", CASES * 2)


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [Rule("a.b", "/", blocks=False), Rule("b", "/x/", blocks=True)]
    assert_rows(
        classify_urls(make_url_df(spark, ["p://a.b/x/"]), rules, ALLOW_ALL),
        "rule",
        [("b/x/",)],
    )


def test_model_classifies_unseen_urls_by_host_and_path(spark, model):
    classified = classify_urls(examples(spark, 200, seed=2).dropna(), [], model)
    assert classified.filter("blocked <> (verdict = 'block')").count() <= 2


def test_rule_overrides_model(spark, model):
    pages = make_url_df(spark, ["http://casino1.example/pills/"])
    classified = classify_urls(pages, [Rule("example", "/", blocks=False)], model)
    assert_rows(classified.filter("block_probability > 0.9"), "verdict", [("allow",)])


def test_model_handles_edge_case_urls_and_conflicting_columns(spark, model):
    pages = with_conflicting_columns(
        make_url_df(spark, [None, "", "http://a/" + "é😀" * 50_000]), "host", "verdict"
    )
    classified = classify_urls(pages, URL_RULES, model)
    assert (
        classified.filter(
            "block_probability BETWEEN 0 AND 1 AND host <> 'extra'"
        ).count()
        == 3
    )
    assert preserves_conflicting_columns(classified)


@pytest.mark.parametrize(
    ("condition", "verdict"), [("blocked", "block"), ("false", "allow")]
)
def test_single_class_or_empty_training_set_gives_constant_model(
    spark, condition, verdict
):
    constant_model = train_url_model(examples(spark, 9, seed=1).filter(condition))
    assert_rows(
        classify_urls(make_url_df(spark, ["a://b"]), [], constant_model),
        "verdict",
        [(verdict,)],
    )
