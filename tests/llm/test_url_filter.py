import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartera.llm.logistic import fit_logistic, sigmoid
from cartera.llm.queries import URL_RULES
from cartera.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from cartera.sources.literals import literal_rows
from tests.llm.corpus import prose
from tests.support import row_multiset, explain_plan, collect_rows


def generate_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        host = prose(rng, 1)
        path = prose(rng, 1)
        blocked = i % 4 == 0
        if blocked and rng.random() < 0.5:
            host += rng.choice(["casino", "-pills"])
        elif blocked:
            path += "/jackpot"
        yield f"https://{host}.test/{path}", blocked


def create_labelled_df(spark, rows):
    return literal_rows(spark, list(rows), "url STRING, blocked BOOLEAN")


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_labelled_df(
            spark, [*generate_urls(0, 300), (None, True), ("x://y", None)]
        )
    )


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1, 0])
    row_indices, col_indices = np.indices(features.shape).reshape(2, -1)
    weights = fit_logistic(
        row_indices, col_indices, features.ravel(), labels, width=3, ridge=0.1
    )
    assert np.allclose(weights, [2, -1, 0], atol=0.1)


def test_classifies_unseen_urls_by_host_or_path_without_shuffle(spark, model):
    classified_df = classify_urls(
        create_labelled_df(spark, generate_urls(1, 1_000)), model
    )
    confusion_matrix = row_multiset(classified_df, "blocked", "verdict")
    assert confusion_matrix[True, BLOCK] + confusion_matrix[False, ALLOW] >= 990
    assert "Exchange" not in explain_plan(classified_df)


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "http://a.net/x?y": ("a.net", "/x", "net/", BLOCK),
        "X://Casino.EXAMPLE.net/en/#/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", BLOCK),
        "http://org/fr/jackpot": ("org", "/fr/jackpot", "org/fr/", ALLOW),
        "http://ka.net?to=http://a.net/": ("ka.net", "", None, ALLOW),
        "http://Éka.net:80/\nlo": ("Éka.net:80", "/\nlo", None, ALLOW),
        "http://kacasino.test/": ("kacasino.test", "/", None, BLOCK),
        "x://ka.test/" + "lo" * 200_000: ("ka.test", "/" + "lo" * 200_000, None, ALLOW),
        "casino.net/jackpot": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = create_labelled_df(spark, [(url, None) for url in expected] * 2)
    pages_df = pages_df.withColumns(
        {name: lit("own") for name in ("HOST", "rule", "row", "ruling")}
    )
    classified_df = classify_urls(pages_df, model, URL_RULES)
    actual = row_multiset(
        classified_df, "url", "HOST", "path", "rule", "verdict", "ruling"
    )
    assert actual == {(url, *outcome, "own"): 2 for url, outcome in expected.items()}


def test_first_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    classified_df = classify_urls(
        create_labelled_df(spark, [("http://a.test/xy", None)]), model, rules
    )
    assert collect_rows(classified_df, "rule", "verdict") == [("a.test/", ALLOW)]


def test_empty_training_data_allows_all_urls_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = train_url_model(create_labelled_df(spark, []))
    classified_df = classify_urls(
        create_labelled_df(spark, generate_urls(2, 8)), untrained_model
    )
    assert row_multiset(classified_df, "verdict") == {(ALLOW,): 8}
    assert collect_rows(classify_urls(create_labelled_df(spark, []), model)) == []
