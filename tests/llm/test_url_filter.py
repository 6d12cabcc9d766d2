"""Tests for URL filter rules and the fallback tree classifier. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from swipesieve.llm.jobs import URL_RULES
from swipesieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_host_words,
    lexical_features,
)
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    PAGE_COLUMNS,
    column,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, roc_auc

LABELLED_URL_COLUMNS = "url string, blocked boolean"


def pages(spark, urls):
    return create_local_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)], PAGE_COLUMNS
    )


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        domain, *path = generate_text((seed, i), rng.randint(2, 4)).split()
        yield rng.choice(
            [
                (
                    f"https://www.{domain}.{rng.choice(['example', 'test'])}/{'/'.join(path)}",
                    False,
                ),
                (f"https://{domain}.example/{path[0]}.html?page={i}", False),
                (f"https://www.{domain}.invalid/{'/'.join(path)}", True),
                (
                    f"http://{rng.getrandbits(48):x}.example/?a={i}&b=2&c={rng.getrandbits(30)}",
                    True,
                ),
            ]
        )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(1, 600),
        (None, True),
        ("https://unlabelled.test/", None),
    ]
    return UrlClassifier.fit(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_URL_COLUMNS)),
        trees=5,
        max_examples=400,
    )


def test_classifies_unseen_hosts_by_lexical_features_and_suffix(spark, classifier):
    urls, labels = zip(*generate_labelled_urls(2, 300))
    verdicts = dict(
        classify_urls(pages(spark, urls), [], classifier)
        .select("page_id", "verdict")
        .collect()
    )
    assert (
        sum(
            (verdicts[page_id] == BLOCK) == label
            for page_id, label in enumerate(labels)
        )
        >= 294
    )


def test_unique_suffix_does_not_leak_label(spark):
    rng = random.Random(4)
    rows = [(f"http://a.test/file.{i:04d}", rng.random() < 0.5) for i in range(600)]
    model = UrlClassifier.fit(
        create_local_df(spark, rows, LABELLED_URL_COLUMNS), trees=2, depth=2
    )
    scores = dict(
        model.score(pages(spark, [url for url, _ in rows]))
        .select("url", "score")
        .collect()
    )
    assert (
        roc_auc([blocked for _, blocked in rows], [scores[url] for url, _ in rows])
        < 0.65
    )


def test_save_and_load_preserves_scores_with_or_without_trees(
    spark, classifier, tmp_path
):
    pages_df = pages(spark, [url for url, _ in generate_labelled_urls(3, 50)])
    for name, model in {
        "trained": classifier,
        "empty": UrlClassifier.fit(create_local_df(spark, [], LABELLED_URL_COLUMNS)),
    }.items():
        model.save(str(tmp_path / name))
        assert_same_rows(
            UrlClassifier.load(spark, str(tmp_path / name)).score(pages_df),
            model.score(pages_df).collect(),
        )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "://Ü.example.org/fr/http://example.com/de/": (
            "Ü.example.org",
            "/fr/http://example.com/de/",
            "org/fr/",
            ALLOW,
        ),
        "example.com/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    untrained_model = UrlClassifier.fit(
        create_local_df(spark, [], LABELLED_URL_COLUMNS)
    )
    result_df = classify_urls(pages(spark, expected), URL_RULES, untrained_model).drop(
        "score"
    )
    assert_same_rows(
        result_df, [(page_id, *row) for page_id, row in enumerate(expected.values())]
    )
    tied_rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    assert column(
        classify_urls(pages(spark, ["http://a.test/xyz"]), tied_rules, untrained_model),
        "verdict",
    ) == [BLOCK]


def test_lexical_features(spark):
    features = lexical_features(F.lit("x://a-1.b/c/d%20?e=1&f#g"))
    actual = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    assert (
        actual.length,
        actual.host_depth,
        actual.path_depth,
        actual.parameters,
        actual.escapes,
    ) == (24, 2, 2, 2, 1)
    assert (actual.digit_ratio, actual.host_entropy) == pytest.approx(
        (4 / 24, math.log2(5))
    )


def test_labels_urls_by_host_keywords_and_fits_single_class_data(spark):
    labelled_df = label_by_host_words(
        pages(spark, ["http://my-CASINO7.test/", "http://essex.test/casino", None])
    )
    assert column(labelled_df, "blocked") == [True, False, False]
    assert column(
        UrlClassifier.fit(labelled_df.filter("blocked")).score(pages(spark, [""])),
        "score",
    ) == [1.0]


def test_classifies_all_edge_case_rows(spark, classifier, as_if_huge):
    long_url = "http://a.test/" + "é9/" * 30_000
    rows = [
        (None, "http://a.test/", None),
        (1, None, None),
        (2, "", ""),
        (3, long_url, ""),
        (3, long_url, ""),
    ]
    actual = classify_urls(
        with_conflicting_columns(create_local_df(spark, rows, PAGE_COLUMNS)),
        URL_RULES,
        classifier,
    ).collect()
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in rows])
    assert all(row.verdict in (ALLOW, BLOCK) and 0 <= row.score <= 1 for row in actual)
    assert classify_urls(pages(spark, []), URL_RULES, classifier).collect() == []
