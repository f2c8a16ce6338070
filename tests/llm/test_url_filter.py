import math
import random
import re
from collections import Counter

import pytest

from telemill.llm import url_filter
from telemill.llm.url_filter import (
    SITE_RULES,
    UrlRule,
    evaluate_on_holdout,
    classify_urls,
    page_url_verdicts,
    train_url_model,
)
from tests.llm import samples

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"


def reference_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching, key=lambda rule: len(rule.host + rule.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def assert_matches_rules(row, url):
    *parts, verdict = reference_rule_match(url)
    assert [row.host, row.path, row.rule] == parts
    assert row.verdict == (
        verdict or ("block" if row.block_probability > 0.5 else "allow")
    )


def random_url(rng):
    """Return a random (url, blocked) pair.

    A URL is blocked if it has a numeric host, a deep path with many query parameters, or an .exe suffix.
    """
    is_numeric_host = rng.random() < 0.2
    depth = rng.randint(1, 6)
    num_params = rng.randint(0, 5)
    suffix = rng.choice([".html", ".html", ".php", "", "", ".exe"])
    host = f"{rng.getrandbits(64)}" if is_numeric_host else samples.random_text(rng, 1)
    url = f"https://{host}.{rng.choice(['test', 'example'])}/{samples.random_text(rng, depth).replace(' ', '/')}{suffix}"
    return (
        f"{url}?{'&'.join(['a=b'] * num_params)}",
        is_numeric_host or (depth > 3 and num_params > 2) or suffix == ".exe",
    )


def test_model_learns_lexical_patterns_from_bounded_sample(spark):
    rng = random.Random(1)
    train_df, test_df = (
        spark.createDataFrame([random_url(rng) for _ in range(n)], LABELLED_SCHEMA)
        for n in (6000, 1000)
    )
    result = classify_urls(
        test_df, [], train_url_model(train_df, max_training_rows=3000)
    )
    assert result.where("blocked = (verdict = 'block')").count() >= 950
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_single_occurrence_domains_do_not_leak_labels(spark):
    rng = random.Random(2)

    def random_unique_domain_url():
        depth = rng.randint(1, 6)
        num_params = rng.randint(0, 5)
        url = f"https://{samples.random_text(rng, 5).replace(' ', '-')}.test{'/a' * depth}?{'&a=b' * num_params}"
        return url, depth > 3 and num_params > 2

    train_df, test_df = (
        spark.createDataFrame(
            [random_unique_domain_url() for _ in range(n)], LABELLED_SCHEMA
        )
        for n in (2000, 500)
    )
    result = classify_urls(test_df, [], train_url_model(train_df))
    assert result.where("blocked = (verdict = 'block')").count() >= 490


def test_lexical_features(spark):
    url = "http://a.b.test/x/y1/?p=22&q#z"
    parts_df = spark.createDataFrame([(url,)], "url STRING").select(
        *url_filter._url_part_columns()
    )
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    features = parts_df.selectExpr(*url_filter._LEXICAL_FEATURES.values()).first()
    assert list(features) == pytest.approx([30, 8, 3, 0, 2, 2, 0.1, entropy])


def test_rules_apply_to_edge_case_urls_with_untrained_model(spark):
    urls = """https://www.example.com/en/1 https://m.WWW.Example.com/en/ http://example.com/en/?a http://example.com/EN/
        http://notexample.com/en/ http://example.com/en http://example.com http://example.com?/en/ http://com/
        http://a.net/es/#x http://a.net/de/ http://planet/fr/ http://a.net:80/fr/ example.com/en/ ://É.NET/fr/é
        /go?to=http://a.net/fr/ http://a.org/http://a.net/fr/ :// http://com/""".split()
    urls += [None, "", "http://a.net/fr/\nnext", "http://a.net/fr/" + "x7/" * 50_000]
    rows = [(None, url) for url in urls]
    pages_df = samples.with_clashing_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    )
    model = train_url_model(
        spark.createDataFrame([("http://a.test/", None)], LABELLED_SCHEMA)
    )
    result = classify_urls(pages_df, SITE_RULES, model).collect()
    assert Counter(row.url for row in result) == Counter(urls)
    for row in result:
        assert_matches_rules(row, row.url)
        assert row.block_probability == 0.5
    samples.assert_columns_preserved(result, "host", "verdict")
    assert classify_urls(pages_df.limit(0), SITE_RULES, model).collect() == []


def test_single_class_training_data_predicts_that_class(spark):
    urls = [None, *(f"http://a.test/{i}" for i in range(20))]
    train_df = spark.createDataFrame([(url, True) for url in urls], LABELLED_SCHEMA)
    assert {
        row.verdict
        for row in classify_urls(train_df, [], train_url_model(train_df)).collect()
    } == {"block"}


def test_sample_verdicts_and_model_predictions_match_rules(spark, sample):
    urls = dict(
        spark.read.parquet(f"{sample.folder}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    verdicts = [(url, reference_rule_match(url)[-1]) for url in urls.values()]
    labelled_df = spark.createDataFrame(
        [(url, verdict == "block") for url, verdict in verdicts if verdict],
        LABELLED_SCHEMA,
    )
    result = page_url_verdicts(spark, sample.folder, labelled_df).collect()
    assert len(result) == len(urls)
    for row in result:
        assert_matches_rules(row, urls[row.page_id])
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in result
        if row.rule
    ]
    assert sum(agreements) >= 0.95 * len(agreements)


def test_benign_hosts_with_no_matching_rule_are_allowed_without_labels(spark, sample):
    urls = dict(
        spark.read.parquet(f"{sample.folder}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    block_flags = {True: [], False: []}
    for row in page_url_verdicts(spark, sample.folder).collect():
        assert_matches_rules(row, urls[row.page_id])
        if not row.rule:
            is_benign = set(re.split("[^a-z]+", row.host)).isdisjoint(
                url_filter.BLOCKED_HOST_WORDS
            )
            block_flags[is_benign].append(row.verdict == "block")
    assert (
        sum(block_flags[True]) <= 0.05 * len(block_flags[True])
        and sum(block_flags[False]) >= 0.9 * len(block_flags[False]) > 0
    )


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(3)
    metrics = evaluate_on_holdout(
        spark.createDataFrame([random_url(rng) for _ in range(3000)], LABELLED_SCHEMA)
    ).first()
    assert (
        400 < metrics.urls < 1100
        and min(metrics.accuracy, metrics.precision, metrics.recall) >= 0.9
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [UrlRule("block", "test", "/xy"), UrlRule("allow", "a.test", "/")]
    rules += [UrlRule("allow", "b.test", "/"), UrlRule("block", "b.test", "/")]
    urls_df = spark.createDataFrame(
        [("http://a.test/xy",), ("http://b.test/",)], "url STRING"
    )
    matches = (
        urls_df.select(*url_filter._url_part_columns())
        .select(url_filter._longest_matching_rule(rules))
        .collect()
    )
    assert [tuple(match) for (match,) in matches] == [
        ("a.test/", "allow"),
        ("b.test/", "block"),
    ]
