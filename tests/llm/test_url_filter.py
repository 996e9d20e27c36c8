"""Tests for URL rules against SQL and character n-gram models against a reference implementation. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm.calibration import fit_sigmoid, sigmoid
from edgeframe.llm.queries import URL_RULES, URL_RULES_SQL, url_verdicts
from edgeframe.llm.url_filter import RULE_SCHEMA, classify_urls
from edgeframe.support.frames import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns


def make_pages_df(spark, rows):
    return create_dataframe(spark, rows, "page_id bigint, url string")


def char_ngrams(url, order=3):
    padded = "\x02" * (order - 1) + url + "\x03"
    return [padded[start : start + order] for start in range(len(url) + 1)]


def mean_log_probability(url, training_urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram for training_url in training_urls for ngram in char_ngrams(training_url)
    ):
        for start in range(len(ngram)):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def witten_bell_probability(ngram):
        backoff_prob = witten_bell_probability(ngram[1:]) if ngram[1:] else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    return np.mean(
        [math.log(witten_bell_probability(ngram)) for ngram in char_ngrams(url)]
    )


def test_matches_sql_on_sample_data(spark, larger_sample_dir):
    rows = url_verdicts(spark, larger_sample_dir).collect()
    assert_rows(
        [row[:4] for row in rows], fetch_sql_rows(URL_RULES_SQL, larger_sample_dir)
    )
    verdict_by_rule = {host + path: verdict for host, path, verdict in URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.block_chance > 0.5 else "allow")
        for row in rows
    )


def test_log_ratios_match_reference_and_classify_unmatched_urls(
    spark, without_broadcasts
):
    allowed_urls = [f"https://school{i}.good/lessons/{i * 7}" for i in range(40)]
    blocked_urls = [f"http://win-casino{i}.bad/bonus?ref={i}" for i in range(40)]
    urls = [
        "http://casino-win.org/bonus?ref=😀",
        "https://myschool.org/lessons/3",
        *allowed_urls,
        *blocked_urls,
        *[blocked_urls[0]] * 60,
    ]
    pages_df = make_pages_df(spark, enumerate(urls))
    rules_df = create_dataframe(
        spark, [("good", "/", "allow"), ("bad", "/", "block")], RULE_SCHEMA
    )
    rows = sorted(classify_urls(pages_df, rules_df, order=3).collect())
    training_urls = {
        row.url
        for row in pages_df.filter(F.xxhash64(F.unhex(F.md5("url"))) % 5 != 0).collect()
    }
    expected = [
        mean_log_probability(url, training_urls & set(blocked_urls))
        - mean_log_probability(url, training_urls & set(allowed_urls))
        for url in urls
    ]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-8)
    assert [(row.rule, row.verdict) for row in rows[:2]] == [
        (None, "block"),
        (None, "allow"),
    ]


def test_handles_edge_case_rows(spark):
    long_path = "/es/" + "é" * 100_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/", "", "", None),
        ("https://example.com", "example.com", "", None),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
        (
            "x://A.Example.COM/en/1?to=http://b.net/es/",
            "a.example.com",
            "/en/1",
            "example.com/en/",
        ),
        (
            "://m.www.example.com/en/#/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None),
        (f"http://net{long_path}", "net", long_path, "net/es/"),
    ] * 2
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(None, case[0]) for case in cases]),
        "host",
        "key",
        "verdict",
    )
    rules_df = create_dataframe(
        spark,
        [*URL_RULES, *URL_RULES, (None, "/", "block"), ("net", "/", "maybe")],
        RULE_SCHEMA,
    )
    rows = classify_urls(pages_df, rules_df).collect()
    assert_rows([row[1:4] for row in rows], [case[1:] for case in cases])
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_chance <= 1 for row in rows
    )


def test_handles_empty_inputs(spark):
    rules_df = create_dataframe(spark, URL_RULES, RULE_SCHEMA)
    assert classify_urls(make_pages_df(spark, []), rules_df).collect() == []
    assert_rows(
        classify_urls(make_pages_df(spark, [(1, "a://b/")]), rules_df.limit(0)),
        [(1, "b", "/", None, "allow", 0.0, 0.5)],
    )


def test_calibration_recovers_known_sigmoid_parameters():
    scores = np.linspace(-3, 3, 50)
    n_rows = np.full(50, 1e5)
    assert fit_sigmoid(
        scores, n_rows, n_rows * sigmoid(4 * scores - 2)
    ) == pytest.approx((4, -2), abs=0.01)
