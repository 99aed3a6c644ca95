"""Test rule-based and model-based URL filtering. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from flatlens.llm import url_filter
from flatlens.llm.queries import URL_RULES
from flatlens.llm.url_filter import ALLOW, BLOCK, Rule
from tests.comparing import collect_sorted_tuples

SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "x://S.Example.COM/en/A?x=/y#z",
            "s.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", BLOCK),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/", "example.com:80", "/", None, None),
        ("http://É.net/es", "É.net", "/es", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = spark.createDataFrame(
        [(case[0], 1) for case in cases], "url string, host int"
    )
    assert url_filter.match_rules(urls_df, URL_RULES).collect() == cases


def test_ngram_models_match_reference_and_classify_unmatched_urls(spark):
    rng, order = random.Random(0), 3
    topics = {
        ALLOW: ["garden", "recipe", "bücher", "science"],
        BLOCK: ["casino", "jackpot", "xxbets"],
    }

    def make_url(verdict: str, suffix: str) -> str:
        name, page = rng.choices(topics[verdict], k=2)
        return f"http://{name}{rng.randrange(99)}.{suffix}/{page}"

    matched = [
        (x, make_url(x, suffix)) for x, suffix in [(ALLOW, "aa"), (BLOCK, "bb")] * 150
    ]
    unmatched = [(x, make_url(x, "cc")) for x in [ALLOW, BLOCK] * 50]
    next_char_counts = defaultdict(Counter)

    def extract_ngrams(url: str | None) -> list[str]:
        padded = "\x02" * order + (url or "") + "\x03"
        return [padded[i - order : i + 1] for i in range(order, len(padded))]

    for verdict, url in matched + matched[:20]:
        if ((xxh64_intdigest(url.encode(), 42) + 2**63) % 2**64 - 2**63) % 5:
            for ngram in extract_ngrams(url):
                for context_len in range(order + 1):
                    next_char_counts[verdict, ngram[order - context_len : order]][
                        ngram[-1]
                    ] += 1

    def estimate_prob(verdict: str, ngram: str) -> float:
        prob = 1 / 256
        for context_len in range(order + 1):
            if counts := next_char_counts[verdict, ngram[order - context_len : order]]:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return prob

    urls = [url for _, url in unmatched + matched + matched[:20]]
    urls += [None, "", "http://a.cc/" + "é" * 50_000]
    pages_df = spark.createDataFrame(enumerate(urls), SCHEMA).withColumn(
        "verdict", lit(3)
    )
    rules = [Rule(ALLOW, "aa"), Rule(BLOCK, "bb")]
    actual = sorted(url_filter.filter_urls(pages_df, rules, order).collect())
    for row, url in zip(actual, urls, strict=True):
        log_ratios = [
            log(estimate_prob(BLOCK, ngram) / estimate_prob(ALLOW, ngram))
            for ngram in extract_ngrams(url)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.block_chance <= 1
    assert [row.verdict for row in actual[:400]] == [
        verdict for verdict, _ in unmatched + matched
    ]


def test_allows_all_unmatched_urls_without_blocked_examples(spark):
    rows = [(1, "http://a.com/"), (None, "http://b.org/"), (None, "http://b.org/")]
    result_df = url_filter.filter_urls(spark.createDataFrame(rows, SCHEMA), URL_RULES)
    assert collect_sorted_tuples(result_df, "page_id", "verdict", "block_chance") == [
        (page_id, ALLOW, 0.5) for page_id in (None, None, 1)
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        url_filter.filter_urls(spark.createDataFrame([], SCHEMA), URL_RULES).collect()
        == []
    )
