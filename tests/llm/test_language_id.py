"""Tests for language identification. The languages "aa" and "bb" and all hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, split, trim

from flatlens.llm import arrays, language_id
from flatlens.operators import staging
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import FOREIGN_TEXTS, random_prose, texts_table

MODEL = language_id.LanguageModel(["aa", "bb", "und"], np.zeros((3, 0)), np.zeros(3))
SCHEMA = "doc_id long, site string, tag string, log_likelihoods array<double>"
AA = [-10.0, -90.0, -99.0]
BB = [-90.0, -10.0, -99.0]
EITHER = [-10.0, -10.0, -99.0]


def test_classifies_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = language_id.train_language_model(docs.filter("doc_id % 2 = 0"))
    scored = language_id.with_likelihoods(docs.filter("doc_id % 2 = 1"), model)
    predictions = language_id.fuse_evidence(scored, model, col("source")).collect()
    assert model.languages == ["de", "en", "es", "fr", "und"]
    assert sum(
        row.language == row.lang and row.kept for row in predictions
    ) >= 0.97 * len(predictions)


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_tag_tld_domain_and_host_resolve_ambiguous_text(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    evidence_rows = [
        *[("one.xa", "aa", AA)] * 900,
        *[("two.xb", "bb", BB)] * 400,
        *[("www.abroad.xa", None, BB)] * 100,
        *[("home.abroad.xa", None, AA)] * 30,
    ]
    cases = [
        (None, None, EITHER, "aa"),
        (None, "BB", EITHER, "bb"),
        ("new.xb", "", EITHER, "bb"),
        ("new.abroad.xa", None, EITHER, "bb"),
        ("home.abroad.xa", None, EITHER, "aa"),
        ("two.xb", "bb", AA, "aa"),
    ]
    rows = [(None, *row) for row in evidence_rows] + [
        (i, *row[:3]) for i, row in enumerate(cases)
    ]
    scored = spark.createDataFrame(rows, SCHEMA)
    fused = language_id.fuse_evidence(scored, MODEL, col("site"), col("tag"))
    actual = collect_sorted_tuples(fused, "doc_id", "language", "confidence")
    assert len(actual) == len(rows)
    assert [language for _, language, _ in actual[len(evidence_rows) :]] == [
        row[3] for row in cases
    ]
    aa_weight = 931 + 2 + 10 / 3
    bb_weight = 500 + 2 + 10 / 3
    assert actual[len(evidence_rows)][2] == pytest.approx(
        aa_weight / (aa_weight + bb_weight)
    )


def test_rejects_texts_without_known_language(spark):
    training_rows = [
        (random_prose(1, 900, "abcd"), "aa"),
        (random_prose(2, 900, "wxyz"), "bb"),
        ("", "cc"),
        ("qq", None),
    ]
    model = language_id.train_language_model(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    texts = [
        random_prose(3, 90_000, "ABCD"),
        random_prose(4, 9, "wxyz"),
        None,
        "",
        "12 + 3",
        "漢字のテキスト",
    ]
    docs = texts_table(spark, list(enumerate(texts)), "kept", "host", "vote", "others")
    scored = language_id.with_likelihoods(docs, model)
    fused = language_id.fuse_evidence(scored, model, wanted=["aa"])
    assert [
        row[1:]
        for row in collect_sorted_tuples(fused, "doc_id", "language", "kept", "vote")
    ] == [
        ("aa", True, "extra"),
        ("bb", False, "extra"),
        *[("und", False, "extra")] * 4,
    ]


def test_rejects_unknown_languages_in_known_script(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    foreign_docs = texts_table(spark, [(-1, text) for text in FOREIGN_TEXTS])
    mislabeled = foreign_docs.withColumns({"lang": lit("es"), "source": lit("src0")})
    held_out = docs.filter("doc_id % 2 = 1").select(mislabeled.columns)
    model = language_id.train_language_model(docs.filter("doc_id % 2 = 0"))
    filtered = language_id.filter_by_language(
        held_out.union(mislabeled), model, col("source"), col("lang")
    )
    doc_ids = [doc_id for (doc_id,) in collect_sorted_tuples(filtered, "doc_id")]
    assert -1 not in doc_ids and len(doc_ids) >= 0.99 * held_out.count()


def test_posteriors_match_brute_force_leave_one_out(spark):
    rng = random.Random(1)
    sites = [None, "", "plain", "a.xa", "b.xa", "www.b.xa", "WWW.B.XA", "a.xb"]
    tags = [None, "", "aa", "BB", "cc"]
    rows = [
        (
            i,
            rng.choice(sites),
            rng.choice(tags),
            [rng.uniform(-9, -5) for _ in range(3)],
        )
        for i in range(80)
    ]

    def get_hierarchy_keys(site: str | None) -> list[str]:
        parts = (site or "").lower().split(".")
        parent_domains = (
            [parts[-1], ".".join(parts[-2:])] if len(parts) > 1 else ["", ""]
        )
        return ["corpus", *parent_domains, ".".join(parts)]

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    def sum_soft_counts(group_rows) -> np.ndarray:
        return sum((normalize(np.exp(row[3])) for row in group_rows), np.zeros(3))

    expected = []
    for i, site, tag, log_likelihoods in rows:
        other_rows, prior = rows[:i] + rows[i + 1 :], np.full(3, 1 / 3)
        for level, key in enumerate(get_hierarchy_keys(site)):
            if key:
                group_counts = sum_soft_counts(
                    row
                    for row in other_rows
                    if get_hierarchy_keys(row[1])[level] == key
                )
                prior = normalize(group_counts + 10 * prior)
        if tag:
            tag_counts = sum_soft_counts(row for row in other_rows if row[2] == tag)
            prior *= (tag_counts + 1) / (
                sum_soft_counts(row for row in other_rows if row[2]) + 3
            )
        posterior = normalize(np.exp(log_likelihoods) * prior)
        expected.append(
            (i, MODEL.languages[posterior.argmax()], pytest.approx(posterior.max()))
        )
    scored = spark.createDataFrame(rows, SCHEMA)
    fused = language_id.fuse_evidence(scored, MODEL, col("site"), col("tag"))
    assert collect_sorted_tuples(fused, "doc_id", "language", "confidence") == expected


def test_likelihoods_are_independent_of_slice_size(spark, monkeypatch):
    docs = texts_table(
        spark, [(seed, random_prose(seed, 200)) for seed in range(6)], "lang"
    )

    def compute_log_likelihoods() -> np.ndarray:
        scored = language_id.with_likelihoods(
            docs, language_id.train_language_model(docs)
        )
        return np.array([row.log_likelihoods for row in scored.collect()])

    expected = compute_log_likelihoods()
    monkeypatch.setattr(arrays, "SLICE_BYTES", 50)
    assert compute_log_likelihoods() == pytest.approx(expected)


def test_empty_input_trains_no_languages_and_returns_no_rows(spark):
    docs = texts_table(spark, [], "lang")
    model = language_id.train_language_model(docs)
    assert model.languages == ["und"]
    scored = language_id.with_likelihoods(docs, model)
    assert language_id.fuse_evidence(scored, model).collect() == []


def test_extracts_visible_text_declared_language_and_host(spark):
    html = "<HTML data-lang=x LANG='de-AT'><script>a='</p>'</script><!-- b --><p>c&amp;d <style>e"
    pages = spark.createDataFrame(
        [(html, "http://me@a.b:80/c"), (None, None)], "html string, url string"
    )
    actual = pages.select(
        split(trim(language_id.visible_text(col("html"))), " +"),
        language_id.declared_language(col("html")),
        language_id.url_host(col("url")),
    )
    assert actual.collect() == [(["c", "d"], "de", "a.b"), (None, None, None)]
