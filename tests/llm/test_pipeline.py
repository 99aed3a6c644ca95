import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from flatlens.llm.queries import TABLES
from flatlens.sources.output import Output
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import FOREIGN_TEXTS, random_prose


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out):
    base_text = random_prose(1, 4000)
    passage = random_prose(2, 60)
    unique_text = random_prose(3, 200)
    texts = {
        1: f"{base_text} {passage}",
        2: f"{base_text} {passage}",
        3: f"{base_text} {passage} more".upper(),
        4: f"{unique_text}|{passage}|é",
        5: None,
        6: "",
        7: "1234 5678",
        8: passage,
        None: random_prose(4, 100),
    }
    rows = [
        (doc_id, text, "aa" if doc_id == 1 else None, None, None)
        for doc_id, text in texts.items()
    ]
    documents = spark.createDataFrame(rows + rows[:1], TABLES["documents"])
    documents.withColumn("kept", lit(0)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path), out)
    language_filtered, doc_deduped, passage_deduped = (
        Output(spark, out).read(name) for name, _ in corpus_pipeline.PIPELINE_STAGES[:3]
    )
    assert (
        language_filtered.schema
        == doc_deduped.schema
        == passage_deduped.schema
        == documents.schema
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(language_filtered, "doc_id")
    ] == [None, 1, 1, 2, 3, 4, 8]
    assert [doc_id for (doc_id,) in collect_sorted_tuples(doc_deduped, "doc_id")] == [
        None,
        1,
        4,
        8,
    ]
    expected = [(None, texts[None]), (1, texts[1]), (4, f"{unique_text}||é")]
    assert collect_sorted_tuples(passage_deduped, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    fully_packed = pieces.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens"))
    assert collect_sorted_tuples(fully_packed) == [(None, True), (1, True), (4, True)]


def test_pipeline_handles_empty_input(spark, tmp_path, out):
    empty_docs = spark.createDataFrame([], TABLES["documents"])
    empty_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path), out).collect() == []


LONG_TEXT = random_prose(5, 500) * 900
EDGE_CASE_ROWS = [
    (1, None, "aa", "one", 0),
    (2, "", "aa", "one", 0),
    (3, LONG_TEXT, "aa", "one", len(LONG_TEXT)),
    *[(4, random_prose(6, 80), "aa", "two.example", 1)] * 2,
    (5, random_prose(7, 80), "aa", "b", 1),
    (5, random_prose(7, 80), "aa", "a", 1),
    (6, f"ab|{LONG_TEXT[-200:]}", "aa", "one", 1),
    (None, random_prose(8, 80), None, None, None),
]
CONFLICTING_COLUMNS = [
    "case",
    "row",
    "kept",
    "key",
    "leads",
    "count",
    "tie",
    "removed",
    "lot",
    "ids",
    "start",
]


@pytest.fixture
def odd_docs(spark):
    docs = spark.createDataFrame(EDGE_CASE_ROWS, TABLES["documents"]).coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def test_language_filter_stage_handles_edge_cases(spark, odd_docs):
    foreign_docs = spark.createDataFrame(
        [(9, FOREIGN_TEXTS[0])], "doc_id long, text string"
    )
    docs = odd_docs.unionByName(foreign_docs, allowMissingColumns=True)
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        == EDGE_CASE_ROWS[2:]
    )


def test_near_duplicate_stage_handles_edge_cases(spark, odd_docs):
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, odd_docs, "")
    assert collect_sorted_tuples(deduplicated) == [
        EDGE_CASE_ROWS[i] for i in (8, 0, 2, 3, 6, 7)
    ]


def test_passage_dedup_stage_handles_edge_cases(spark, odd_docs):
    expected = [EDGE_CASE_ROWS[i] for i in (8, 2, 3, 4, 6, 5)] + [
        (6, "ab|", "aa", "one", 1)
    ]
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, odd_docs, "")
    assert collect_sorted_tuples(deduplicated) == [
        (*row[:4], len(row[1])) for row in expected
    ]


def test_packing_stage_handles_edge_cases(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "")
    copies_per_doc = pieces.groupBy("doc_id").agg(F.sum("length") / F.max("doc_tokens"))
    assert dict(collect_sorted_tuples(copies_per_doc)) == {
        None: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
        6: 1,
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_empty_input(spark, odd_docs, name, apply):
    assert apply(spark, odd_docs.limit(0), "").collect() == []
