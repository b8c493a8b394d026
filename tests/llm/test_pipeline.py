"""The corpus pipeline on made-up documents: what goes, what stays, and whose columns they are."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregrid.llm import near_duplicates
from test_text_operators import prose

BORROWED = ["score", "Accepted", "n_lines", "leaked_items", "class_id", "aside", "kept"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    item = prose(30, 40)
    texts = {k: prose(k, 60) + f"\nshared line\nown line {k}" for k in range(1, 25)}
    texts |= {100: texts[3], 101: None, 102: "", 103: "12 34", 104: prose(31, 30) + " " + item}
    docs = spark.createDataFrame([(k, t, "a", "s") for k, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in BORROWED])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, out, str(folder))
        left[name] = {r.doc_id: r for r in out.collect()}
        assert len(left[name]) == out.count()
        assert out.columns[:len(docs.columns)] == docs.columns
    return texts, left


def test_each_stage_takes_only_its_own(stages):
    texts, left = stages
    assert set(texts) - set(left["languages"]) == {101, 102, 103}
    assert set(left["lines"]) == set(left["languages"])
    assert left["lines"][5].text == texts[5].replace("\nshared line", "")
    assert set(left["lines"]) - set(left["near_duplicates"]) == {100}
    assert set(left["near_duplicates"]) - set(left["benchmark_leaks"]) == {104}
    assert all(len(r.ids) > 0 for r in left["tokens"].values())


def test_columns_with_the_names_of_helpers_stay(stages):
    for rows in stages[1].values():
        for doc_id, row in rows.items():
            assert [row[c] for c in BORROWED] == [f"{c} {doc_id}" for c in BORROWED]


def test_short_texts_that_differ_are_no_copies(spark):
    words = [f"w{k}" for k in range(16)]
    rows = [(i, f"{words[i % 16]} {words[i // 16 % 16]} {words[i // 256]}") for i in range(4000)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.filter("first_of_class").count() == 4000
