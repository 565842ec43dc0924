"""Each stage on small tables with nulls."""

import random

import pytest

import corpus_pipeline as pipeline

random.seed(11)
A, B, C = (" ".join(random.choices([f"{x}word{i}" for i in range(500)], k=60)) for x in "abc")


@pytest.fixture()
def docs(spark):
    def make(*rows):
        return spark.createDataFrame([(i, text, None, None, None) for i, text in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make


def kept(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_texts_stay_when_no_language_is_known(spark, docs):
    found = pipeline.keep_known_languages(spark, docs((1, A), (None, B), (2, None), (3, "12 3!"), (4, "")), "")
    assert kept(found) == kept(docs((1, A), (None, B)))


def test_one_of_each_group_stays_without_ids_too(spark, docs):
    found = pipeline.keep_one_of_each_group(spark, docs((2, A), (1, A), (None, A), (None, B), (None, B), (None, C)), "")
    assert kept(found) == kept(docs((1, A), (None, B), (None, C)))


def test_repeated_passages_go_and_rows_stay(spark, docs):
    found = pipeline.cut_repeated_passages(spark, docs((1, A), (2, A), (None, B), (3, None)), "")
    assert kept(found) == kept(docs((1, A), (2, ""), (None, B), (3, "")))


def test_only_benchmark_copies_go(spark, docs, scratch):
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = pipeline.drop_benchmark_copies(spark, docs((1, A), (None, A), (None, B), (2, None), (3, C)), scratch)
    assert kept(found) == kept(docs((None, B), (2, None), (3, C)))


def test_every_document_is_encoded(spark, docs):
    found = {r.doc_id: len(r.ids) > 0 for r in pipeline.encode(spark, docs((1, A), (None, B), (2, None)), "").collect()}
    assert found == {1: True, None: True, 2: False}
