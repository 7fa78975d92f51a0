"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from yieldlake.llm import quality

DOCS = "doc_id long, text string, source string, n_chars long"


def words(seed: int, count: int) -> str:
    rand = random.Random(seed)
    return " ".join(f"w{rand.randrange(10**6)}" for _ in range(count))


def test_rows_that_repeat_an_id_or_have_none_count_one_by_one(spark):
    """Made-up rows: a text three times under one id, another twice without an id, and a third without an id."""
    same, lost, other = words(1, 60), words(2, 60), words(3, 60)
    texts = [(7, same), (7, same), (7, same), (None, lost), (None, lost), (None, other)]
    docs = spark.createDataFrame([(i, t, "x", len(t)) for i, t in texts], DOCS)
    one = sorted([(7, same), (None, lost), (None, other)], key=str)
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == one
    left = corpus_pipeline.new_passages(spark, docs, "").collect()
    assert len(left) == 6 and sorted(((r.doc_id, r.text) for r in left if r.text), key=str) == one
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in mixed), key=str) == sorted(texts, key=str)


def test_a_source_of_one_long_text_is_cut_at_its_target_and_rows_follow_the_schedule(spark):
    """Made-up texts: sources a and b weigh 1 and 2, so of 2000 words each, a gives 1333 and b 2666."""
    long = {"a": words(4, 2000).replace(" ", " \n"), "b": words(5, 2000)}
    docs = spark.createDataFrame([(i, t, s, len(t)) for i, (s, t) in enumerate(long.items())], DOCS)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert sorted((r.source, len(r.text.split())) for r in mixed) == [("a", 1333), ("b", 666), ("b", 2000)]
    assert all(long[r.source].startswith(r.text) and r.n_chars == len(r.text) for r in mixed)
    assert [len(r.text.split()) for r in mixed][-1] == 666


@pytest.mark.parametrize("count", [0, 40])
def test_all_stages_run_with_clashing_columns_and_without_rows(spark, scratch, monkeypatch, count):
    """Made-up texts, every fifth a copy, with columns named like those that stages add."""
    texts = [words(10 + i - (i % 5 == 1), 80) for i in range(count)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), "k", 1, 2) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, words long, size long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 9 > 0), 0) for i in range(count)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(quality, "keep", lambda docs, model: docs)  # random words have no quality to learn
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "words", "size"]
        assert {r.key for r in docs.select("key").collect()} == ({"k"} if count else set())
    tokens = corpus_pipeline.run(spark, scratch)
    # 16 texts of each source stay; a weighs half of b, so the mix takes all of b and two thirds of a.
    assert tokens.where("n_tokens > 0").select("doc_id").distinct().count() == (16 + 11 if count else 0)
