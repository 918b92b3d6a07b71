"""The stages of the corpus pipeline on small made-up documents, with repeated and missing ids."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from shoplake.llm import decontaminate

DOCS = "doc_id long, text string, lang string"


def text(rng: random.Random, words: int = 60) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(8)
    items = [(1, text(rng, 25)), (2, text(rng, 12)), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), [t for _, t in items[:2]]


def kept(stage, spark, rows, tables):
    found = stage(spark, spark.createDataFrame(rows, DOCS).repartition(3), tables)
    assert found.columns == ["doc_id", "text", "lang"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_one_document_of_each_group_stays(spark, tables):
    rng = random.Random(1)
    a, b, c, d = (text(rng) for _ in range(4))
    rows = [(1, a, "en"), (1, b, "en"), (2, f"{a} more", "en"), (3, c, "en"), (3, c, "en"), (None, d, "en"), (None, d, "en"),
            (None, None, "en"), (4, "", "en"), (5, "", None)]
    found = kept(corpus_pipeline.keep_distinct, spark, rows, tables[0])
    texts = [r[1] for r in found]
    assert sum(t in (a, f"{a} more") for t in texts if t) == 1
    assert [texts.count(t) for t in (b, c, d, None, "")] == [1, 1, 1, 1, 2]
    assert set(found) <= set(rows)
    plain = [(n, t, "en") for n, t in enumerate([a, b, f"{b} more", a, c])]
    assert kept(corpus_pipeline.keep_distinct, spark, plain, tables[0]) == [plain[0], plain[1], plain[4]]


def test_only_documents_with_a_leak_go(spark, tables):
    folder, items = tables
    rng = random.Random(2)
    leak = lambda: f"{text(rng)} {rng.choice(items)} {text(rng)}"
    clean = [(1, text(rng), "en"), (2, text(rng), "en"), (None, text(rng), "en"), (None, None, "en"), (3, "", "en")]
    leaking = [(1, leak(), "en"), (None, leak(), "en"), (7, leak(), "en")]
    assert kept(corpus_pipeline.drop_leaks, spark, clean + leaking, folder) == sorted(clean, key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good, corpus_pipeline.keep_distinct, corpus_pipeline.drop_leaks, corpus_pipeline.mask_private])
def test_no_documents_give_none(spark, tables, stage):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    found = stage(spark, docs, tables[0])
    assert found.columns == docs.columns and found.count() == 0


def test_a_text_may_repeat_an_item_very_often():
    item = np.arange(1, 6, dtype=np.uint64)
    found = decontaminate.passages(np.tile(item, 1500), item, 0.5)
    assert found == [(1.0, 5 * n, 5 * n + 5) for n in range(1500)]
