"""Each stage of the corpus pipeline on odd documents. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from casework.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_lines string, log_weight string"
FOOTER = "All rights to this page are reserved by the people who wrote it."
rng = random.Random(12)
WORDS = ["".join(rng.choices("abcdefghilmnoprst", k=rng.randint(3, 8))) for _ in range(800)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


PASSAGE, COPIED = prose(30), prose(90)
ODD = [(0, None), (1, ""), (2, "?!"), (3, prose(8000)), (4, prose(60)), (4, prose(60))]
TEXTS = ODD + [(10 + i, f"{prose(60)}\n{FOOTER}") for i in range(6)] + [(20 + i, f"{COPIED} end{i}") for i in range(4)]
TEXTS += [(30, f"{prose(40)} {PASSAGE} {prose(10)}")] + [(100 + i, prose(50)) for i in range(60)]


@pytest.fixture(scope="module")
def folder(spark):
    root = fresh_folder(spark, "tables")
    labels = [(i, int(i % 3 > 0), 0) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    documents(spark, TEXTS).write.parquet(f"{root}/documents.parquet")
    return root


def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 5 else None, len(t or ""), "own", "own", "own") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def stage(spark, name, folder, texts=TEXTS):
    docs = documents(spark, texts)
    after = dict(pipeline.STAGES)[name](spark, docs, folder)
    if name != pipeline.STAGES[-1][0]:
        assert after.columns == docs.columns
    rows = after.collect()
    assert {(r.kept, r.n_lines, r.log_weight) for r in rows} <= {("own", "own", "own")}
    return rows


def test_quality_keeps_rows_as_they_are(spark, folder):
    rows = stage(spark, "quality classifier", folder)
    assert 0 < len(rows) <= len(TEXTS) and {(r.doc_id, r.text) for r in rows} <= set(TEXTS)


def test_repeated_lines_go_but_for_the_last(spark, folder):
    rows = stage(spark, "line dedup", folder)
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in TEXTS)
    assert [r.doc_id for r in rows if FOOTER in (r.text or "")] == [15]
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)


def test_one_of_the_near_copies_stays(spark, folder):
    left = sorted(r.doc_id for r in stage(spark, "near-duplicates", folder))
    assert left == sorted(i for i, _ in TEXTS if i not in (21, 22, 23))


def test_benchmark_passages_go(spark, folder):
    assert sorted(r.doc_id for r in stage(spark, "benchmark decontamination", folder)) == sorted(i for i, _ in TEXTS if i != 30)


def test_mixture_keeps_all_rows(spark, folder):
    assert sorted(r.doc_id for r in stage(spark, "source mixture", folder)) == sorted(i for i, _ in TEXTS)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_no_rows(spark, folder, name):
    assert stage(spark, name, folder, []) == []
