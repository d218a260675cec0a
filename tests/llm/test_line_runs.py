"""Line counts that grow batch by batch, in runs that later jobs go on from."""

from __future__ import annotations

import random
from collections import defaultdict

from casework.llm.line_dedup import LineRuns
from casework.session import fresh_folder


def test_batches_of_separate_jobs_equal_one_count(spark):
    rng = random.Random(4)
    seen, batches = defaultdict(list), []
    for batch in range(6):
        rows = {(batch * 100 + rng.randint(0, 60), rng.randint(0, 40), rng.choice([1, 2])) for _ in range(80)}
        batches.append(rows)
        for doc, line, rest in rows:
            seen[line, rest].append(doc)
    folder = fresh_folder(spark, "line-runs")
    for no, rows in enumerate(batches):
        lines = spark.createDataFrame(sorted(rows), "doc_id long, line long, line_rest long")
        runs = LineRuns(spark, folder, runs_per_level=2)  # each batch is a job of its own
        runs.add(f"day {no}", lines)
        runs.add(f"day {no}", lines)  # a repeated job adds nothing
        LineRuns(spark, folder, runs_per_level=2).add(f"day {no}", lines)
    got = LineRuns(spark, folder)
    assert {(r.line, r.line_rest): (r.n_docs, r.last_doc) for r in got.counts().collect()} == {
        key: (len(docs), max(docs)) for key, docs in seen.items()}
    assert all(r.is_new for r in got.counts().collect())
    assert sorted(level for level, _, _ in got.runs) == [1, 2]


def test_a_line_is_new_only_in_its_first_run(spark):
    runs = LineRuns(spark, fresh_folder(spark, "line-runs"))
    for batch, lines in (("a", [(1, 5, 5), (1, 6, 6)]), ("b", [(2, 6, 6), (2, 7, 7)])):
        runs.add(batch, spark.createDataFrame(lines, "doc_id long, line long, line_rest long"))
    second = spark.read.parquet(runs.runs[1][1]).collect()
    assert {r.line: r.is_new for r in second} == {6: False, 7: True}
