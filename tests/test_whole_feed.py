"""First load of a feed of unknown length, served from files. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest

from casework import jobs
from casework.session import fresh_folder
from casework.sources import bootstrap, feed


def served(tmp_path, sizes):
    """Files with so many records each; keys count through all of them."""
    files, key = [], 0
    for no, size in enumerate(sizes):
        path = tmp_path / f"part-{no}"
        lines = []
        for _ in range(size):
            record = {"unique_key": str(key), "city": "ÎLE   ", "location": {"latitude": "1"}} if key % 7 else {}
            lines.append(json.dumps(record, ensure_ascii=False))
            key += 1
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        files.append([str(path), size])
    return files, [str(k) if k % 7 else None for k in range(key)]


@pytest.mark.parametrize("sizes, most", [((40, 0, 83), None), ((40, 0, 83), 3), ((120,), None), ((1,), None), ((), None)])
def test_every_record_lands_once(spark, tmp_path, sizes, most):
    files, keys = served(tmp_path, sizes)
    options = {"most": most} if most else {}
    pages = bootstrap.land_whole_feed(spark, f"{fresh_folder(spark, 'feed')}/pages", page_size=5, pages_per_span=2, first_spans=2,
                                      transport="files", files=files, fail={"0": 2, "10": 1}, **options)
    records = feed.decode_records(pages).collect()
    assert sorted(r.unique_key or "" for r in records) == sorted(k or "" for k in keys)
    assert {r.city for r in records if r.unique_key} <= {"ÎLE   "}
    assert all((r.location is None) == (r.unique_key is None) for r in records)
    counts = feed.fetch_counts(pages).first()
    assert counts.records == len(keys) and (counts.pages > 0) == bool(keys)
    assert pages.where("http_status = 503").count() == 3 if len(keys) > 10 else True
    # The job that keeps the first records reads the same pages.
    first = feed.bootstrap_records(pages, 10).collect()
    assert sorted(int(r.unique_key) for r in first if r.unique_key) == [int(k) for k in keys if k][:10]


def test_a_lasting_failure_ends_the_load(spark, tmp_path):
    files, _ = served(tmp_path, [30])
    with pytest.raises(Exception, match="all 3 attempts failed"):
        bootstrap.land_whole_feed(spark, f"{fresh_folder(spark, 'feed')}/pages", page_size=5, transport="files", files=files,
                                  fail={"5": 99})


def test_job_returns_the_records(spark, tmp_path):
    files, keys = served(tmp_path, [12])
    assert jobs.live_bootstrap(spark, transport="files", files=files).count() == len(keys)


def test_a_large_page_lands_in_small_rows(spark, tmp_path):
    files, keys = served(tmp_path, [95])
    pages = bootstrap.land_whole_feed(spark, f"{fresh_folder(spark, 'feed')}/pages", page_size=40, pages_per_span=2, first_spans=2,
                                      transport="files", files=files, row_size=200, most=30)
    assert pages.selectExpr("max(length(body))").first()[0] < 400
    assert sorted(r.unique_key or "" for r in feed.decode_records(pages).collect()) == sorted(k or "" for k in keys)
    assert tuple(feed.fetch_counts(pages, 40).first()) == (4, 95)


@pytest.mark.parametrize("answer", ['{"error": 1}', '[{"a": 1} {"a": 2}]', '[{"a": 1}, {"a"'])
def test_a_broken_answer_is_no_end_of_the_feed(answer):
    with pytest.raises(ValueError):
        list(bootstrap.split_records(answer, 9, 1))
