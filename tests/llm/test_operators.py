"""The corpus operators on small texts made up for these tests, against plain definitions and known answers."""

from __future__ import annotations

import random

import pytest

from casework.llm import (decontamination, host_rules, importance, language, line_dedup, mixing, near_duplicates,
                          personal_data, toxicity, warc)
from casework.session import fresh_folder
from tests.llm import reference

random.seed(7)
VOCABULARY = ["".join(random.choices("abcdefghilmnoprstuvz", k=random.randint(2, 9))) for _ in range(900)]
SHARED_LINE = "This line stands below every page of the site, whatever it says.  "


def prose(n: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=n))


def frame(spark, rows, schema="doc_id long, text string"):
    # An extra column whose name an operator's result also has.
    return spark.createDataFrame([(*r, "x") for r in rows], schema + ", kept string").repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, very long, repeated and non-ASCII texts beside ordinary ones."""
    texts = [None, "", " \n\t\n", "Ünï CÖDE ÉTÉ", prose(30_000), "word " * 200, "a\r\n\r\nb\r\n"]
    texts += [prose(80) + "\n" + SHARED_LINE.upper() * (i % 2) + SHARED_LINE for i in range(8)]
    return list(enumerate(texts + texts[-2:]))


def test_repeated_lines(spark, odd_texts):
    rows = line_dedup.drop_repeated_lines(frame(spark, odd_texts)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == reference.repeated_lines(odd_texts)
    assert sum(r.n_dropped for r in rows) > 0 and {r.kept for r in rows} == {"x"}


def test_contamination(spark, odd_texts):
    passage = prose(25)
    items = [(1, passage), (2, passage[: len(passage) // 2]), (3, "été"), (4, None), (5, "!"), (None, "x y")]
    docs = odd_texts + [(100, f"{prose(9)} {passage.upper()}! {prose(5)}"), (101, passage.split(" ", 17)[-1])]
    found = decontamination.contaminated_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    known = [i for i in items if i[0] is not None]
    assert sorted(tuple(r)[:6] for r in found.collect()) == sorted(reference.contamination(docs, known))


def test_short_benchmark_items_inside_longer_texts(spark):
    items = [(1, "Zebra"), (2, "blue whale"), (3, "one two three")]
    docs = [(1, "a zebra and a ZEBRA"), (2, "the Blue, Whale sings to a blue zebra"), (3, "whale blue"), (4, "zebra"),
            (5, "zebra blue"), (6, "so one two three"), (7, ""), (8, None), (9, "far from the blue whale")]
    found = decontamination.contaminated_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r)[:6] for r in found.collect()) == sorted(reference.contamination(docs, items))


def test_text_measures(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, None if i % 3 else "s") for i, t in odd_texts], "doc_id long, text string, source string")
    for r in host_rules.judge_documents(docs).collect():
        assert tuple(r)[1:6] == reference.text_measures(odd_texts[r.doc_id][1])


def test_host_of_junk_loses_its_good_documents(spark):
    rows = [(i, prose(60) if i % 2 or i < 200 else "x", "good" if i < 200 else "junk") for i in range(400)]
    rows = [(i, "x" if s == "junk" and i % 20 else t, s) for i, t, s in rows]
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[i] for i in range(200, 400))


def test_symbols_are_judged_by_the_host(spark):
    # A third of the documents of the mixed host are junk; both hosts have a document with 8 % symbols.
    clean, some, junk = prose(60), prose(60), prose(60) + " " + "#*" * 60
    some += " " + "#" * round(0.08 / 0.92 * len(some.replace(" ", "")))
    rows = [(i, clean if i % 3 or i < 300 else junk, "good" if i < 300 else "mixed") for i in range(600)]
    rows += [(600, some, "good"), (601, some, "mixed"), (602, junk, "good")]
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: t == clean or i == 600 for i, t, _ in rows}


def test_near_duplicates(spark, odd_texts):
    words = prose(200).split()
    copies = [(200 + i, " ".join(w if j != 9 * i else "changed" for j, w in enumerate(words))) for i in range(12)]
    other = [(300, " ".join(words[:100] + prose(100).split())), (301, " ".join(words).upper())]
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame(spark, odd_texts + copies + other)).collect()}
    assert {groups[i] for i, _ in copies} == {200} == {groups[301]} and groups[300] == 300
    assert all(groups[i] == i for i in range(13)) and (groups[15], groups[16]) == (13, 14)


def test_near_copies_among_pages_of_one_template(spark):
    # Pages share 300 words, which makes them 0.79 alike; the two of a pair also share a few of their own, and are 0.82 alike.
    template, pages = prose(300), []
    for i in range(150):
        own = [f"p{i}w{j}" for j in range(40)]
        pages.append((i, f"{template} {' '.join(own)}"))
        if i % 10 == 0:
            pages.append((1000 + i, f"{template} {' '.join(own[:6])} {' '.join(f'q{i}w{j}' for j in range(34))}"))
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame(spark, pages)).collect()}
    assert groups == {i: i % 1000 for i, _ in pages}


def test_dart_signatures_agree_as_often_as_texts_are_similar():
    import numpy as np
    rng = np.random.default_rng(1)
    a = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    b = np.concatenate([a[:200], a[:50], rng.integers(1, 1 << 62, 100).astype(np.uint64)])
    shared, joint = 200, 300 + 350 - 200  # the fifty repeated ones weigh two in b, one in a
    rows = near_duplicates.dart_signatures([a, b, a[::-1]], 2000)
    assert abs((rows[0] == rows[1]).mean() - shared / joint) < 0.04 and (rows[0] == rows[2]).all()


def test_personal_data(spark):
    # Addresses and numbers are made up.
    texts = [None, "", "a@b.c@d.e@f.gh .x@y-z.co", "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.1", "4111 1111-1111 1111 4111111111111112",
             "+1 (437) 555-0689 +12 +999999999999999999", "x" * 50_000 + "1" * 50_000, "ü é@a.b ж +49 30 1234567)"]
    for r in personal_data.find_personal_data(frame(spark, enumerate(texts))).collect():
        spans = reference.personal_data(texts[r.doc_id])
        written = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r.base_sha256 == reference.sha256(written) and r.spans == written
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == n for k, _, _ in spans) for n in personal_data.KINDS)


def test_archives_round_trip(spark):
    pages = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (6, "\r\n\r\n\r\n" * 9),
             (7, "é" * 70_000), (8, "a")]
    urls = [None, "http://a.example/x y\r\nB: c", "", "ftp://?", "https://a.example/ü"]
    rows = spark.createDataFrame([(i, urls[i % 5], p) for i, p in pages], "capture_id long, url string, payload string")
    path = f"{fresh_folder(spark, 't-warc')}/warc"
    warc.write_archives(rows, path, "2024-01-01T00:00:00Z")
    found = warc.archived_captures(warc.assemble_transactions(warc.read_archives(spark, path))).collect()
    assert {int(r.capture_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to))
            for r in found} == reference.archived(pages)


def test_describing_archives_leaves_payloads_where_they_are_read(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b")], "capture_id long, url string, payload string")
    path = f"{fresh_folder(spark, 't-warc')}/warc"
    warc.write_archives(rows, path, "2024-01-01T00:00:00Z")
    transactions = warc.assemble_transactions(warc.read_archives(spark, path))
    assert {bytes(r.response.payload) for r in transactions.collect()} == {b"a", b"b"}

    described = []
    monkeypatch.setattr(warc, "stored", lambda df, purpose: described.append(df) or df)
    warc.archived_captures(transactions)

    def shuffled_types(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = plan.output() if plan.nodeName() == "Exchange" else None
        found = [[own.apply(i).dataType().simpleString() for i in range(own.size())]] if own else []
        return found + [x for child in children for x in shuffled_types(child)]

    shuffles = shuffled_types(described[0]._jdf.queryExecution().executedPlan().initialPlan())
    assert len(shuffles) > 1 and not any("binary" in types for types in shuffles)


def test_languages_toxicity_and_quality_on_held_out_texts(spark):
    halves = {"aa": VOCABULARY[:450], "bb": VOCABULARY[450:]}
    rows = [(i, " ".join(random.choices(halves["aa" if i % 2 else "bb"], k=40)), "aa" if i % 2 else "bb") for i in range(600)]
    rows = [(i, t + (" awfulword and more" if i % 5 == 0 else ""), x) for i, t, x in rows]
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "12 !", "aa")], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, *language.learn_languages(docs.where("doc_id < 300"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 1000 else "und") for r in found)

    labels = spark.createDataFrame([(i, int(i % 5 == 0), int(i % 5 != 0)) for i in range(300)], "doc_id long, toxic int, quality int")
    weights = toxicity.learn_toxicity(docs.where("doc_id < 300"), labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], weights)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(600)) and scores[1000] < 0.5

    kept = {r.doc_id: r.kept for r in importance.resample(docs, labels, share=0.5).collect()}
    assert sum(kept.values()) == 301 and not kept[1000]


def test_sources_stay_within_a_block_of_their_share(spark):
    shares = mixing.whole_shares({"a": 5, "b": 3.3, "c": 1, None: 0.001})
    slots = mixing.pfair_slots(shares)
    assert sorted(x for s in slots.values() for x in s) == list(range(mixing.PERIOD))
    for name, own in slots.items():
        weight = shares[name] / mixing.PERIOD
        assert all(k / weight - 1 < at < (k + 1) / weight for k, at in enumerate(own))
    docs = spark.createDataFrame([(i, prose(20), "a" if i % 3 else None) for i in range(300)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"a": 1, None: 1}, block_characters=1000).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(300))
    assert [r.slot for r in mixed] == sorted(r.slot for r in mixed)
    assert abs(sum(len(r.text) * (1 if r.source else -1) for r in mixed if r.slot < 20)) < 1500


def test_mixture_meets_uneven_targets_over_many_periods(spark):
    # One large source beside many tiny ones, and weights that no period of a thousand slots can hold.
    for weights, n in (({"large": 99.0} | {f"s{i:03}": 1 / 600 for i in range(600)}, 5), ({"a": 1.0, "b": 2 ** 0.5, "c": 0.0371}, 90)):
        total = sum(weights.values())
        sizes = {s: max(1, round(w / total * n * 1000)) for s, w in weights.items()}
        docs = spark.createDataFrame([(i, "x" * 10, s) for s, k in sizes.items() for i in range(k)],
                                     "doc_id long, text string, source string")
        rows = mixing.mix_sources(docs, weights, block_characters=10).select("source", "slot").collect()
        assert len(rows) == sum(sizes.values())
        slots = {s: [] for s in weights}
        for r in sorted(rows, key=lambda r: r.slot):
            slots[r.source].append(r.slot)
        for source, own in slots.items():
            share = weights[source] / total
            assert all(k / share - 1.001 < at < (k + 1) / share + 0.001 for k, at in enumerate(own))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars int")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [line_dedup.drop_repeated_lines(docs), near_duplicates.near_duplicate_groups(docs),
               decontamination.contaminated_documents(docs, items), host_rules.judge_documents(docs),
               importance.resample(docs, labels), mixing.mix_sources(docs), personal_data.find_personal_data(docs),
               language.identify_languages(docs, *language.learn_languages(docs)),
               docs.select(toxicity.toxicity(docs["text"], toxicity.learn_toxicity(docs, labels)))]
    assert [r.count() for r in results] == [0] * len(results)
