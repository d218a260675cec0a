"""Corpus operators on texts that are hard on them: long, repetitive, or nearly alike. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter

from casework.llm import language, near_duplicates, personal_data


def shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def groups_by_all_pairs(texts, threshold=0.8):
    """Smallest id of each text's group, from comparing all pairs."""
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(texts)
    for x in ids:
        for y in ids:
            if x < y and group[x] != group[y]:
                shared = (sets[x] & sets[y]).total()
                if shared >= threshold * (sets[x].total() + sets[y].total() - shared):
                    low, high = sorted((group[x], group[y]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return group


def found_groups(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    texts = {}
    for family in range(40):
        original = rng.choices(words, k=rng.choice([12, 60, 200]))
        for copy in range(rng.choice([1, 2, 12])):
            edited = [rng.choice(words) if rng.random() < rng.choice([0, 0.005, 0.02, 0.04]) else w for w in original]
            texts[family * 100 + copy] = " ".join(edited)
    expected = groups_by_all_pairs(texts)
    assert len(set(expected.values())) < len(texts)
    assert found_groups(spark, texts) == expected


def test_texts_without_words_match_only_equal_ones(spark):
    texts = dict(enumerate(["", "", "?!", "?!", "? !", None, None, "\n"]))
    assert found_groups(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 7}


def test_pairs_grow_with_a_group_not_with_its_square(spark):
    rng = random.Random(9)
    template = [f"t{i}" for i in range(60)]

    def pairs(copies):
        # One group of near copies beside a few texts that share much with them, but not enough.
        texts = [(i, 0, " ".join([*template, f"c{i}"])) for i in range(copies)]
        texts += [(10_000 + i, 10_000 + i, " ".join([*template[:45], *rng.choices(template, k=15), f"o{i}"])) for i in range(10)]
        df = spark.createDataFrame(texts, "node long, group_id long, text string")
        return near_duplicates.possible_pairs(df.select("node", "group_id"), df.select(df.node.alias("doc_id"), "text"), 0.5).count()

    few, many = pairs(200), pairs(400)
    assert few > 0 and many < 2.5 * few


def test_long_text_full_of_addresses(spark):
    text = "".join(f"mail a{i}@b.org or x{i} (at) y (dot) net; " for i in range(100_000))
    began = time.monotonic()
    found = next(personal_data._find(iter([_batch(text)])))
    assert time.monotonic() - began < 30
    assert found["n_email"][0].as_py() == 100_000 and len(found["found"][0]) == 200_000


def _batch(text):
    import pyarrow as pa
    return pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])


def test_classifier_adds_a_spelled_out_address_and_refuses_a_phrase(spark):
    texts = [f"Please write an email to person{i}@example.org today." for i in range(300)]
    texts += [f"The code of order {i} was 4{i:03}." for i in range(100)]
    texts += ["You can write an email to jane at example dot org today.", "See item three at table dot fish for the order code."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    start = texts[400].index("jane")
    assert found[400].spans == f"email:{start}:{start + len('jane at example dot org')}" and found[400].n_email == 0
    assert found[401].spans == ""


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(i, w * 5, "aa" if i % 2 else "bb") for i in range(40) for w in (["xyz "] if i % 2 else ["klm "])]
                                 + [(100, "½ ²", None), (101, "Ⅻ 12", None), (102, "XYZ", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs.drop("lang"), *model).collect()}
    assert (found[100], found[101], found[102]) == ("und", "und", "aa")
