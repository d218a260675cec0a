"""Differences between sources against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casework.llm.divergence import SCALE, source_divergence

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def counted(rows, min_documents, n_terms):
    words, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = Counter(WORD.findall((text or "").translate(LOWER)))
        words[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
    gap = lambda p, q: (p - q) ** 2 // q
    out = set()
    for lang, seen in documents.items():
        kept = [word for word, n in seen.items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + SCALE * (counts[w] + 1) // total for w in kept}

        own = {s: shares(words[lang, s]) for l, s in words if l == lang}
        whole = shares(sum((words[lang, s] for s in own), Counter()))
        for source, p in own.items():
            pairs = [(-sum(gap(p[w], q[w]) for w in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-gap(p[w], whole[w]), w.encode()) for w in kept if words[lang, source][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:n_terms])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("digests", [None, 7])
def test_matches_plain_count(spark, digests):
    rng = random.Random(11)
    vocabulary = ["the", "The", "naïve", "straße", "STRASSE", "école", "École", "x", "don't", "a1b", "Ω", "日本"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice([" ", "\n", "-"]).join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "c", None])) for _ in range(150)]
    rows += [(None, "en", "empty"), ("", "alone", "only"), ("word " * 50_000, "en", "long"), ("1 2 3", None, "b")] + [("same text", "en", "a")] * 5
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, value int, term string")
    # With seven digests nearly all words share theirs with others.
    digest = None if digests is None else F.pmod(F.xxhash64("term"), F.lit(digests))
    got = source_divergence(docs, n_terms=6, digest=digest).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == counted(rows, 3, 6)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).columns == ["lang", "source", "part", "item", "value", "rank"]
    assert source_divergence(docs).count() == 0
