"""Address spellings one edit apart, against a comparison of all pairs. All addresses are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from casework.operators.variants import address_variants

SCHEMA = "incident_zip string, incident_address string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or (len(a) == len(b) and a[same + 1:] == b[same + 1:]))


def digits(text):
    return [c for c in text if c in "0123456789"]


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["10001", "11226"]), "".join(rng.choices("AAé 12٣𝒜", k=rng.randint(0, 6)))) for _ in range(900)]
    rows += [("10001", "N/A"), ("N/A", "12 A"), (None, "12 A"), ("10001", None), ("10001", "N/"), ("10001", "MAIN STREET" * 200),
             ("10001", "MAIN STREET" * 199 + "MAIN STRET")]
    n = Counter(r for r in rows if None not in r and "N/A" not in r)
    expected = {(z, a, b, n[z, a], n[z, b]) for z, a in n for y, b in n
                if z == y and a.encode() < b.encode() and digits(a) == digits(b) and one_edit(a, b)}
    got = [tuple(r) for r in address_variants(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_no_rows(spark):
    assert address_variants(spark.createDataFrame([], SCHEMA)).count() == 0
