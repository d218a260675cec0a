r"""Personal data in texts, found by patterns and by a classifier that learns from weak labels.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
form are found by patterns, and these spans always count. People also write them
in other ways: "jane at example dot org", a phone number without a country code,
a card number with dots. For such candidates no labels exist, so labelers vote:
the strict pattern, a validity check, a gazetteer and the words around the span.
Expectation-maximisation over all votes of the corpus estimates how far each
labeler can be trusted and how likely each candidate is personal data; a logistic
classifier learns from these estimates and decides on the final spans.

Texts are read once. Votes are counted per combination, of which there are few.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.store import small_batches, stored

KINDS = ("email", "ip", "card", "phone")
#: A candidate becomes a span when the classifier is at least this sure.
SURE = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3,}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Other ways to write them.
_LOOSE = {
    "email": re.compile(r"\b[a-z0-9._-]{1,64}(?: ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}){1,4}"
                        r"| at [a-z0-9-]{1,63}(?: dot [a-z0-9-]{1,63}){1,4})", re.I),
    "ip": re.compile(r"\b(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}\b", re.I),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9.])"),
    "phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
#: Words that announce personal data of each kind, and words that announce other numbers.
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write", "address"},
    "ip": {"ip", "host", "server", "address", "client", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell", "contact"},
}
OTHER_CUES = {"invoice", "order", "version", "isbn", "issn", "item", "part", "serial", "id", "ref", "reference", "code"}
#: Common endings of domains, and issuer digits of cards.
ENDINGS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info"}
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CONTEXT_CHARACTERS = 40
LABELERS = 5


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the spans in their usual form, by kind, then start.

    Each search runs in time linear in the text, however long its runs of letters
    or digits are.
    """
    spans = []
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        # The name before the @ goes back as far as its characters do, but not into the last address.
        start = m.start()
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((0, start, end))
    for m in _DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", m[0]))
        for four in (parts[i:i + 4] for i in range(0, len(parts) - 3, 4)):
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                spans.append((1, m.start() + four[0].start(), m.start() + four[3].end()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    """What the labelers say of a span (0 no, 1 nothing, 2 yes), as digits of a number in base 3."""
    name, span = KINDS[kind], text[start:end]
    digits = re.sub("[^0-9]", "", span)
    before = set(re.findall(r"[a-z-]+", text[max(0, start - CONTEXT_CHARACTERS):start].lower()))
    valid = {"email": True, "ip": ":" in span or not re.search(r"(^|\.)0[0-9]", span),
             "card": luhn(digits) if digits else False, "phone": len(digits) >= 10 and digits[0] != "0"}[name]
    listed = {"email": re.split(r"[^a-z]+", span.lower())[-1] in ENDINGS, "ip": False,
              "card": digits.startswith(ISSUERS), "phone": False}[name]
    said = (2 if strict else 1, 2 if valid else 0, 2 if listed else 1, 2 if before & CUES[name] else 1,
            0 if before & OTHER_CUES else 1)
    return sum(v * 3 ** i for i, v in enumerate(said))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text or ""
            base = pattern_spans(text)
            found = [(k, s, e, True, votes(text, k, s, e, True)) for k, s, e in base]
            starts = sorted(s for _, s, _ in base)
            reached = list(accumulate((e for _, _, e in sorted(base, key=lambda span: span[1])), max))
            for kind, name in enumerate(KINDS):
                for m in _LOOSE[name].finditer(text):
                    before = bisect_left(starts, m.end())  # base spans that begin before this one ends
                    if not before or reached[before - 1] <= m.start():
                        found.append((kind, *m.span(), False, votes(text, kind, *m.span(), False)))
            written = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in base)
            counts = np.bincount([k for k, _, _ in base], minlength=4).tolist() if base else [0] * 4
            rows.append((doc_id, *counts, hashlib.sha256(written.encode()).hexdigest(),
                         [dict(zip(("kind", "start", "end", "strict", "votes"), x)) for x in found]))
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()),
                          ("votes", pa.int32())])
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(span)]
        names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "found"]
        columns = zip(*rows) if rows else [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def reliabilities(said: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations (rows of 0, 1, 2) seen ``counts`` times.

    Returns the probability of each combination to be personal data, and per class
    and labeler the distribution of its votes. The start trusts the majority.
    """
    truth = np.clip(0.5 + 0.2 * (said - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = np.stack([1 - truth, truth]) * counts
        share = (sides.sum(axis=1) + 1) / (sides.sum() + 2)
        tables = np.stack([(sides @ (said == v)) + 0.5 for v in range(3)], axis=2)
        tables /= tables.sum(axis=2, keepdims=True)
        logs = np.log(share)[:, None] + sum(np.log(tables[:, j, said[:, j]]) for j in range(said.shape[1]))
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return truth, tables


def span_classifier(patterns: list[tuple[int, int, int]]) -> set[tuple[int, int]]:
    """(kind, votes) that count as personal data, from (kind, votes, times seen) over the whole corpus.

    The classifier is logistic in the votes of each labeler and the kind. It does
    not see the strict pattern, which loose spans never match, so that what it
    learns from spans in their usual form carries over to them.
    """
    if not patterns:
        return set()
    kinds, codes, counts = (np.array(x) for x in zip(*patterns))
    said = np.stack([codes // 3 ** i % 3 for i in range(LABELERS)], axis=1)
    truth, _ = reliabilities(said, counts)
    features = np.hstack([np.eye(len(KINDS))[kinds]] + [np.eye(3)[said[:, j]][:, [0, 2]] for j in range(1, LABELERS)])
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(2000):
        p = 1 / (1 + np.exp(-features @ weights))
        weights -= 2.0 * (features.T @ (share * (p - truth)) + 1e-3 * weights)
    p = 1 / (1 + np.exp(-features @ weights))
    # At least one labeler besides the validity check has to speak for a span, and none against it.
    backed = (said[:, 2:] == 2).any(axis=1) & (said[:, 1:] != 0).all(axis=1)
    return {(int(k), int(c)) for k, c, ok in zip(kinds, codes, (p >= SURE) & backed) if ok}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    The counts and base_sha256 (of "kind:start:end", joined by commas) cover spans
    in their usual form; spans lists these and those that the classifier adds, by
    kind, then start, in characters with an exclusive end. A null text is an empty
    one. Other columns are not read.
    """
    schema = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "found array<struct<kind:int,start:long,end:long,strict:boolean,votes:int>>")
    docs = small_batches(docs.select(F.col("doc_id").cast("long"), "text"))
    found = stored(docs.mapInArrow(_find, schema), "personal-data")
    # At most 4 x 3^5 combinations reach the driver.
    patterns = (found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().collect())
    accepted = span_classifier([tuple(r) for r in patterns])
    codes = F.array(*[F.lit(k * 1000 + v) for k, v in sorted(accepted)]).cast("array<int>")

    def counts_as_span(s: Column) -> Column:
        return s["strict"] | F.array_contains(codes, s["kind"] * 1000 + s["votes"])

    names = F.array(*map(F.lit, KINDS))
    written = F.transform(F.sort_array(F.filter("found", counts_as_span)), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", F.array_join(written, ",").alias("spans"))
