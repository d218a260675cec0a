"""Plain definitions of what the corpus operators return, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def repeated_lines(docs, min_documents=5, min_characters=40):
    """{doc_id: (n_lines, n_dropped, digest)} for rows (doc_id, text) with distinct ids."""
    def key(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_characters:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(key(x), ())) < min_documents or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(stay), sha256("\n".join(stay)))
    return out


def match_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def contamination(docs, items, size=10):
    """[(doc_id, n_words, n_hit, n_items, digest, contaminated)] per row of docs."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = match_words(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[start:start + size])].add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = match_words(text), set(), set()
        for n in lengths:
            for start in range(len(words) - n + 1):
                if (w := tuple(words[start:start + n])) in windows:
                    hit.update(range(start, start + n))
                    found |= windows[w]
        out.append((doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)))
    return out


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    """[(kind, start, end)] by the patterns as they are written, one after the other."""
    def keep(kind, span):
        digits = re.sub("[^0-9]", "", span)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in span.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if keep(kind, m[0])]


def text_measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    hit = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def archived(pages):
    """{page_id: (bytes, digest, type, refers_to)} for rows (page_id, html) with distinct ids."""
    import base64
    payloads = {i: (html or "").encode() for i, html in pages}
    last = {}
    for i in sorted(payloads):
        last[payloads[i]] = i
    return {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                "response" if last[p] == i else "revisit", None if last[p] == i else last[p]) for i, p in payloads.items()}
