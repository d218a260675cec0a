"""Column functions against plain-Python definitions on generated and near-miss text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from casework.functions import elapsed_whole, invalid_zip, outside_bounds, strict_timestamp, to_double

ALPHABET = "0123456789-T:. eE+,x"


def _texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "not-a-date", "NaN", "Infinity", "1.5d", "0x10", "1e5", "-.5",
                             "40,7112", " 40.5 ", "+3", "3.", ".", "e5", "11226-1234", "00000", "10001",
                             "11699", "11700", " 10451 ", "2024-01-31T23:59:59.999", "2024-01-31T23:59:59",
                             "2024-02-30T00:00:00.000", "2024-1-31T23:59:59.999", "1900-01-01T00:00:00.000",
                             "2024-03-10T02:30:00.000", "2023-12-31T24:00:00.000", "2024-12-31T23:59:60.000"]
    base = dt.datetime(2021, 1, 1)
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            t = base + dt.timedelta(seconds=rng.randint(0, 5 * 365 * 86400), milliseconds=rng.randint(0, 999))
            text = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
            if rng.random() < 0.3:  # perturb one character
                i = rng.randrange(len(text))
                text = text[:i] + rng.choice(ALPHABET) + text[i + 1:]
            out.append(text)
        elif kind < 0.7:
            out.append(f"{rng.uniform(-100, 100):.{rng.randint(0, 8)}f}")
        else:
            out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12))))
    return out


def _py_timestamp(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def _py_double(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return None
    return float(text.strip())


def _py_invalid_zip(text):
    z = "N/A" if text is None else text
    if z == "N/A":
        return False
    digits = z.strip()
    return not (re.fullmatch(r"[0-9]{1,18}", digits) is not None and 10001 <= int(digits) <= 11699)


def test_parsers_match_python(spark):
    texts = _texts(11, 600)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", strict_timestamp("s").alias("ts"), to_double("s").alias("d"),
                     invalid_zip("s").alias("bad_zip")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ts == _py_timestamp(r.s), r.s
        expected = _py_double(r.s)
        assert (r.d is None and expected is None) or abs(r.d - expected) <= 1e-12 * max(1.0, abs(expected)), r.s
        assert r.bad_zip == _py_invalid_zip(r.s), r.s


def test_bounds_treat_null_as_inside(spark):
    cases = [(40.4774, -74.2591, False), (40.9176, -73.7002, False), (None, -75.0, True), (None, None, False),
             (0.0, 0.0, True), (40.7, None, False), (41.0, None, True), (40.5, -74.3, True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "lat double, lon double")
    got = [r.o for r in df.select(outside_bounds("lat", "lon").alias("o")).collect()]
    assert got == [c[2] for c in cases]


def test_whole_units_truncate_toward_zero(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    pairs = [(base, base + dt.timedelta(seconds=rng.randint(-400000, 400000), microseconds=rng.randint(0, 999999)))
             for _ in range(300)]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    rows = df.select("a", "b", elapsed_whole("HOUR", "a", "b").alias("h"),
                     elapsed_whole("DAY", "a", "b").alias("d")).collect()
    for r in rows:
        micros = (r.b - r.a) // dt.timedelta(microseconds=1)
        assert r.h == int(micros / 3_600_000_000) and r.d == int(micros / 86_400_000_000)
    assert df.select(F.count(F.lit(1))).first()[0] == 300
