"""Helpers shared by the corpus operators: stored intermediates, joins on hot keys, hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import fresh_folder

#: Texts arrive in Python in batches of at most so many rows; a batch of long texts must fit a worker.
BATCH_ROWS = "1000"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the files instead of computing ``df`` again, a lost
    executor loses nothing, and the planner sees the table's true size, so it
    broadcasts a side of a join only when that side really is small.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, purpose)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """Bound the rows of an Arrow batch, for steps that hand whole texts to Python."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df


def split_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on a long ``key`` of which single values may hold very many rows of ``left``.

    A grouped table is already partitioned by its key. A join would reuse that
    layout, and Spark could then not split the hot partitions of the other side.
    Here both sides are dealt out anew by a value made from the key, so adaptive
    execution splits whatever is hot.
    """
    dealt = F.col(key).bitwiseXOR(F.lit(0x5BD1E995))
    return (left.withColumn("__dealt", dealt)
            .join(right.withColumn("__dealt", dealt).drop(key), "__dealt", how).drop("__dealt"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; one shorter run when there are fewer words."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = hashes[: len(hashes) - size + 1].copy()
    with np.errstate(over="ignore"):
        for k in range(1, size):
            out = mixed(out) + hashes[k: len(hashes) - size + 1 + k]
    return mixed(out)


#: Bytes of text that are hashed at once; a longer text is taken alone.
CHUNK_BYTES = 2_000_000

#: Class per byte: letters, digits, underscores and everything beyond ASCII make words; other visible characters symbols.
_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_CLASS = np.where(_WORD, 1, np.where(np.arange(256) > 32, 2, 0)).astype(np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.empty((2, n), np.uint64)
        factors[0], factors[1], factors[:, 0] = _BASE, pow(_BASE, -1, 1 << 64), 1
        with np.errstate(over="ignore"):
            _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


class Tokens:
    """The words of some texts: hashes of all of them in order, and where each text's begin.

    A word is a run of letters, digits and underscores with A-Z lower-cased, and
    with ``symbols`` also a run of other visible characters.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, symbols: bool):
        kinds = _CLASS[data] if symbols else _WORD[data].view(np.uint8)
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        edge[offsets] = True
        self.starts = np.flatnonzero(edge[:-1] & (kinds > 0))
        self.ends = np.flatnonzero(edge[1:] & (kinds > 0)) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self._inverse = _powers_up_to(len(data) + 1)[1]
        with np.errstate(over="ignore"):
            self._sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_LOWER[data] * _powers[0, : len(data)], out=self._sums[1:])
        self.hashes = self.beginnings(self.ends - self.starts)

    def beginnings(self, lengths: np.ndarray, of: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hashes of the first ``lengths`` bytes of each word, or of the chosen words."""
        starts = self.starts[of]
        # Differences of running sums are polynomials of the word's bytes, shifted by its place in the data.
        with np.errstate(over="ignore"):
            value = (self._sums[starts + lengths] - self._sums[starts]) * self._inverse[starts]
            return mixed(value + lengths.astype(np.uint64))

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def per_text(self) -> list[np.ndarray]:
        return [self.hashes[a:b] for a, b in zip(self.bounds[:-1], self.bounds[1:])]


def tokens_of(column: pa.Array, symbols: bool = False) -> Iterator[Tokens]:
    """Words of the texts of an Arrow string column, a bounded number of bytes at a time; null has none."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield Tokens(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], symbols)
        first = last
