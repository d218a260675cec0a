"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Counts of letter pairs and triples are summed per language over a bounded number
of marked documents. The matrix of log probabilities, one row per language and
one column per bucket, goes to every task, which scores whole batches in numpy.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.store import mixed, small_batches

BUCKETS = 1 << 15
#: Documents per language that the model is learned from, about.
TRAINING_DOCUMENTS = 4_000
UNKNOWN = "und"
#: N-grams of consecutive texts that are scored together.
NGRAMS_AT_ONCE = 200_000

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@cache
def _numerals() -> np.ndarray:
    """Which characters count as parts of words but are neither letters nor digits: fractions, raised digits and the like."""
    return np.array([c.isalnum() and not c.isalpha() for c in map(chr, range(sys.maxunicode + 1))])


def letter_ngrams(text: str | None, buckets: int) -> np.ndarray:
    """Buckets of all pairs and triples of characters, other characters than letters counting as one blank."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not letters:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not letters.isascii() and (numerals := _numerals()[codes]).any():
        codes[numerals] = ord(" ")
        blank = codes == ord(" ")
        codes = codes[~(blank & np.roll(blank, 1)) | (np.arange(len(codes)) == 0)]
        if len(codes) == 1:
            return np.zeros(0, np.int64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    return (mixed(np.concatenate([pairs, triples])) % np.uint64(buckets)).astype(np.int64)


def log_likelihoods(texts: list[np.ndarray], log_probabilities: np.ndarray) -> np.ndarray:
    """(text x language) for texts given as buckets of n-grams; each bucket of a text is looked up once."""
    languages, buckets = log_probabilities.shape
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, n = np.unique(owner * buckets + np.concatenate([*texts, np.zeros(0, np.int64)]), return_counts=True)
    owner, column = used // buckets, used % buckets
    return np.stack([np.bincount(owner, log_probabilities[k, column] * n, len(texts)) for k in range(languages)], axis=1)


def _counts(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in totals:
                    totals[lang] = np.zeros(buckets, np.int64)
                totals[lang] += np.bincount(letter_ngrams(text, buckets), minlength=buckets)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], ["lang", "bucket", "n"])
    return count


def learn_languages(marked: DataFrame, buckets: int = BUCKETS,
                    training_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities (language x bucket) from ``marked`` (doc_id, text, lang).

    Of languages with more documents, a share is used that leaves about
    ``training_documents``, chosen by a hash of doc_id.
    """
    marked = marked.where("lang IS NOT NULL")
    # One row per language reaches the driver, later at most one per language and bucket.
    shares = [(r[0], min(1.0, training_documents / r[1])) for r in marked.groupBy("lang").count().collect()]
    if not shares:
        return [], np.zeros((0, buckets))
    table = marked.sparkSession.createDataFrame(shares, "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    counts = (small_batches(marked.join(F.broadcast(table), "lang").where(drawn).select("lang", "text"))
              .mapInArrow(_counts(buckets), "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(lang for lang, _ in shares)
    table = np.full((len(languages), buckets), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``docs`` (text, ...) with lang_pred and score, the probability of that language among the learned ones.

    Texts without letters, and all texts when no language was learned, get ``und``
    with score 0. Other columns pass through; the two new ones replace columns of
    the same name.
    """
    matrix = docs.sparkSession.sparkContext.broadcast(log_probabilities)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        held: dict[int, np.ndarray] = {}

        def score() -> None:
            total = log_likelihoods(list(held.values()), matrix.value)
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for i, language, sure in zip(held, best, chance):
                names[i], scores[i] = languages[language], float(sure)
            held.clear()

        size = 0
        for i, text in enumerate(texts.to_pylist() if languages else ()):
            if len(ngrams := letter_ngrams(text, matrix.value.shape[1])):
                held[i] = ngrams
                size += len(ngrams)
            if size > NGRAMS_AT_ONCE:
                score()
                size = 0
        if held:
            score()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (small_batches(docs).withColumn("__found", identify("text"))
            .select(*rest, "__found.lang_pred", "__found.score"))
