"""Toxic texts by learning from confirmed toxic examples and unlabelled text.

Reviewers confirm toxic documents, but nobody confirms that a document is clean.
So the classifier learns from positives and unlabelled text alone, with the
non-negative risk estimator of Kiryo et al. (2017): the loss of unlabelled text
as negatives, less the part that its positives account for by the class prior,
and never below zero.

A text is the set of the beginnings of its words, three to eight bytes long, so
that inflected and compound forms of a word count with it. The model is linear in
them and trained in numpy on a bounded number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.store import Tokens, small_batches, tokens_of

BUCKETS = 1 << 18
BEGINNINGS = range(3, 9)
#: Confirmed toxic and unlabelled documents to learn from, at most.
POSITIVE_DOCUMENTS = 3_000
UNLABELLED_DOCUMENTS = 9_000
#: Evidence is what at least so many confirmed documents hold, and so large a share of them,
MIN_POSITIVE_DOCUMENTS = 4
MIN_POSITIVE_SHARE = 0.005
#: and what is so many times as common in them as in unlabelled text.
MIN_LIFT = 2.0
ROUNDS = 300
RIDGE = 1e-4
THRESHOLD = 0.7


def beginnings(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of the beginnings of all words, repeated ones included."""
    lengths, owners = tokens.ends - tokens.starts, tokens.owners()
    found = [(tokens.beginnings(np.full(keep.sum(), n), keep), owners[keep])
             for n in BEGINNINGS for keep in [lengths >= n]]
    buckets, texts = (np.concatenate(x) for x in zip(*found))
    return (buckets % np.uint64(BUCKETS)).astype(np.int64), texts


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for tokens in tokens_of(batch.column(1)):
            n = len(tokens.bounds) - 1
            buckets, texts = beginnings(tokens)
            distinct = np.unique(texts * BUCKETS + buckets)
            ends = np.searchsorted(distinct, np.arange(1, n) * BUCKETS)
            sets += np.split((distinct % BUCKETS).astype(np.int32), ends)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], ["positive", "words"])


def train(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = ROUNDS) -> np.ndarray:
    """Weights per bucket, the last one for the constant, by full-batch descent on the non-negative risk."""
    weights = np.zeros(BUCKETS + 1)
    if not positives or not unlabelled:
        weights[-1] = -4.0
        return weights
    support, usual = np.zeros((2, BUCKETS), np.int64)
    for counts, sets in ((support, positives), (usual, unlabelled)):
        for s in sets:
            counts[s] += 1  # buckets are distinct within a text
    least = min(len(positives), max(MIN_POSITIVE_DOCUMENTS, MIN_POSITIVE_SHARE * len(positives)))
    used = np.flatnonzero((support >= least) & (support * len(unlabelled) >= MIN_LIFT * usual * len(positives)))
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))

    def rows(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [found[found >= 0] for s in sets for found in [column[s]]]
        return np.repeat(np.arange(len(sets)), [len(k) for k in kept]), np.concatenate(kept)

    data = [(rows(s), len(s)) for s in (positives, unlabelled)]
    w, step, momentum, scale = np.zeros(len(used) + 1), 0.05, np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for turn in range(1, rounds + 1):
        gradients, losses = [], []
        for (owner, columns), n in data:
            score = np.bincount(owner, w[columns], n) + w[-1]
            p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            # Mean logistic loss of these documents as positives and as negatives, with gradients.
            losses.append((-np.log(p + 1e-12).mean(), -np.log(1 - p + 1e-12).mean()))
            gradients.append([np.append(np.bincount(columns, g[owner], len(used)), g.sum()) / n for g in (p - 1, p)])
        rest = losses[1][1] - prior * losses[0][1]
        gradient = gradients[1][1] - prior * gradients[0][1]
        # When unlabelled text looks cleaner than the prior allows, the model has begun to memorise: step back.
        gradient = prior * gradients[0][0] + gradient if rest >= 0 else -gradient
        gradient[:-1] += RIDGE * w[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient ** 2
        w -= step * (momentum / (1 - 0.9 ** turn)) / (np.sqrt(scale / (1 - 0.999 ** turn)) + 1e-8)
    weights[used], weights[-1] = w[:-1], w[-1]
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The class prior is the share of toxic documents among the labelled ones. The
    documents to learn from are chosen by a hash of doc_id, up to the bounds above.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = labels.where("toxic = 1").select("doc_id").orderBy(*order).limit(POSITIVE_DOCUMENTS)
    known = toxic.select("doc_id", F.lit(True).alias("positive"))
    other = (docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(*order).limit(UNLABELLED_DOCUMENTS)
             .select("doc_id", F.lit(False).alias("positive")))
    chosen = docs.join(F.broadcast(known.unionByName(other)), "doc_id").select("positive", "text")
    # Bounded by the two numbers of documents above; only word buckets leave the tasks.
    sets = small_batches(chosen).mapInArrow(_word_sets, "positive boolean, words array<int>").toArrow()
    groups = [[w.values.to_numpy() for w in sets.filter(pc.equal(sets["positive"], flag))["words"]]
              for flag in (True, False)]
    return train(groups[0], groups[1], prior or 0.0)


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without words."""
    used, constant = np.flatnonzero(weights[:-1]), float(weights[-1])
    values = weights[used]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        dense, sums = np.zeros(BUCKETS), [np.zeros(0)]
        dense[used] = values
        for tokens in tokens_of(texts):
            buckets, owners = beginnings(tokens)
            evidence = dense[buckets] != 0
            distinct = np.unique(owners[evidence] * BUCKETS + buckets[evidence])
            sums.append(np.bincount(distinct // BUCKETS, dense[distinct % BUCKETS], len(tokens.bounds) - 1))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + constant, -30, 30))), pa.float64())
    return score(text)
