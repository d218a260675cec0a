"""Quality selection by importance resampling with hashed n-gram models.

Two bag-of-n-grams models are counted over hash buckets: one over documents that
people marked as good, one over all documents. The log ratio of a text under
both is its importance: how much likelier the text is as a good document than as
any document. Adding Gumbel noise and taking the k largest draws k documents
without replacement in proportion to importance (Xie et al., 2023).

k follows from the labels: the share of good documents among the marked ones, and
a small margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.store import Tokens, mixed, small_batches, stored, tokens_of
from casework.operators.ranking import first_n

BUCKETS = 10_000
#: Marked documents that the model of good text is counted over, at most.
TARGET_DOCUMENTS = 20_000
#: Drawn beyond the share of good documents: losing a good one costs more than keeping a poor one.
MARGIN = 0.02
SEED = 20_240_601


def ngram_buckets(tokens: Tokens, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of all words, runs of symbols and pairs of neighbours; all repetitions share one bucket."""
    words, owners = tokens.hashes, tokens.owners()
    with np.errstate(over="ignore"):
        pairs = np.where(words[:-1] == words[1:], np.uint64(0), mixed(words[:-1] * np.uint64(3) + words[1:]))
    inside = owners[:-1] == owners[1:]
    found = (np.concatenate([words, pairs[inside]]) % np.uint64(buckets)).astype(np.int64)
    return found, np.concatenate([owners, owners[:-1][inside]])


def _counts(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            target = pc.is_valid(batch.column(1)).to_numpy(zero_copy_only=False)
            done = 0
            for tokens in tokens_of(batch.column(0), symbols=True):
                found, owners = ngram_buckets(tokens, buckets)
                totals[0] += np.bincount(found, minlength=buckets)
                totals[1] += np.bincount(found[target[done + owners]], minlength=buckets)
                done += len(tokens.bounds) - 1
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["bucket", "everywhere", "target"])
    return count


def log_ratios(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS,
               target_documents: int = TARGET_DOCUMENTS) -> np.ndarray:
    """Log ratio of the good to the general model per bucket; the general one counts every document."""
    good = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents))
    marked = docs.join(F.broadcast(good.withColumn("target", F.lit(True))), "doc_id", "left")
    totals = np.ones((2, buckets))
    # One row per bucket reaches the driver.
    for row in (small_batches(marked).select("text", "target")
                .mapInArrow(_counts(buckets), "bucket long, everywhere long, target long")
                .groupBy("bucket").agg(F.sum("everywhere"), F.sum("target")).collect()):
        totals[:, row[0]] += row[1], row[2]
    return np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())


def importance(text: Column, ratios: np.ndarray) -> Column:
    """Log importance of a text: the sum over its n-grams; null without words."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        sums, words = [np.zeros(0)], [np.zeros(0)]
        for tokens in tokens_of(texts, symbols=True):
            found, owners = ngram_buckets(tokens, len(ratios))
            sums.append(np.bincount(owners, ratios[found], len(tokens.bounds) - 1))
            words.append(np.diff(tokens.bounds))
        return pa.array(np.concatenate(sums), pa.float64(), mask=np.concatenate(words) == 0)
    return weigh(text)


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on the key alone, so that a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) * 2.0 ** -53
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with log_weight and kept, true for the documents drawn.

    ``share`` of all rows is drawn; without it, the share of good ones (quality 1)
    among the labels with a quality and a margin of 0.02, or all when there are none. Texts without
    words are never drawn. Rows equal in id and text are drawn together. Other
    columns pass through; the two new ones replace columns of the same name.
    """
    ratios = log_ratios(docs, labels)
    rest = [c for c in docs.columns if c not in ("log_weight", "kept")]
    weighed = small_batches(docs).select(*rest, importance(F.col("text"), ratios).alias("log_weight"))
    draw = F.col("log_weight") + gumbel(F.col("doc_id"))
    draws = stored(weighed.select(draw.alias("draw")), "draws")
    if share is None:
        share = labels.where("quality IS NOT NULL").agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        share = 1.0 if share is None else min(1.0, share + MARGIN)
    k = round(share * draws.count())
    last = first_n(draws.where("draw IS NOT NULL"), [F.col("draw").desc()], k).agg(F.min("draw")).first()[0]
    kept = F.coalesce(draw >= F.lit(last), F.lit(False)) if last is not None else F.lit(False)
    return weighed.withColumn("kept", kept)
