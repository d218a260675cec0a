"""How the sources of each language differ in their words.

Words are counted under 64-bit digests, so the large exchanges move numbers
only. Each task first counts the words of its own documents and writes them once
with their text. From then on:

* the smallest and the largest word per digest show whether a digest stands for
  more than one word; only there does the word itself join the key;
* all counts and comparisons work on digests;
* the text is read again only for the words that are reported, and for those
  that tie with the last reported one.

A word is a run of letters (ASCII or anything beyond ASCII) with A-Z
lower-cased. A word's share in a group of documents is smoothed by one
occurrence and counted in whole parts of ``SCALE``, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.store import small_batches, stored

MIN_DOCUMENTS = 3
TERMS_PER_SOURCE = 200
SCALE = 1_000_000_000
#: Bytes of text whose words are counted at once.
CHUNK_BYTES = 24_000_000
#: Parts of each group that look for their own best words before the group does.
SALTS = 16

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _counted(groups: np.ndarray, column: pa.Array) -> pa.RecordBatch:
    """Words of some texts: (source_no, term, n, n_docs), one row per group and word."""
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letters = _LETTER[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = letters[1:] != letters[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & letters)
    ends = np.flatnonzero(edge[1:] & letters) + 1
    # Without what lies between them, the words follow each other, as an Arrow array stores them.
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[letters]]))
    coded = words.dictionary_encode()
    code, n_words = coded.indices.to_numpy().astype(np.int64), max(len(coded.dictionary), 1)
    doc = np.searchsorted(offsets, starts, "right") - 1
    per_doc, n = np.unique(doc * n_words + code, return_counts=True)
    keys = groups[per_doc // n_words] * n_words + per_doc % n_words
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys, n_docs = keys[order][first], np.diff(first, append=len(order))
    totals = np.add.reduceat(n[order], first) if len(first) else np.zeros(0, np.int64)
    terms = coded.dictionary.take(pa.array(keys % n_words)).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array((keys // n_words).astype(np.int32)), terms, pa.array(totals.astype(np.int64)),
                                       pa.array(n_docs.astype(np.int64))], ["source_no", "term", "n", "n_docs"])


def _count_words(numbers: dict[tuple[str, str], int]):
    """Words of a task's documents, counted a bounded number of bytes at a time."""
    def counted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        own = [numbers[key] for key in zip(table["lang"].to_pylist(), table["source"].to_pylist())]
        return _counted(np.array(own, np.int64), table["text"].cast(pa.large_binary()).combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= CHUNK_BYTES:
                yield counted(held)
                held = []
        if held:
            yield counted(held)
    return count


def _parts(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * count / total) for count <= total, in three steps that stay within 64 bits."""
    whole, rest = F.lit(1).cast("long"), count
    for place in (1_000_000, 1_000, 1):
        digits = rest * 1_000
        whole = whole + F.call_function("div", digits, total) * place
        rest = digits % total
    return whole


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _by_pair(shares_without: dict[int, np.ndarray], places: dict[int, int]):
    """Sum of the gaps of every two sources of one language over a task's words."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(shares), len(shares)), np.int64) for lang, shares in shares_without.items()}
        for batch in batches:
            langs = batch["lang_no"].to_numpy()
            for lang in np.unique(langs):
                rows = batch.filter(pa.array(langs == lang))
                lists = rows["shares"]
                owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                items = lists.flatten()
                shares = np.tile(shares_without[lang], (len(rows), 1))
                column = np.array([places[s] for s in items.field("source_no").to_pylist()], np.int64)
                shares[owner, column] = items.field("p").to_numpy()
                for other in range(shares.shape[1]):
                    q = shares[:, other: other + 1]
                    sums[lang][:, other] += ((shares - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, lang, np.int32)), pa.array(a.ravel()),
                                              pa.array(b.ravel()), pa.array(total.ravel())], ["lang_no", "a", "b", "value"])
    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, n_terms: int = TERMS_PER_SOURCE,
                      digest: Column | None = None) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    ``docs`` has text, lang and source; nulls count as ''. Only words that occur
    in ``min_documents`` documents of a language count there. Part ``pair`` ranks
    the other sources of the language by their difference, 0 where no word
    counts. Part ``term`` ranks the ``n_terms`` words that are most overused
    against the whole language; a source without words has none. Ties are
    ranked by the item. Every row is a document of its own, an empty table gives
    no rows, and other columns are ignored.

    ``digest`` is the expression of a word's digest; it is 64 bits of a hash.
    """
    spark = docs.sparkSession
    docs = small_batches(docs).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # The result has a row for every two sources of a language, so the list of sources is short beside it.
    sources = sorted((r.lang, r.source) for r in docs.select("lang", "source").distinct().collect())
    if not sources:
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    numbers = {key: no for no, key in enumerate(sources)}
    langs = sorted({lang for lang, _ in sources})
    lang_of = {no: langs.index(lang) for (lang, _), no in numbers.items()}
    names = stored(spark.createDataFrame([(no, lang_of[no], *key) for key, no in numbers.items()],
                                         "source_no int, lang_no int, lang string, source string").coalesce(1), "sources")

    found = docs.mapInArrow(_count_words(numbers), "source_no int, term string, n long, n_docs long")
    words = stored(found.withColumn("digest", F.xxhash64("term") if digest is None else digest), "words")

    shared = stored(words.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
                    .where("low <> high").select("digest", F.lit(True).alias("is_shared")), "shared-digests")
    # The word itself is part of the key only where its digest isn't enough.
    keyed = words.join(shared, "digest", "left").withColumn("split", F.when(F.col("is_shared"), F.col("term")).otherwise(""))
    key = ["lang_no", "digest", "split"]
    in_sources = (keyed.join(F.broadcast(names.select("source_no", "lang_no")), "source_no")
                  .groupBy(*key, "source_no").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    kept = stored(in_sources.groupBy(*key).agg(F.collect_list(F.struct("source_no", "n")).alias("counts"), F.sum("n").alias("n"),
                                               F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_documents)
                  .drop("n_docs"), "kept-words")

    kinds = {r.lang_no: (r.terms, r.n) for r in kept.groupBy("lang_no").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("n")).collect()}
    sizes = {r.source_no: r.n for r in kept.select(F.inline("counts")).groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    totals = [(no, lang_of[no], sizes.get(no, 0) + kinds.get(lang_of[no], (0, 0))[0], sum(kinds.get(lang_of[no], (0, 0)))) for no in lang_of]
    total = F.broadcast(spark.createDataFrame(totals, "source_no int, lang_no int, total long, lang_total long"))
    usage = (kept.select(*key, F.col("n").alias("lang_n"), F.inline("counts")).join(total.drop("lang_no"), "source_no")
             .withColumn("p", _parts(F.col("n") + 1, F.col("total"))))
    pairs = _ranked_pairs(usage, key, totals, names)
    terms = _ranked_terms(usage, words, names, n_terms)
    return pairs.unionByName(terms)


def _ranked_pairs(usage: DataFrame, key: list[str], totals: list[tuple], names: DataFrame) -> DataFrame:
    members: dict[int, list[tuple[int, int]]] = {}
    for no, lang_no, total, _ in totals:
        members.setdefault(lang_no, []).append((no, total))
    places = {no: at for own in members.values() for at, (no, _) in enumerate(own)}
    without = {lang: np.array([1 + SCALE // total if total else 1 for _, total in own], np.int64) for lang, own in members.items()}
    shares = usage.groupBy(*key).agg(F.collect_list(F.struct("source_no", "p")).alias("shares")).select("lang_no", "shares")
    sums = (shares.mapInArrow(_by_pair(without, places), "lang_no int, a long, b long, value long")
            .groupBy("lang_no", "a", "b").agg(F.sum("value").alias("value")))
    spark = usage.sparkSession
    numbered = spark.createDataFrame([(lang, at, no) for lang, own in members.items() for at, (no, _) in enumerate(own)],
                                     "lang_no int, at long, no int")
    named = F.broadcast(numbered.join(names, F.col("no") == F.col("source_no")).select(numbered.lang_no, "at", "lang", "source"))
    every = (named.alias("x").join(named.alias("y"), F.expr("x.lang_no = y.lang_no AND x.at <> y.at"))
             .select("x.lang_no", F.col("x.at").alias("a"), F.col("y.at").alias("b"), "x.lang", "x.source", F.col("y.source").alias("item")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (every.join(sums, ["lang_no", "a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(best)))


def _ranked_terms(usage: DataFrame, words: DataFrame, names: DataFrame, n_terms: int) -> DataFrame:
    q = _parts(F.col("lang_n") + 1, F.col("lang_total"))
    over = usage.withColumn("q", q).where("p > q").withColumn("value", _gap(F.col("p"), F.col("q")))
    salted = Window.partitionBy("source_no", "salt").orderBy(F.desc("value"))
    whole = Window.partitionBy("source_no").orderBy(F.desc("value"))
    # rank() keeps all words that tie with the last one; the text decides between them later.
    near = (over.select("source_no", "digest", "split", "value", F.pmod("digest", F.lit(SALTS)).alias("salt"))
            .withColumn("place", F.rank().over(salted)).where(F.col("place") <= n_terms)
            .withColumn("place", F.rank().over(whole)).where(F.col("place") <= n_terms).drop("place", "salt"))
    near = stored(near, "best-words")
    texts = (words.join(near.where("split = ''").select("digest").distinct(), "digest", "left_semi")
             .groupBy("digest").agg(F.min("term").alias("term")))
    best = Window.partitionBy("source_no").orderBy(F.desc("value"), "item")
    return (near.join(texts, "digest", "left")
            .withColumn("item", F.when(F.col("split") == "", F.col("term")).otherwise(F.col("split")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_terms)
            .join(F.broadcast(names), "source_no")
            .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
