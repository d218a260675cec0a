"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A window is ten consecutive words of a benchmark item, or the whole item when it
is shorter. A document holds a window only if it holds every shingle of it, so
it suffices to look for one: the shingle that is rarest over all documents.
Documents meet the windows through that shingle alone. Its place in the window
then fixes where the window would have to begin; windows that would stick out of
the document drop out, and the words there are compared one by one.

Only DataFrame expressions are used; whole texts are read, and nothing but
matching places leaves a document's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.expressions import following, lower_ascii, word_triples
from casework.llm.store import split_join, stored

WINDOW_WORDS = 10

#: ASCII characters that separate words; all others count as letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def match_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows: window (id), words, n."""
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0)))
    return (items.select("item_id", match_words(lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, WINDOW_WORDS).alias("words")))


def _shared_shingles(docs: DataFrame, wanted: DataFrame, short: bool) -> DataFrame:
    """(doc_id, text_hash, n_words, at, shingle): places in documents whose shingle is wanted, and each document at -1.

    Shingles are compared without regard to case, also beyond A-Z, which can only find more. With ``short``,
    single words and pairs of words are looked for too, as whole windows can be that short.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), match_words(F.upper("text")).alias("words"))
    # The first element stands for the document itself. Words stay behind: only hashes are dealt out.
    marked, at = F.concat(F.array("text_hash"), word_triples(F.col("words"))), F.col("at") - 1
    if short:
        n, triples = F.col("n_words"), F.greatest(F.col("n_words") - 2, F.lit(1))
        pairs = F.zip_with("words", following(F.col("words")), lambda a, b: F.xxhash64(a, b))
        marked = F.concat(marked, F.transform("words", lambda w: F.xxhash64(w)), pairs)
        at = F.when(at < triples, at).when(at < triples + n, at - triples).otherwise(at - triples - n)
    return (docs.select("doc_id", "text_hash", F.size("words").alias("n_words"), marked.alias("marked"))
            # The plain form would test first whether the array is empty, and compute it once more for that.
            .select("doc_id", "text_hash", "n_words", F.posexplode_outer("marked").alias("at", "shingle"))
            .join(wanted.withColumn("wanted", F.lit(True)), "shingle", "left").where("at = 0 OR wanted")
            .select("doc_id", "text_hash", "n_words", at.alias("at"), "shingle"))


def _benchmark_hits(docs: DataFrame, found: DataFrame, windows: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, n, window): every place where a window occurs in a document."""
    found = found.where("at >= 0")
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    # A window without one of its shingles anywhere occurs nowhere.
    rarest = (places.join(counts, "shingle", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset"))
                                     .alias("prefix"))
              .where("prefix.uses > 0").select("window", "prefix.shingle", "prefix.offset"))
    rarest = stored(rarest.join(windows, "window"), "rarest-shingles")

    start = F.col("at") - F.col("offset")
    candidates = (split_join(found, rarest, "shingle").where(start >= 0)
                  .select("doc_id", "text_hash", start.alias("start"), "n", "window", F.col("words").alias("expected"))
                  .distinct().groupBy("doc_id", "text_hash")
                  .agg(F.collect_list(F.struct("start", "n", "window", "expected")).alias("candidates")))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))

    def occurs(w: Column) -> Column:
        there = F.transform(F.slice("words", w["start"] + 1, w["n"]), lower_ascii)
        return (w["start"] + w["n"] <= F.size("words")) & (there == w["expected"])

    return (docs.select("doc_id", "text").alias("d").join(stored(candidates, "candidates").alias("c"), same)
            .select("c.doc_id", "c.text_hash", match_words(F.col("d.text")).alias("words"), "candidates")
            .select("doc_id", "text_hash", F.explode(F.filter("candidates", occurs)).alias("w"))
            .select("doc_id", "text_hash", "w.start", "w.n", "w.window"))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), what it shares with the benchmark ``items`` (item_id, text).

    Columns: doc_id, n_words, n_hit (words inside any window that occurs),
    n_items (items with such windows), items_sha256 (SHA-256 of their ids, sorted
    as text and joined by commas), contaminated (n_hit > 0) and item_ids. Null
    and empty texts have no words and are never contaminated; neither are items
    without words found. Repeated rows each get the same answer. Other columns
    are not read.
    """
    windows = stored(_windows(items).select(F.to_json("words").alias("window"), "words").distinct()
                     .select("window", "words", F.size("words").alias("n")), "windows")
    folded = F.transform("words", F.upper)
    places = stored(windows.select("window", folded.alias("folded"))
                    .select("window", F.posexplode(word_triples(F.col("folded"))).alias("offset", "shingle")), "window-shingles")
    wanted = stored(places.select("shingle").distinct().coalesce(8), "wanted-shingles")
    short = not windows.where("n < 3").isEmpty()
    found = stored(_shared_shingles(docs, wanted, short), "shared-shingles")
    hits = stored(_benchmark_hits(docs, found, windows, places).distinct(), "hits")
    covered = F.array_distinct(F.flatten(F.collect_set(
        F.sequence("start", F.col("start") + F.col("n") - 1))))
    words_hit = hits.groupBy("doc_id", "text_hash").agg(F.size(covered).cast("long").alias("n_hit"))
    holders = (_windows(items).where("item_id IS NOT NULL")
               .select(F.to_json("words").alias("window"), F.col("item_id").cast("string").alias("item")).distinct())
    named = (hits.select("doc_id", "text_hash", "window").distinct().join(holders, "window")
             .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("item_ids")))
    verdicts = stored(words_hit.alias("h").join(
        named.alias("i"), (F.col("h.doc_id").eqNullSafe(F.col("i.doc_id")))
        & F.col("h.text_hash").eqNullSafe(F.col("i.text_hash")), "left")
        .select("h.doc_id", "h.text_hash", "n_hit", "item_ids"), "verdicts")

    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    base = found.where("at < 0").select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"))
    same = (F.col("d.doc_id").eqNullSafe(F.col("v.doc_id"))) & (F.col("d.text_hash") == F.col("v.text_hash"))
    return (base.alias("d").join(verdicts.alias("v"), same, "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), ids.alias("item_ids")))
