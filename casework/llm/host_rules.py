"""Quality rules per document and per host.

A document fails on its own when it is short or keeps repeating itself. Beyond
that, hosts are judged by how often their documents break any rule: each rate is
shrunk towards that of all hosts with a beta prior fitted to the rates
themselves, so a host with few documents needs more evidence than a large one.
The worse the host, the fewer symbols and repeated lines its documents may have;
clean ones stay. Documents of hosts that mostly publish junk are not kept.

Only DataFrame expressions are used, and texts never leave their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.expressions import following, side_by_side, word_triples
from casework.llm.store import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Symbols per hundred characters of words, and repeated lines per hundred words, that a host without failures may have.
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 10
#: A host whose shrunk failure rate is at least this loses its documents.
MAX_HOST_RATE = 0.8

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def repeated_words(ranked: Column) -> Column:
    """How many words the given runs of three cover that occur twice or more, the first occurrence included.

    ``ranked`` holds (hash, place) of all runs, sorted.
    """
    equal = F.filter(side_by_side(a=ranked, b=following(ranked)), lambda x: x["a"]["h"] == x["b"]["h"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["a"]["at"], x["b"]["at"])))))
    steps = F.zip_with(F.slice(places, 1, F.greatest(F.size(places) - 1, F.lit(0))), following(places),
                       lambda a, b: F.least(b - a, F.lit(3)))
    return F.aggregate(steps, F.lit(3), lambda total, step: total + step)


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, host) and the counts that the rules use, per row of ``docs`` (doc_id, text, source)."""
    text, spaced, triples = F.col("text"), F.col("spaced"), F.col("triples")
    docs = docs.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", F.translate(text, BLANKS, " " * len(BLANKS)).alias("spaced"))
    # What several expressions use gets a step of its own, or it would be computed for each of them.
    docs = docs.select(
        "doc_id", "host", F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split(spaced, " "), "").alias("words"))
    docs = docs.select(
        "doc_id", "host", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        word_triples(F.col("words")).alias("triples"))
    # Most texts repeat nothing; telling so needs no sorting.
    docs = docs.select("*", F.when(F.size(F.array_distinct(triples)) < F.size(triples), F.sort_array(
        F.transform(triples, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))).alias("ranked"))
    return docs.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(repeated_words(F.col("ranked")), F.lit(0)).cast("long").alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, rate): failure rates shrunk by an empirical beta prior."""
    hosts = stored(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"),
                                              F.count_if("any_failed").alias("n_failed")), "hosts")
    raw = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(raw), F.var_pop(raw)).first()
    # Moments of the rates give the prior; hosts that all behave alike make it as strong as a thousand documents.
    strength = 1.0
    if mean is not None and 0 < mean < 1:
        strength = min(1000.0, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1000.0
    rate = (F.col("n_failed") + F.lit((mean or 0.0) * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("rate", rate)


def _junk(room: Column) -> Column:
    """Whether a document has more symbols or repeated lines than the given part of the limits."""
    return ((100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * room * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * room * F.col("n_words")))


def judge_documents(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text, source).

    base_failed: fewer than 50 words, or more than half of them repeated. kept:
    not base_failed, no more symbols and repeated lines than the host's shrunk
    rate leaves room for (the limits times one minus the rate), and that rate is
    below ``max_host_rate``. A null text has no words and fails; null is a host of
    its own. Repeated rows count each. Other columns are not read.
    """
    measures = text_measures(docs)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stored(measures.withColumn("base_failed", base).withColumn("any_failed", base | _junk(F.lit(1))),
                    "judged-documents")
    rates = stored(host_rates(judged).select("host", "rate"), "host-rates")
    return (judged.alias("d").join(rates.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~_junk(1 - F.col("rate")) & (F.col("rate") < max_host_rate)).alias("kept"),
                    F.col("d.host").alias("host"), F.col("rate").alias("host_rate")))
