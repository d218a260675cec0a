"""The corpus operators applied to whole tables: each function takes (spark, table_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (decontamination, divergence, host_rules, importance, language, line_dedup, mixing,
                          near_duplicates, nearest, personal_data, toxicity, warc)
from casework.llm.store import small_batches
from casework.session import fresh_folder, read_table


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies per document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, lines dropped as boilerplate, and the digest of what is left."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages per document."""
    found = decontamination.contaminated_documents(read_table(spark, root, "documents"),
                                                   read_table(spark, root, "benchmark"))
    return found.drop("item_ids")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each document as good text, and whether it was drawn."""
    drawn = importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return drawn.select("doc_id", "log_weight", "kept")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in the order of the mixture."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def documents_by_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures, own verdict and host verdict per document."""
    return host_rules.judge_documents(read_table(spark, root, "documents"))


def _fold(n: int):
    """Remainder of a checksum of doc_id, which splits documents into parts to learn from and to test on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold(5) != 0))
    found = language.identify_languages(docs.select("doc_id", "text", (_fold(5) == 0).alias("held_out")), *model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity per document; a third of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    learned = _fold(3) != 1
    weights = toxicity.learn_toxicity(docs.where(learned), read_table(spark, root, "labels").where(learned))
    return (small_batches(docs).select("doc_id", (~learned).alias("held_out"),
                                       toxicity.toxicity(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read these back, and tell how each page was stored."""
    pages = read_table(spark, root, "pages")
    path = f"{fresh_folder(spark, 'archives')}/warc"
    captures = pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"))
    warc.write_archives(captures, path, date="2024-01-01T00:00:00Z")  # the table has no date of capture
    found = warc.archived_captures(warc.assemble_transactions(warc.read_archives(spark, path)))
    return found.select(F.col("capture_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers per document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = nearest.usable_vectors(read_table(spark, root, "embeddings"))
    return nearest.nearest_vectors(vectors.where("vec_id % 20 = 0"), nearest.build_index(vectors))


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the words each of them overuses."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
