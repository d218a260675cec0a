"""From raw documents to a training mixture.

Low-quality documents go, then lines that many documents share, then near copies
but for one of each group, then documents with benchmark passages. What is left
is put in the order of the source mixture. Each stage is written as Parquet
before the next one reads it.

Null texts are read as empty ones and stay null, repeated rows are documents of
their own, an empty table stays empty, and columns beyond those of documents pass
through, whatever their names; only the order of the mixture, in the columns slot
and place, replaces columns of those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import decontamination, importance, line_dedup, mixing, near_duplicates
from casework.llm.store import stored
from casework.session import read_table


#: Columns that the stages read; others are set aside under names that no operator uses.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def _set_aside(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({c: f"__other_{c}" for c in docs.columns if c not in READ})


def _brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumnsRenamed({f"__other_{c}": c for c in columns if c not in READ}).select(*columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their importance as good text."""
    drawn = importance.resample(_set_aside(docs), read_table(spark, sf_dir, "labels")).where("kept")
    return _brought_back(drawn.drop("kept", "log_weight"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that many of them share; n_chars follows the text."""
    cleaned = line_dedup.drop_repeated_lines(_set_aside(docs)).drop("n_lines", "n_dropped", "kept_sha256")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _brought_back(cleaned, docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; documents without an id stay."""
    copies = near_duplicates.near_duplicate_groups(docs).where("group_id <> doc_id").select("doc_id").distinct()
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))
    hit = stored(found.where("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def in_mixture_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents, interleaved by source."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixture", in_mixture_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
