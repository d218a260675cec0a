"""Lines that repeat across documents, found with levelled runs of line hashes.

Each batch of documents becomes a run: a file set sorted by line hash that says
in how many documents a line occurs and which of them has the largest id. A
merge join with the runs so far tells the batch's new lines from those already
known. Runs of one level are merged into one of the next as soon as there are
enough of them, so a corpus that grows batch by batch keeps few runs and
rewrites each entry only a logarithmic number of times.

A line counts by its key: the line without blanks at both ends and with A-Z
lower-cased. Keys of 40 characters or more that occur in five documents or more
are boilerplate; they stay only in the document with the largest id.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.store import small_batches, split_join, stored
from casework.session import fresh_folder

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
RUNS_PER_LEVEL = 4
BATCHES = 4

_BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_characters: int) -> bytes | None:
    """Key of a UTF-8 line, None when it has fewer than ``min_characters`` characters."""
    key = line.strip(_BLANKS)
    if len(key) < min_characters or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_characters):
        return None
    return key.lower()  # bytes.lower() changes A-Z only


def _line_hashes(min_characters: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, seconds = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys = {line_key(line, min_characters) for line in text.split(b"\n")} - {None} if text else ()
                for key in keys:
                    digest = xxhash.xxh3_128_digest(key)
                    ids.append(doc_id)
                    firsts.append(int.from_bytes(digest[:8], "little", signed=True))
                    seconds.append(int.from_bytes(digest[8:], "little", signed=True))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(firsts, pa.int64()),
                                              pa.array(seconds, pa.int64())], ["doc_id", "line", "line_rest"])
    return hashes


def document_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(doc_id, line, line_rest): the 128-bit hash of each long line, once per document."""
    docs = small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")))
    return docs.mapInArrow(_line_hashes(min_characters), "doc_id long, line long, line_rest long")


RUN_SCHEMA = "line long, line_rest long, n_docs long, last_doc long, is_new boolean"
STATE_SCHEMA = "level int, path string, batches array<string>"
_LINE = ["line", "line_rest"]


class LineRuns:
    """Levelled runs of line counts in a folder: (line, line_rest, n_docs, last_doc, is_new), each sorted by line.

    Every change ends with a new list of the runs in use. A change that fails
    leaves the former list in force, and a batch that is already listed is not
    added again, so a job can be repeated and later jobs can go on from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.runs_per_level = runs_per_level
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/state-*/_SUCCESS")
        states = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        self.version = max((int(s.getPath().getParent().getName().split("-")[1]) for s in states), default=0)
        self.runs = [tuple(row) for row in self._state(self.version).collect()] if self.version else []

    def _state(self, version: int) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.folder}/state-{version:08d}")

    def _read(self, runs: list[tuple]) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(*[path for _, path, _ in runs])

    def _write(self, run: DataFrame, level: int, batches: list[str]) -> tuple:
        path = f"{self.folder}/run-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*_LINE).write.parquet(path)
        return level, path, batches

    def add(self, batch: str, lines: DataFrame) -> None:
        """Take in the lines of one batch of documents, then merge every level that is full."""
        if any(batch in batches for _, _, batches in self.runs):
            return
        counts = lines.groupBy(*_LINE).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self.runs:
            known = self._read(self.runs).where("is_new").select(*_LINE, F.lit(False).alias("is_new"))
            counts = counts.join(known.hint("merge"), _LINE, "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))
        else:
            counts = counts.withColumn("is_new", F.lit(True))
        runs = [*self.runs, self._write(counts, 0, [batch])]
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= self.runs_per_level:
            merged = self._write(_merged(self._read(full)), level + 1, [b for run in full for b in run[2]])
            runs = [run for run in runs if run[0] != level] + [merged]
            level += 1
        self.version += 1
        self.spark.createDataFrame(runs, STATE_SCHEMA).coalesce(1).write.parquet(f"{self.folder}/state-{self.version:08d}")
        self.runs = runs

    def counts(self) -> DataFrame:
        """Documents per line over all batches so far."""
        return _merged(self._read(self.runs))


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_LINE).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"),
                                    F.bool_or("is_new").alias("is_new"))


def _without_lines(min_characters: int):
    @F.arrow_udf("text string, n_lines long, n_dropped long, kept_sha256 string")
    def clean(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
            lines = (text or b"").split(b"\n")
            stay = lines
            if drop:
                gone = set(drop)
                stay = [x for x in lines if (key := line_key(x, min_characters)) is None
                        or int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True) not in gone]
            joined = b"\n".join(stay)
            rows.append((None if text is None else joined, len(lines), len(lines) - len(stay),
                         hashlib.sha256(joined).hexdigest()))
        kept, totals, dropped, digests = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
             pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
            ["text", "n_lines", "n_dropped", "kept_sha256"])
    return clean


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` (doc_id, text, ...) without boilerplate lines, with n_lines, n_dropped and kept_sha256.

    n_lines counts the lines before dropping (null and empty texts have one empty
    line), kept_sha256 is the SHA-256 of the remaining text. A null text stays
    null. Every row counts as one document; rows without a doc_id count too, but
    keep all their lines. Other columns pass through unchanged, except that the
    three new ones replace columns of the same name.
    """
    lines = stored(document_lines(docs, min_characters), "document-lines")
    runs = LineRuns(docs.sparkSession, fresh_folder(docs.sparkSession, "line-runs"))
    for batch in range(batches):
        runs.add(str(batch), lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    repeated = stored(runs.counts().where(F.col("n_docs") >= min_documents)
                      .select("line", F.col("line_rest").alias("rest"), "last_doc"), "repeated-lines")
    drops = (split_join(lines, repeated, "line").where("line_rest = rest AND NOT doc_id <=> last_doc")
             .groupBy("doc_id").agg(F.collect_set("line").alias("__drop")))
    # The same join at every size: large corpora need it anyway, and small ones then cost in proportion.
    marked = small_batches(docs).join(drops.hint("merge"), "doc_id", "left")
    clean = _without_lines(min_characters)(F.col("text").cast("binary"), F.col("__drop"))
    new = ["n_lines", "n_dropped", "kept_sha256"]
    return (marked.withColumn("__clean", clean)
            .select(*[F.col("__clean.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in new],
                    *[f"__clean.{c}" for c in new]))
