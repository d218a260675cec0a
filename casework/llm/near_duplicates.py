"""Near-duplicate documents by weighted min-wise signatures thrown as darts.

A text is a weighted set: its five-word shingles, each weighing as often as it
occurs. Two texts are near copies when their weighted Jaccard similarity
(shared weight over joint weight) is 0.8 or more.

DartMinHash (Christiani, 2020) draws the signature. Every unit of weight of a
shingle is a cell into which darts fall at random ranks that depend on the
shingle alone. A text looks only at the darts of low rank, about
``k (ln k + 2)`` however long it is, gives each dart one of ``k`` coordinates
by its hash, and keeps the earliest dart per coordinate. Texts agree in a
coordinate with a probability equal to their similarity.

Signatures are cut into bands, and texts that share a band are candidates. Each
is first held against one leader of the shared bucket, and the similarity of the
pair is computed exactly from the whole texts. The leader is the text that meets
most others over all bands: the original of a family of edited copies, as it is
closer to each copy than they are to one another.

Texts of buckets that are then still in several groups, such as pages of one
template, meet in a prefix-filtered join. With the units of weight of all texts
in one order, rarest first, two near copies share one among their first few, and
its places tell how much they can share at most. No pair that is similar enough
is left out, and few others remain to be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.groups import connected_groups, regrouped
from casework.llm.store import mixed, shingles, small_batches, split_join, stored, tokens_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weight_cells(elements: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per unit of weight: the first, second, ... occurrence of an element in its text; and its text."""
    with np.errstate(over="ignore"):
        same = mixed(elements + owner.astype(np.uint64) * _STEP)
    order = np.argsort(same)
    elements, owner, same = elements[order], owner[order], same[order]
    fresh = np.ones(len(elements), bool)
    fresh[1:] = same[1:] != same[:-1]
    place = np.arange(len(elements))
    unit = place - np.maximum.accumulate(np.where(fresh, place, 0))
    with np.errstate(over="ignore"):
        return mixed(elements + unit.astype(np.uint64) * _STEP), owner


def dart_signatures(texts: list[np.ndarray], k: int) -> np.ndarray:
    """One row of ``k`` dart hashes per text; ``texts`` are non-empty arrays of shingle hashes, repeats included."""
    sizes = np.array([len(t) for t in texts])
    cells, owner = weight_cells(np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes))
    signature = np.zeros(len(texts) * k, np.uint64)
    limit = k * (math.log(k) + 2) / sizes
    open_texts = np.ones(len(texts), bool)
    while open_texts.any():
        chosen = open_texts[owner]
        slots, darts = _throw(cells[chosen], owner[chosen], limit, k)
        filled = np.zeros(len(signature), bool)
        signature[slots] = darts
        filled[slots] = True
        # A text with a coordinate that no dart reached looks at later darts too.
        open_texts &= ~filled.reshape(-1, k).all(axis=1)
        limit = limit * 2
    return signature.reshape(-1, k)


def _throw(cells: np.ndarray, owner: np.ndarray, limit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots (text x coordinate) and darts in falling order of rank, so that the earliest is written last."""
    rank, slots, darts, ranks = np.zeros(len(cells)), [], [], []
    while len(cells):
        with np.errstate(over="ignore"):
            cells = mixed(cells + _STEP)
        rank = rank - np.log1p(-(cells >> np.uint64(11)).astype(float) * 2.0 ** -53)
        near = rank <= limit[owner]
        cells, owner, rank = cells[near], owner[near], rank[near]
        slots.append(owner * k + (mixed(cells ^ _STEP) % np.uint64(k)).astype(np.int64))
        darts.append(cells)
        ranks.append(rank)
    order = np.argsort(-np.concatenate(ranks), kind="stable")
    return np.concatenate(slots)[order], np.concatenate(darts)[order]


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per band and text."""
    parts = signatures.reshape(len(signatures), bands, -1)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for r in range(parts.shape[2]):
        with np.errstate(over="ignore"):
            out = mixed(out * _STEP + parts[:, :, r])
    return out


def _without_words(texts: pa.Array, full: list[int]) -> list[bytes | None]:
    """UTF-8 of the texts, None for null ones and for those at the places ``full``."""
    empty = np.ones(len(texts), bool)
    empty[full] = False
    return pc.if_else(pa.array(empty), texts.cast(pa.binary()), None).to_pylist()


def _sketches(bands: int, band_rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w for tokens in tokens_of(batch.column(1)) for w in tokens.per_text()]
            full = [i for i, w in enumerate(words) if len(w)]
            rows: list[list[int] | None] = [None] * len(words)
            if full:
                found = band_hashes(dart_signatures([shingles(words[i], SHINGLE_WORDS) for i in full],
                                                    bands * band_rows), bands).view(np.int64)
                for i, row in zip(full, found):
                    rows[i] = row
            # Texts without words are equal only if all their characters are.
            keys = [xxhash.xxh3_128_digest(w.tobytes()) if len(w) else None if text is None else b"no words" + xxhash.xxh3_128_digest(text)
                    for w, text in zip(words, _without_words(batch.column(1), full))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "bands"])
    return sketch


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared over joint weight of two weighted sets given as (sorted hashes, counts)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _similar(threshold: float):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.unique(shingles(w, SHINGLE_WORDS), return_counts=True)
                            for tokens in tokens_of(batch.column(i)) for w in tokens.per_text()] for i in (-2, -1))
            keep = [weighted_jaccard(a, b) >= threshold for a, b in zip(left, right)]
            yield batch.select(list(range(batch.num_columns - 2))).filter(pa.array(keep, pa.bool_()))
    return similar


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b, ...) whose whole texts are at least ``threshold`` similar."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select(*pairs.columns, "text_a", "text_b")
    return both.mapInArrow(_similar(threshold), pairs.schema)


def _weight_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, group_id, text_hash, cell): a row per unit of weight of each text."""
    for batch in batches:
        first = 0
        for tokens in tokens_of(batch.column(2)):
            words = tokens.per_text()
            texts = [shingles(w, SHINGLE_WORDS) for w in words]
            cells, owner = weight_cells(np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
            hashes = np.array([xxhash.xxh3_64_intdigest(w.tobytes()) for w in words], np.uint64).view(np.int64)
            rows = pa.array(owner + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes[owner]), pa.array(cells.view(np.int64))],
                ["node", "group_id", "text_hash", "cell"])
            first += len(words)


def possible_pairs(nodes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b, group_id, other_group): all pairs of ``nodes`` (node, group_id) of two groups that can be similar enough.

    Texts of weights m <= n that are similar enough share at least
    t / (1 + t) * (m + n). So their first common unit, in any order, has at least
    that much of either text from its place on.
    """
    share = threshold / (1 + threshold)
    units = stored(nodes.join(texts.withColumnRenamed("doc_id", "node"), "node").select("node", "group_id", "text")
                   .mapInArrow(_weight_units, "node long, group_id long, text_hash long, cell long"), "weight-units")
    uses = units.groupBy("cell").agg(F.count(F.lit(1)).alias("uses"))
    # A set, as a row of the table may be there twice.
    ordered = (split_join(units, uses, "cell").groupBy("node", "group_id", "text_hash")
               .agg(F.sort_array(F.collect_set(F.struct("uses", "cell"))).alias("units")))
    weight = F.size("units")
    reach = F.floor(weight * (1 - threshold) + 1e-6).cast("int") + 1
    prefixes = stored(ordered.select("node", "group_id", weight.alias("weight"),
                                     F.posexplode(F.slice("units", F.lit(1), reach)).alias("at", "unit"))
                      .where("unit.uses > 1")
                      .select("node", "group_id", "weight", (F.col("weight") - F.col("at")).alias("left"),
                              F.col("unit.cell").alias("cell")), "prefixes")
    prefixes = _beside_largest(prefixes)
    # The lighter text of a pair needs a shorter prefix.
    lighter = prefixes.where(F.col("left") >= 2 * share * F.col("weight") - 1e-6)
    heavier = prefixes.select("cell", *[F.col(c).alias(f"{c}_b") for c in ("node", "group_id", "weight", "left", "in_largest")])

    def met(some: DataFrame, others: DataFrame) -> DataFrame:
        return (split_join(some, others, "cell")
                .where((F.col("group_id") != F.col("group_id_b"))
                       & (F.struct("weight", "node") < F.struct(F.col("weight_b").alias("weight"), F.col("node_b").alias("node")))
                       & (F.least("left", "left_b") >= share * (F.col("weight") + F.col("weight_b")) - 1e-6))
                .select(F.col("node").alias("a"), F.col("node_b").alias("b"), "group_id", F.col("group_id_b").alias("other_group")))

    return met(lighter.where("NOT in_largest"), heavier).unionByName(
        met(lighter.where("in_largest"), heavier.where("NOT in_largest_b"))).distinct()


def _beside_largest(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` of cells that several groups share, with ``in_largest``: whether the row is of the cell's largest group.

    Two rows of one group are never compared. With the largest group set apart, a
    cell costs as much as its other rows times all, not the square of a group's size.
    """
    sizes = prefixes.groupBy("cell", "group_id").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("cell").agg(F.max(F.struct("n", "group_id")).alias("most"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("cell", F.col("most.group_id").alias("largest")))
    return stored(split_join(prefixes, largest, "cell").withColumn("in_largest", F.col("group_id") == F.col("largest"))
                  .drop("largest"), "shared-prefixes")


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS,
                          band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and group_id, the smallest doc_id of its group.

    A document without near copies is a group of its own, and so is a null text.
    Texts without words (empty or only punctuation) match only equal ones, texts
    of fewer than five words only those of the same words. Case and punctuation don't count. Rows
    without a doc_id get a null group_id. Other columns of ``docs`` are not read.
    """
    docs = small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")))
    sketches = stored(docs.mapInArrow(_sketches(bands, band_rows),
                                      "doc_id long, text_key binary, bands array<long>"), "sketches")
    # Equal texts count as one from here on; its smallest document stands for them.
    distinct = stored(sketches.where("text_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("text_key")
                      .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-texts")
    members = _ranked_members(distinct.select("node", F.explode("bands").alias("bucket")))
    members = stored(_led_buckets(members), "buckets")
    pairs = members.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    groups = stored(connected_groups(verified(stored(pairs, "pairs"), docs, threshold)), "groups")
    pairs = possible_pairs(stored(_mixed_nodes(members, groups), "mixed-nodes"), docs, threshold)
    found = verified(stored(pairs, "more-pairs"), docs, threshold)
    # Groups found so far count as one node each.
    merged = connected_groups(found.select(F.col("group_id").alias("a"), F.col("other_group").alias("b")))
    groups = stored(regrouped(groups, merged), "all-groups")

    named = distinct.select("text_key", "node").join(groups, "node", "left")
    named = stored(named.select("text_key", F.coalesce("group_id", "node").alias("group_id")), "named-texts")
    return (sketches.select("doc_id", "text_key").join(named, "text_key", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id")))


def _ranked_members(members: DataFrame) -> DataFrame:
    """(bucket, node, met) of the buckets with several nodes; met counts whom the node meets over all its buckets."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(split_join(members, sizes, "bucket"), "members")
    return members.select("bucket", "node").join(members.groupBy("node").agg(F.sum("size").alias("met")), "node")


def _led_buckets(members: DataFrame) -> DataFrame:
    """(bucket, node, leader): the members of each bucket but for its leader."""
    leaders = members.groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("leader"))
    return split_join(members.select("bucket", "node"), leaders, "bucket").where("node <> leader")


def _mixed_nodes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, group_id) of the nodes that share a bucket with nodes of other groups, leaders aside."""
    members = (members.select("bucket", "node").join(groups, "node", "left")
               .select("bucket", "node", F.coalesce("group_id", "node").alias("group_id")))
    mixed_buckets = (members.groupBy("bucket").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
                     .where("low < high").select("bucket"))
    return split_join(members, mixed_buckets, "bucket").select("node", "group_id").distinct()
