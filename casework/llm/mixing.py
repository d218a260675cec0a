"""Interleave sources in target proportions with a Pfair schedule.

Each source is cut into blocks of equal volume. With weight w, block k of a
source may not run before slot floor(k / w) and has to run before slot
ceil((k + 1) / w); always taking the released block with the earliest deadline
keeps every source within one block of its target share at any time (Baruah et
al., 1996).

Weights are whole shares of a period so long that no corpus reaches the end of
it, and rounding them never moves a block. The schedule is worked out for the
blocks that there are, one entry for each; rows then look up the slot of theirs.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.store import stored

#: Characters in a block.
BLOCK_CHARACTERS = 100_000
#: Slots in a period of shares for schedules that repeat.
PERIOD = 1_000
#: Slots in the period of a mixture: weights are rounded to this fraction.
MIXTURE_PERIOD = 10 ** 12
#: Weights are the volumes to this power when none are given: large sources give way to small ones.
TEMPERATURE = 0.7


def whole_shares(weights: dict, period: int = PERIOD) -> dict:
    """Weights as whole numbers of at least 1 that sum to ``period`` (more, for as many sources)."""
    period = max(period, 2 * len(weights))
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))
    while (missing := period - sum(shares.values())) > 0:
        for s in order[:missing]:
            shares[s] += 1
    while sum(shares.values()) > period:
        shares[max(shares, key=lambda s: (shares[s], str(s)))] -= 1
    return shares


def pfair_slots(shares: dict, blocks: dict | None = None) -> dict:
    """The slots of each source's ``blocks`` (those of one period if not given), by earliest deadline first."""
    period, blocks = sum(shares.values()), blocks or shares
    names = sorted(shares, key=str)
    slots: dict = {s: array("q") for s in names}
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])  # slots of sources that are used up stay empty
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // shares[names[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        slots[names[i]].append(slot)
        slot += 1
        if k + 1 < blocks[names[i]]:
            heapq.heappush(waiting, ((k + 1) * period // shares[names[i]], i, k + 1))
    return slots


def _schedule(spark: SparkSession, slots: dict) -> DataFrame:
    """(__source, __none, __block, slot) of all blocks."""
    parts = [pa.table({"__source": pa.repeat(s or "", len(own)), "__none": pa.repeat(s is None, len(own)),
                       "__block": np.arange(len(own)), "slot": np.frombuffer(own, np.int64)}) for s, own in slots.items()]
    return stored(spark.createDataFrame(pa.concat_tables(parts)), "schedule")


def mix_sources(docs: DataFrame, weights: dict | None = None, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) in the order of the mixture, with the columns slot and place.

    ``weights`` gives sources their target share of characters; a source that it
    doesn't name weighs as much as the least named one. Without it, weights are
    volumes to the power of 0.7. Every row stays, once: the targets hold until the
    first source is used up, and its slots stay empty from then on. Rows are
    sorted by slot, then place (characters of the source before the row). Null is
    a source of its own; null and empty texts take the room of one character.
    Within a source the order is random but always the same. Other columns pass
    through; slot and place replace columns of the same name.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c not in ("slot", "place")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = F.xxhash64("doc_id", "text")
    dealt = docs.select(*rest, F.coalesce("source", F.lit("")).alias("__source"), F.col("source").isNull().alias("__none"),
                        F.greatest(F.length("text"), F.lit(1)).cast("long").alias("__size"), shuffled.alias("__order"))
    # A source is dealt over as many slices as there are shuffle partitions; no task holds a whole one.
    slice_of = F.floor(F.pmod(F.shiftrightunsigned("__order", 20), F.lit(parts)))
    dealt = dealt.withColumn("__slice", slice_of)
    key = ["__source", "__none", "__slice"]
    sizes = stored(dealt.groupBy(*key).agg(F.sum("__size").alias("volume")), "source-slices")
    before = Window.partitionBy("__source", "__none").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key, F.coalesce(F.sum("volume").over(before), F.lit(0)).alias("__before"))

    # One row per source reaches the driver: a mixture is made of named sources.
    volumes = {None if r[1] else r[0]: r[2]
               for r in sizes.groupBy("__source", "__none").agg(F.sum("volume")).collect()}
    if not volumes:
        return docs.select(*rest, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("place"))
    if weights:
        weights = {s: weights.get(s, min(weights.values())) for s in volumes}
    else:
        weights = {s: v ** TEMPERATURE for s, v in volumes.items()}
    blocks = {s: -(-v // block_characters) for s, v in volumes.items()}
    schedule = _schedule(spark, pfair_slots(whole_shares(weights, MIXTURE_PERIOD), blocks))

    inside = Window.partitionBy(*key).orderBy("__order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("__before") + F.coalesce(F.sum("__size").over(inside), F.lit(0))
    return (dealt.join(offsets, key).withColumn("place", place)
            .withColumn("__block", F.floor(F.col("place") / block_characters))
            .join(schedule, ["__source", "__none", "__block"])
            .select(*rest, "slot", "place")
            .repartitionByRange("slot", "place", "doc_id").sortWithinPartitions("slot", "place", "doc_id"))
