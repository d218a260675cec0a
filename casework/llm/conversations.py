"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A conversation is judged turn by turn, then the cheapest edits are searched that
bring its roles into order (see ``repair_search``). The search needs one letter
per turn; texts stay in the rows of their turns and never meet in one place, so
a conversation may be longer than a task's memory.

Turns are read in the order of their number, those without one first; equal
numbers are ordered by role and text. A null role or text counts as one space.
Rows without a conversation id are one conversation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.repair_search import GONE, cheapest_edits, edited_turns

_BLANKS = " \t\n\x0b\x0c\r"
_PLAN = pa.struct([("cost", pa.int64()), ("edits", pa.string()),
                   ("turns", pa.list_(pa.struct([("place", pa.int64()), ("new_role", pa.string())])))])


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def judge_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place, fault and code.

    place counts from 0. The fault is ``blank``, ``duplicate`` (role and text
    were there before), ``truncated`` (the text doesn't end in a full stop,
    question or exclamation mark) or null. ``fits`` tells whether the turn may
    follow the one before. Other columns are left out.
    """
    turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = (F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "?", "!"), "truncated"))
    initial = F.when(_initial(F.col("role")).isin("s", "u", "a"), _initial(F.col("role"))).otherwise("o")
    return (turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
            .withColumn("place", F.row_number().over(turn).cast("long") - 1)
            .withColumn("before", F.lag("role").over(turn))
            .withColumn("new_number", F.col("turn").isNotNull() & ~F.lag("turn").over(turn).eqNullSafe(F.col("turn")))
            .withColumn("fits", F.col("before").isNull() | F.concat(_initial(F.col("before")), _initial(F.col("role"))).isin("su", "ua", "au"))
            .withColumn("fault", fault)
            .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                        .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
            .drop("before"))


def _plans(codes: pa.Array) -> pa.Array:
    plans = []
    for code in codes.to_pylist():
        cost, edits = cheapest_edits(code)
        turns = [{"place": place, "new_role": role} for place, role in edited_turns(code, edits)]
        plans.append({"cost": cost, "edits": edits, "turns": turns})
    return pa.array(plans, _PLAN)


def plan_repairs(judged: DataFrame) -> DataFrame:
    """One row per conversation of ``judge_turns``: its faults and the cheapest edits.

    conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (turns that may not follow the one before),
    cost, edits (their initials in order) and turns, the repaired sequence.
    """
    planned = F.arrow_udf(_plans, "cost long, edits string, turns array<struct<place: long, new_role: string>>")
    count = lambda condition: F.count_if(condition).cast("long")
    return (judged.groupBy("conv_id").agg(
                F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_number")), F.lit(0)).cast("long").alias("gaps"),
                *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
                count(~F.col("fits")).alias("illegal"),
                F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
            .withColumn("plan", planned(F.array_join(F.col("codes.code"), "")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.edits", "plan.turns"))


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv_id, turn, role, text), numbered from 0.

    Inserted turns have an empty text.
    """
    steps = plans.select("conv_id", F.posexplode("turns").alias("turn", "step")).select("conv_id", "turn", "step.*")
    kept = judged.select(F.col("conv_id").alias("id"), F.col("place").alias("old"), "role", "text")
    return (steps.join(kept, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("old")), "left")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))
