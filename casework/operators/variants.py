"""Spellings of one address that differ by a single typing error.

Two spellings are one edit apart when they are equal once a character is left
out of one or both of them. So every spelling is written down with each of its
characters left out, and equal remainders meet in a join. No address is compared
with all others of its ZIP code, and a remainder is shared by at most as many
spellings as there are characters to put back.

House numbers must stay equal, so digits are never left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.schema import MISSING_TEXT
from casework.session import stored

ZIP, ADDRESS = "incident_zip", "incident_address"


def _without(address: str) -> Column:
    """The address without the character at place ``at``."""
    return F.expr(f"concat(substring({address}, 1, at - 1), substring({address}, at + 1))")


def address_variants(loc: DataFrame) -> DataFrame:
    """(incident_zip, address_a, address_b, n_a, n_b): pairs of spellings within one edit, and the requests of each.

    Text compares exactly, by code point. Rows without an address or ZIP code are left out.
    """
    spellings = stored(loc.where((F.col(ADDRESS) != MISSING_TEXT) & (F.col(ZIP) != MISSING_TEXT))
                       .groupBy(ZIP, ADDRESS).agg(F.count(F.lit(1)).alias("n")), "spellings")
    # Spark judges the size of these rows before they multiply, so the joins never broadcast them.
    left_out = (spellings.where(F.length(ADDRESS) > 0)
                .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(ADDRESS))))
                .withColumn("char", F.expr(f"substring({ADDRESS}, at, 1)"))
                .where(~F.col("char").between("0", "9"))
                .withColumn("rest", F.xxhash64(_without(ADDRESS))))  # a short key; the texts themselves are compared after the join

    one, other = (left_out.select(ZIP, "at", "rest", F.col(ADDRESS).alias(f"address_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    replaced = one.join(other.hint("merge"), [ZIP, "at", "rest"]).where((F.col("address_a") < F.col("address_b")) & (_without("address_a") == _without("address_b")))

    # Leaving out either letter of a double one gives the same remainder; only the last counts.
    longer = (left_out.where(F.col("char") != F.expr(f"substring({ADDRESS}, at + 1, 1)"))
              .select(ZIP, "at", "rest", F.struct(ADDRESS, "n").alias("long")))
    shorter = spellings.select(ZIP, F.xxhash64(ADDRESS).alias("rest"), F.struct(ADDRESS, "n").alias("short"))
    dropped = (longer.join(shorter.hint("merge"), [ZIP, "rest"]).where(_without(f"long.{ADDRESS}") == F.col(f"short.{ADDRESS}"))
               .select(ZIP, F.least("long", "short").alias("a"), F.greatest("long", "short").alias("b"))
               .select(ZIP, F.col(f"a.{ADDRESS}").alias("address_a"), F.col(f"b.{ADDRESS}").alias("address_b"),
                       F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")))
    return replaced.select(dropped.columns).unionByName(dropped)
