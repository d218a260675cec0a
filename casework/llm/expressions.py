"""Column expressions over words, shared by the operators that use no Python code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longer than any array, as the length of a slice that takes all the rest.
_REST = 1 << 30


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and all other characters as they are."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() changes other letters too, so it serves only texts that are all ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def following(values: Column, step: int = 1) -> Column:
    """The array without its first ``step`` elements."""
    return F.slice(values, 1 + step, _REST)


def side_by_side(**arrays: Column) -> Column:
    """Arrays zipped into one of structs with the given field names; shorter ones end in nulls."""
    return F.arrays_zip(*[values.alias(name) for name, values in arrays.items()])


def word_triples(words: Column) -> Column:
    """Hashes of each three words in a row; of all words when there are fewer."""
    hashes = F.transform(side_by_side(a=words, b=following(words), c=following(words, 2)),
                         lambda w: F.xxhash64(w["a"], w["b"], w["c"]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(1)))
