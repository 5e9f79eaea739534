"""Drop rows that can't find a partner before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map of keys. It has 2**18 rows of 64 bits at most, however many keys there are.
MAP_BITS = 24


def maybe_in(rows: DataFrame, column: str, keys: DataFrame, present: bool = True) -> DataFrame:
    """Rows whose ``column`` may be among the values of the same column of ``keys``.

    Hashed keys set bits in a map of fixed size, which is broadcast. A row whose bit isn't set is surely
    not among the keys; with ``present=False`` just those rows are returned.
    """
    bit = F.xxhash64(column).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    one = F.expr("shiftleft(1L, cast(_bit & 63 as int))")
    words = keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_set"))
    known = F.expr("coalesce(getbit(_set, cast(_bit & 63 as int)), 0)") == int(present)
    tested = rows.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6))
    return tested.join(F.broadcast(words), "_word", "inner" if present else "left").where(known).select(*rows.columns)
