"""Set membership and difference for large sets of integer IDs, using one 64-bit bitmap per row.

Sequential IDs fill whole bitmap words, so they shuffle at a small fraction of their original size.
Sparse IDs cost about the same as ``distinct``. In both cases duplicates are removed before the
shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from cartera.functions.amounts import or_zero
from cartera.operators.skew import salted_join

_WORD_BITS = 6
_BIT_INDEX_MASK = 2**_WORD_BITS - 1


def with_membership(
    df: DataFrame, members: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean column for whether ``key`` occurs in ``members``; false for null keys."""
    bitmaps = members.groupBy(_word(key).alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )
    joined = salted_join(df.withColumn("_word", _word(key)), bitmaps, ["_word"], "left")
    is_member = or_zero("_bits").bitwiseAND(_bit_mask(key)) != 0
    return joined.select(*df.columns, is_member.alias(output_col))


def id_difference(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``df`` not in ``excluded``. Null-safe, like ``EXCEPT``."""
    included_bits = df.select(_word(key), _bit_mask(key), lit(0))
    excluded_bits = excluded.select(_word(key), lit(0), _bit_mask(key))
    remaining = (
        included_bits.union(excluded_bits)
        .toDF("word", "present", "absent")
        .groupBy("word")
        .agg(bit_or("present").bitwiseAND(bitwise_not(bit_or("absent"))).alias("bits"))
        .filter("bits <> 0")
        .withColumn("place", explode(sequence(lit(0), lit(_BIT_INDEX_MASK))))
        .filter(bit_get("bits", "place") == 1)
    )
    return remaining.select((shiftleft("word", _WORD_BITS) + col("place")).alias(key))


def _word(key: str) -> Column:
    return shiftright(col(key).cast("long"), _WORD_BITS)


def _bit_mask(key: str) -> Column:
    """Return the key's bit mask within its word. Null maps to bit 0 of a separate null word."""
    bit_index = or_zero(key).bitwiseAND(_BIT_INDEX_MASK).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
