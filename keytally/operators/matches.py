"""Sort out most rows without a partner before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that share a word of 64 bits; each sets up to two of them.
KEYS_PER_WORD = 8
#: The words are sent to every executor, so there are at most so many; with very many keys more rows pass.
MOST_WORDS = 1 << 22


def likely_matches(rows: DataFrame, column: str, keys: DataFrame, others: bool = False) -> DataFrame:
    """The ``rows`` whose ``column`` may be among ``keys``, or all ``others``, which surely are not.

    ``keys`` has one column of the same type and is read twice.  No row with a
    key is missed (null counts as a value); of the rest about one in twenty passes.
    """
    words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)

    def place(value: Column) -> tuple[Column, Column]:
        mixed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(mixed, n).bitwiseAND(63).cast("int"))
                for n in (58, 52)]
        return F.pmod(mixed, F.lit(words)), bits[0].bitwiseOR(bits[1])

    word, bits = place(keys[keys.columns[0]])
    held = keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    word, bits = place(rows[column])
    return rows.join(F.broadcast(held), (word == held["word"]) & (held["bits"].bitwiseAND(bits) == bits),
                     "left_anti" if others else "left_semi")
