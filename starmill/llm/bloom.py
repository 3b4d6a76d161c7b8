"""A blocked Bloom filter stored as a small table, built and probed with built-in functions only.

A key's 64-bit hash selects one block of eight words, the size of a cache line, and sets one bit in each
word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A probe is
therefore a single lookup.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from starmill.sources.scratch import materialize

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 32

# Caps the bit array at 32 MiB. The false positive rate rises beyond 8 million keys.
MAX_BLOCKS = 2**19 - 1

# At this key count the false positive rate exceeds 25%, and it quickly approaches 100% beyond it.
SATURATING_KEYS = 64_000_000


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `size` blocks. `blocks` has one row (block, words) per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, key_hash: Column) -> "BlockedBloomFilter":
        """Build a filter from a materialized table of keys."""
        # An odd size makes the block index depend on all hash bits, not only those that select bits within the block.
        size = min(
            keys.count() * BITS_PER_KEY // (64 * WORDS_PER_BLOCK) | 1, MAX_BLOCKS
        )
        hashes = keys.select(key_hash.alias("hash"))
        words = array(
            *(bit_or(_bit_mask(col("hash"), i)) for i in range(WORDS_PER_BLOCK))
        ).alias("words")
        return cls(
            materialize(hashes.groupBy(pmod("hash", size).alias("block")).agg(words)),
            size,
        )

    def probe(self, df: DataFrame, hash_column: str) -> DataFrame:
        """Add a `possible` column that is false only if the key is definitely absent. Does not shuffle `df`."""
        key_hash = col(hash_column)
        joined = df.join(
            broadcast(self.blocks), pmod(key_hash, self.size) == col("block"), "left"
        )
        might_contain = coalesce(_all_bits_set(col("words"), key_hash), lit(False))
        return joined.select(*df.columns, might_contain.alias("possible"))

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows, unchanged, into possible matches and definite non-matches. The hash is recomputed per word."""
        in_block = pmod(key_hash, self.size) == self.blocks["block"]
        blocks = broadcast(self.blocks)
        might_contain = in_block & _all_bits_set(self.blocks["words"], key_hash)
        return df.join(blocks, might_contain, "semi"), df.join(
            blocks, might_contain, "anti"
        )


def _all_bits_set(words: Column, key_hash: Column) -> Column:
    return reduce(
        and_,
        (
            words[i].bitwiseAND(_bit_mask(key_hash, i)) != 0
            for i in range(WORDS_PER_BLOCK)
        ),
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    """Return the single-bit mask for a word. Each word uses a different six bits of the hash."""
    position = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
