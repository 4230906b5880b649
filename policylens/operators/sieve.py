"""Bloom filtering of rows by key without a shuffle, for key sets too large to broadcast."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from policylens.runtime import get_numeric_setting

# Below this table size, the Bloom filter's extra jobs cost more than the shuffle they avoid.
KEY_FILTER_MIN_BYTES_SETTING = "spark.policylens.sieveFromBytes"
DEFAULT_KEY_FILTER_MIN_BYTES = 32 * 2**20

KEY_FILTER_WORDS_SETTING = "spark.policylens.sieveWords"
DEFAULT_KEY_FILTER_WORDS = 2**19

RowFilter = Callable[[DataFrame], DataFrame]


def every_row(rows: DataFrame) -> DataFrame:
    return rows


def should_use_key_filter(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes >= get_numeric_setting(
        spark, KEY_FILTER_MIN_BYTES_SETTING, DEFAULT_KEY_FILTER_MIN_BYTES
    )


@dataclass(frozen=True)
class KeySieve:
    """A Bloom filter of keys, stored as a broadcast table of bounded size.

    There are no false negatives, and the false positive rate grows as the filter fills. Rows with
    equal keys always get the same result, and null is treated like any other key.
    """

    words: DataFrame
    word_count: int
    key: StructType

    @staticmethod
    def of(keys: DataFrame) -> "KeySieve":
        """Build a Bloom filter from `keys`, applicable to rows that have the same key columns."""
        word_count = get_numeric_setting(
            keys.sparkSession, KEY_FILTER_WORDS_SETTING, DEFAULT_KEY_FILTER_WORDS
        )
        word_index, bitmask = _place(map(col, keys.columns), word_count)
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return KeySieve(words, word_count, keys.schema)

    def kept(self, materialize: Callable[[DataFrame], DataFrame]) -> "KeySieve":
        """Return a copy of the filter, computed once by `materialize` for reuse across plans."""
        return replace(self, words=materialize(self.words))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set, including false positives."""
        return self._joined(rows, "left_semi")

    def missed(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `caught`: rows whose key is definitely not in the key set."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        key = (col(field.name).try_cast(field.dataType) for field in self.key)
        word_index, bitmask = _place(key, self.word_count)
        might_contain = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return rows.join(broadcast(self.words), might_contain, how)


def _place(key: Iterable[Column], word_count: int) -> tuple[Column, Column]:
    """Hash a key to the index of a 64-bit word and a mask of up to two bits in that word."""
    key_hash = xxhash64(*key)

    def build_bitmask(offset: int) -> Column:
        position = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return pmod(shiftright(key_hash, 12), word_count), build_bitmask(0).bitwiseOR(
        build_bitmask(6)
    )
