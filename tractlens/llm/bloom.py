"""A blocked Bloom filter of built-in functions, which keeps long texts out of a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most so many 64-bit words, some 30 MB as a broadcast table. It lets about one
# stranger in a hundred pass at three million keys, and more beyond.
FILTER_WORDS = 2**19

# Each of these six-bit fields of a key's hash sets one bit of the key's word.
_BIT_FIELDS = (40, 46, 52, 58)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """All rows whose ``key`` is in ``wanted``, and a few others, without shuffling ``rows``.

    An exact join has to follow. However many keys are wanted, the filter does not outgrow its
    ``words``; a full one merely passes every row.
    """
    filled, passes = _build_bloom_filter(wanted, key, words)
    return rows.join(filled, passes, "left_semi")


def with_bloom_flag(
    rows: DataFrame, wanted: DataFrame, key: str, flag: str
) -> DataFrame:
    """All rows, with a ``flag`` that is true on those that are :func:`possibly_wanted`."""
    filled, passes = _build_bloom_filter(wanted, key, FILTER_WORDS)
    return rows.join(filled, passes, "left").select(
        *rows.columns, F.isnotnull("_word").alias(flag)
    )


def _build_bloom_filter(
    wanted: DataFrame, key: str, words: int
) -> tuple[DataFrame, Column]:
    """The words of the filter, and the condition under which a row passes one."""
    digest = F.xxhash64(key)
    word = F.pmod(digest, F.lit(words))
    places = (
        F.shiftright(digest, field).bitwiseAND(63).cast("int") for field in _BIT_FIELDS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places
    )
    mask = reduce(Column.bitwiseOR, bits)

    filled = wanted.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    passes = (word == filled["_word"]) & (filled["_bits"].bitwiseAND(mask) == mask)
    return F.broadcast(filled), passes
