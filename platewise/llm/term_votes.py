"""SimHash from Spark expressions: weighted term hashes vote on the bits of a fingerprint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits i and i + 32 of a hash, as the two halves of one long, so that one sum counts both.
PAIR = 0x0000000100000001


def _or(columns: list[Column]) -> Column:
    """Pairwise, to keep the expression shallow."""
    while len(columns) > 1:
        columns = [a.bitwiseOR(b) if b is not None else a for a, b in zip(columns[::2], [*columns[1::2], None], strict=False)]
    return columns[0]


def fingerprint_terms(terms: DataFrame, keys: list[str], words: int = 2) -> DataFrame:
    """``keys`` with ``print``: an array of ``words`` longs, from rows of (keys, term, weight).

    A bit is set where the terms whose hash has it outweigh the others. ``term``
    is a long hash (null: no vote), ``weight`` a small positive integer; the
    weights of one fingerprint may add up to 2^31. Only sums cross the network.
    """
    hashes = [F.col("term") if k == 0 else F.xxhash64(F.lit(k), F.col("term")) for k in range(words)]
    votes = [
        F.sum(F.shiftrightunsigned(hashed, bit).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"v{k}_{bit}")
        for k, hashed in enumerate(hashes)
        for bit in range(32)
    ]
    total = F.sum(F.when(F.col("term").isNotNull(), F.col("weight")))
    sums = terms.groupBy(*keys).agg(total.alias("total"), *votes)

    def long(k: int) -> Column:
        bits = []
        for bit in range(32):
            pair = F.col(f"v{k}_{bit}")
            for half, at in ((pair.bitwiseAND(F.lit(0xFFFFFFFF)), bit), (F.shiftrightunsigned(pair, 32), bit + 32)):
                bits.append(F.shiftleft((half * 2 > F.col("total")).cast("long"), at))
        return F.coalesce(_or(bits), F.lit(0).cast("long"))

    return sums.select(*keys, F.array(*(long(k) for k in range(words))).alias("print"))


def distance(a: Column, b: Column, words: int = 2) -> Column:
    """Number of differing bits of two fingerprints."""
    return reduce(Column.__add__, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(words)))


def blocks(fingerprint: Column, radius: int, words: int = 2) -> Column:
    """The fingerprint cut into ``radius`` + 1 blocks, each as (number, value).

    Of two fingerprints within ``radius`` bits, at least one block is equal.
    """
    bits, n = 64 * words, radius + 1
    found = []
    for k in range(n):
        start, end = k * bits // n, (k + 1) * bits // n
        value = F.lit(0).cast("long")
        for word in range(start // 64, (end - 1) // 64 + 1):
            low, high = max(start, 64 * word), min(end, 64 * (word + 1))
            part = F.shiftrightunsigned(fingerprint[word], low % 64)
            part = part if high - low == 64 else part.bitwiseAND(F.lit((1 << (high - low)) - 1))
            value = value.bitwiseOR(F.shiftleft(part, low - start))
        found.append(F.struct(F.lit(k).alias("number"), value.alias("value")))
    return F.array(*found)
