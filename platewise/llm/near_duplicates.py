"""Near-duplicate documents: 64-bit SimHash, linked through Golay-code keys.

Two fingerprints are linked when at most ``max_distance`` (4 or fewer) of their
bits differ. To find all such pairs without comparing everything, a fingerprint
is cut into three segments. Four differing bits over three segments leave either

* a segment without a difference: the segments' values are keys, or
* two segments with exactly one difference each: the perfect binary Golay code
  maps a segment to the nearest codeword; the codewords nearest to a segment and
  to all words one bit away from it are at most six, and of two segments one bit
  apart, each one's nearest codeword is among the other's six. Keys are pairs
  of codeword numbers of two segments.

Pairs that meet under a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import cut, hex64, in_slices
from platewise.llm.components import connected_components

MAX_DISTANCE = 4
# (first bit, bits) of each segment of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
WORDS_AT_A_TIME = 100_000
HASHES_AT_A_TIME = 500_000


def _word_blocks(text: str, overlap: int) -> Iterator[list[bytes]]:
    """The text's words in blocks that share ``overlap`` words, so that long texts need little memory."""
    rest, carried = text.encode().lower(), []
    while rest:
        words = rest.split(None, WORDS_AT_A_TIME)
        rest = words.pop() if len(words) > WORDS_AT_A_TIME else b""
        yield carried + words
        carried = words[len(words) - overlap :] if overlap else []


def shingle_hashes(text: str | None, size: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of each run of ``size`` words joined by single spaces; of all words if there are fewer."""
    for i, words in enumerate(_word_blocks(text or "", size - 1)):
        if len(words) >= size:
            runs = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
        elif words and not i:
            runs = iter([b" ".join(words)])
        else:
            continue
        yield np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), np.uint64)


def _add_votes(votes: np.ndarray, rows: list[int], hashes: list[np.ndarray]) -> None:
    """Add to ``votes`` (row, bit) how many hashes of each row have the bit set.

    Eight bits are counted at once in the bytes of a 64-bit sum, over at most 255 hashes.
    """
    sizes = np.array([len(h) for h in hashes])
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    joined = np.concatenate(hashes)
    for bit in range(8):
        sums = np.add.reduceat((joined >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        np.add.at(votes, (np.array(rows), slice(bit, None, 8)), counts)


def simhash(texts: list[str | None], size: int) -> np.ndarray:
    """Fingerprints (uint64) of texts: a bit is set if more than half of the shingle hashes have it."""
    votes, totals = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    rows: list[int] = []
    hashes: list[np.ndarray] = []
    waiting = 0
    for row, text in enumerate(texts):
        for block in shingle_hashes(text, size):
            rows.append(row)
            hashes.append(block)
            totals[row] += len(block)
            waiting += len(block)
            if waiting > HASHES_AT_A_TIME:
                _add_votes(votes, rows, hashes)
                rows, hashes, waiting = [], [], 0
    if rows:
        _add_votes(votes, rows, hashes)
    bits = (2 * votes > totals[:, None]).astype(np.uint64)
    return (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a long) of every document; other columns are ignored.

    Texts are lower-cased in A-Z and cut at ASCII white space. Null, empty and
    blank texts have fingerprint zero.
    """

    def run(batches):
        for part in in_slices(batches, "text", 4_000_000):
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": simhash(part["text"].tolist(), shingle_words).view(np.int64)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over two elements, by the Golay generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return words


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each upper part (12 bits), and the error pattern (3 bits or fewer) of each remainder."""
    upper = _remainders(np.arange(1 << 12, dtype=np.int64) << 11)
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], dtype=np.int64)
    pattern = np.zeros(1 << 11, np.int64)
    pattern[_remainders(errors)] = errors
    return upper, pattern


def nearest_codewords(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number (12 bits) of the Golay codeword nearest to each 23-bit word."""
    upper, pattern = tables
    return (words ^ pattern[upper[words >> 11] ^ (words & 0x7FF)]) >> 11


def _keys(values: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, side) of all keys. Fingerprints within the distance share a key on opposite sides."""
    segments = [(values.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in SEGMENTS]
    rows, keys, sides = [], [], []

    def add(row, key, *on):
        for side in on:
            rows.append(row)
            keys.append(key)
            sides.append(np.full(len(row), side, np.int8))

    every = np.arange(len(values))
    near, several = [], []
    for number, (segment, (_, n)) in enumerate(zip(segments, SEGMENTS, strict=True)):
        add(every, (number << 24) | segment, 0, 1)
        around = nearest_codewords(segment[:, None] ^ np.r_[0, 1 << np.arange(n)], tables)
        near.append(around[:, 0])
        around = np.sort(around, axis=1)
        several.append(np.nonzero(np.c_[np.ones(len(around), bool), np.diff(around, axis=1) != 0]) + (around,))
    for number, (i, j) in enumerate(combinations(range(3), 2), start=3):
        row, column, around = several[i]
        add(row, (number << 24) | (around[row, column] << 12) | near[j][row], 0)
        row, column, around = several[j]
        add(row, (number << 24) | (near[i][row] << 12) | around[row, column], 1)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def _with_keys(nodes: DataFrame) -> DataFrame:
    """Each node (node, fingerprint, part) under each of its keys."""

    def run(batches):
        tables = golay_tables()
        for batch in batches:
            for start in range(0, len(batch), 5000):
                piece = batch.iloc[start : start + 5000]
                row, key, side = _keys(piece["fingerprint"].to_numpy(), tables)
                yield piece.iloc[row].assign(key=key, side=side)

    kind = nodes.schema["node"].dataType.simpleString()
    return nodes.mapInPandas(run, f"node {kind}, fingerprint long, part {kind}, key long, side byte")


def _hub_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints to the smallest one with the same segment value: one row each, however large the group."""
    values = F.explode(
        F.array(*(F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << n) - 1) + (k << 24) for k, (at, n) in enumerate(SEGMENTS)))
    )
    keyed = nodes.select("node", "fingerprint", values.alias("key"))
    hubs = keyed.groupBy("key").agg(F.min(F.struct("node", "fingerprint")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= max_distance
    return keyed.join(hubs, "key").where(near).select(F.col("node").alias("a"), F.col("hub.node").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` bits. Documents with equal fingerprints count as one node.
    Dense groups are first joined through one hub per segment value; the full
    search then only reports links between groups that are still apart, so a
    large group of copies never becomes a table of all its pairs. Documents
    without any word share fingerprint zero and form a group like any other;
    repeated ids give repeated rows, null ids a group without id. An empty
    table gives an empty result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    prints = cut(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    first = connected_components(_hub_links(nodes, max_distance))
    parts = cut(
        nodes.join(first.withColumnRenamed("component", "part"), "node", "left")
        .select("node", "fingerprint", F.coalesce("part", "node").alias("part"))
    )
    keyed = _with_keys(parts)
    left = keyed.where("side = 0").select("key", F.col("fingerprint").alias("x"), F.col("part").alias("a"))
    right = keyed.where("side = 1").select("key", F.col("fingerprint").alias("y"), F.col("part").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance)
    joined = connected_components(left.join(right, "key").where(near).select("a", "b"))
    groups = parts.join(joined.withColumnRenamed("node", "part"), "part", "left").select(
        "fingerprint", F.coalesce("component", "part").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id; all columns as they were."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
