"""Exact removal of long strings that occur more than once in a corpus.

A byte is removed if a string of ``length`` bytes around it also starts anywhere
else, in the same text or another one. To bring equal strings together, each
string of that length is marked by the smallest hash of the short strings inside
it and named by over half of its bytes, on the longer side of the mark.
Neighbouring strings mostly have the same name, so a text becomes a few
stretches, each with one name. Stretches that are equal throughout are known by
their hash. Only different ones with the same name are compared: their bytes
meet in blocks, whose suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, store
from platewise.llm.suffix_order import starts_of_repeats

LENGTH = 200
# Bytes of the short strings that are hashed.
GRAM = 32
# Different stretches of one name that are compared in one block; beyond, they are dealt out to several groups.
MAX_GROUP = 4000
BLOCK_BYTES = 400_000
# A byte that no UTF-8 text has.
BETWEEN = b"\xff"
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (BASE, inverse))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes weighted by the base's powers, and the inverse powers that make a part's hash the same anywhere."""
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)])], inverse


def hashes_between(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to before its ``end``."""
    hashes = (sums[end] - sums[start]) * inverse[start]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _over_window(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, first, last, name, piece) of all stretches of the texts.

    A string of ``length`` bytes is marked by the first of its short strings with
    the smallest hash. Those that start at ``first`` to ``last`` have one mark in
    one half of them, and so share all bytes from the mark to as far as every such
    string goes on that side. ``name`` is the hash of these bytes, ``piece`` that of
    all bytes of the stretch. Equal strings have equal names.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums, inverse = _prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    place_bits = np.uint64((1 << int(len(data)).bit_length()) - 1)
    marks = hashes_between(sums, inverse, at, at + gram) & ~place_bits | at.astype(np.uint64)
    width = length - gram + 1
    mark = (_over_window(marks, width, np.minimum) & place_bits).astype(np.int64)

    ends = np.cumsum([len(text) for text in texts])
    starts = np.arange(len(mark))
    text = np.searchsorted(ends, starts, side="right")
    starts = starts[starts + length <= ends[text]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    late = starts > mark[starts] - width // 2
    group = 2 * mark[starts] + late
    new = np.flatnonzero(np.r_[True, (np.diff(group) != 0) | (np.diff(starts) != 1)])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    late, mark, text = late[new], mark[first], text[first]
    core_start = np.where(late, mark, mark - width // 2)
    core_end = np.where(late, mark - width // 2 + 1 + length, mark + gram)
    name = hashes_between(sums, inverse, core_start, core_end) ^ late.astype(np.uint64)
    piece = hashes_between(sums, inverse, first, last + length)
    begin = np.r_[0, ends][text]
    return text, first - begin, last - begin, name.view(np.int64), piece.view(np.int64)


def _slices(batches, column: str, size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch[column].map(len)
        for _, part in batch.groupby(((sizes.cumsum() - sizes) // size).to_numpy(), sort=False):
            yield part.reset_index(drop=True)


def _named(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches):
        for part in _slices(batches, "data", 1_000_000):
            text, first, last, name, piece = stretches([bytes(d) for d in part["data"]], length, gram)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "first": first, "last": last, "name": name, "piece": piece})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, first int, last int, name long, piece long")


def _with_bytes(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(name, doc_id, first, data) of each stretch: all bytes of the strings that start in it."""
    by_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("name", "first", "last")).alias("places"))
    each = texts.join(by_text, "doc_id").select("doc_id", "data", F.explode("places").alias("p"))
    cut_out = F.substring(F.col("data"), F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + length)
    return each.select("p.name", "doc_id", "p.first", cut_out.alias("data"))


def _compare(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """(doc_id, first, last): starts of the strings of a block of whole groups that start more than once."""
    kind, pieces = pd.factorize(block["data"].to_numpy())
    sizes = np.array([len(piece) for piece in pieces]) + 1
    offset = np.cumsum(sizes) - sizes
    found = starts_of_repeats(np.frombuffer(BETWEEN.join([*pieces, b""]), np.uint8), length)
    # Strings that reach into the next piece don't count.
    found &= np.arange(len(found)) <= np.repeat(offset + sizes - 1 - length, sizes)
    for k in np.flatnonzero(np.bincount(kind) > 1):
        found[offset[k] : offset[k] + sizes[k] - length] = True
    edges = np.flatnonzero(np.diff(np.r_[False, found, False].astype(np.int8)))
    begin, end = edges[::2], edges[1::2] - 1
    owner = np.searchsorted(offset, begin, side="right") - 1
    runs = pd.DataFrame({"kind": owner, "begin": begin - offset[owner], "end": end - offset[owner]})
    places = block[["doc_id", "first"]].assign(kind=kind).merge(runs, on="kind")
    return pd.DataFrame({"doc_id": places["doc_id"], "first": places["first"] + places["begin"], "last": places["first"] + places["end"]})


def _repeats_in_blocks(stretched: DataFrame, length: int) -> DataFrame:
    """(doc_id, first, last) of repeated starts, from stretches dealt out by name."""

    def run(batches):
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            batch["data"] = batch["data"].map(bytes)
            waiting.append(batch)
            size += batch["data"].map(len).sum()
            if size > BLOCK_BYTES:
                rows = pd.concat(waiting, ignore_index=True)
                whole = rows["name"] != rows["name"].iloc[-1]  # the last group may go on
                for part in _by_name(rows[whole]):
                    yield _compare(part, length)
                waiting, size = [rows[~whole]], rows["data"][~whole].map(len).sum()
        if waiting:
            for part in _by_name(pd.concat(waiting, ignore_index=True)):
                yield _compare(part, length)

    kind = stretched.schema["doc_id"].dataType.simpleString()
    dealt = stretched.repartition("name").sortWithinPartitions("name")
    return dealt.mapInPandas(run, f"doc_id {kind}, first int, last int")


def _by_name(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows sorted by name, in parts of about a block's size that hold whole groups."""
    ends = rows["data"].map(len).cumsum().groupby(rows["name"], sort=False).transform("max")
    for _, part in rows.groupby(ends // BLOCK_BYTES, sort=False):
        yield part.reset_index(drop=True)


def _repeats_of_frequent(stretched: DataFrame, length: int, max_group: int) -> DataFrame:
    """The same for names with very many stretches, which never meet in one task.

    Stretches with equal bytes count as one piece. The pieces of a name are dealt
    out to groups of about ``max_group``, compared like any other. If a name has
    several groups, its strings are also counted by digest, to find those that
    start once in their group and again in another.
    """
    piece = F.md5("data").alias("piece")
    pieces = store(stretched.groupBy("name", piece).agg(F.count("*").alias("copies"), F.first("data").alias("data")), "pieces")
    groups = pieces.groupBy("name").agg(F.ceil(F.count("*") / max_group).alias("groups"))
    dealt = pieces.join(broadcast_if_small(groups), "name").withColumn("name", F.xxhash64("name", F.pmod(F.xxhash64("piece"), "groups")))
    runs = _repeats_in_blocks(dealt.select("name", F.col("piece").alias("doc_id"), F.lit(0).alias("first"), "data"), length)
    by_piece = runs.groupBy(F.col("doc_id").alias("piece")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.length("data") - length).alias("last")))
    known = F.when(F.col("copies") > 1, whole).otherwise(F.coalesce("runs", F.slice(whole, 1, 0)))
    marked = store(dealt.join(by_piece, "piece", "left").select("piece", "groups", "data", known.alias("runs")), "marked")

    starts = F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("at")
    strings = marked.where("groups > 1").select("piece", "data", "runs", starts).select(
        "piece", "at",
        F.md5(F.substring(F.col("data"), F.col("at") + 1, F.lit(length))).alias("digest"),
        F.exists("runs", lambda run: F.col("at").between(run["first"], run["last"])).alias("known"),
    )
    again = strings.groupBy("digest").agg(F.count("*").alias("n"), F.every("known").alias("known")).where("n > 1 and not known").select("digest")
    across = strings.where("not known").join(again, "digest").select("piece", F.col("at").alias("from"), F.col("at").alias("to"))
    within = marked.select("piece", F.inline("runs").alias("from", "to"))
    found = stretched.select("doc_id", "first", piece).join(within.unionByName(across), "piece")
    return found.select("doc_id", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))


def repeated_starts(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, max_group: int = MAX_GROUP) -> DataFrame:
    """(doc_id, first, last): where strings of ``length`` bytes start that also start elsewhere. ``texts``: (doc_id, data)."""
    named = store(_named(texts, length, gram), "stretches")
    # Stored first, so that the join sees both sides as they are and can split a frequent name.
    again = store(named.groupBy("name").count().where("count > 1").select("name"), "names")
    places = store(named.join(again, "name"), "places")
    # Stretches with equal bytes repeat throughout; of each kind one is compared with the others of its name.
    kinds = store(places.groupBy("name", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one")), "kinds")
    copied = places.join(kinds.where("copies > 1").select("name", "piece"), ["name", "piece"]).select("doc_id", "first", "last")
    several = kinds.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    compared = kinds.join(several, "name").select("name", "n", "one.*")
    found = copied.unionByName(_repeats_in_blocks(_with_bytes(texts, compared.where(F.col("n") <= max_group), length), length))
    frequent = compared.where(F.col("n") > max_group)
    if several.where(F.col("n") > max_group).isEmpty():
        return found
    return found.unionByName(_repeats_of_frequent(_with_bytes(texts, frequent, length), length, max_group))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every document.

    ``spans`` lists the (start, end) of the removed runs of bytes, ``kept`` is
    what remains; a run may begin or end inside a character. Strings are judged
    on the input, all copies go. Null and empty texts have no bytes; texts
    shorter than ``length`` stay whole. Ids must be unique, rows without one are
    left out; other columns are ignored.
    """
    # One filter for all joins on the id, so that Spark shuffles the texts once and uses them again.
    known = docs.where(F.col(id_col).isNotNull())
    texts = known.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    starts = repeated_starts(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    def run(batches):
        for part in _slices(batches, "data", 4_000_000):
            spans, kept = [], []
            for data, starts in zip(part["data"], part["starts"], strict=True):
                found: list[tuple[int, int]] = []
                for first, last in sorted((s["first"], s["last"]) for s in (starts if starts is not None else ())):
                    if found and first <= found[-1][1]:
                        found[-1] = (found[-1][0], max(found[-1][1], last + length))
                    else:
                        found.append((first, last + length))
                spans.append(found)
                edges = [0, *(edge for span in found for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["data"].map(len), "spans": spans, "kept": kept})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(starts, "doc_id", "left").mapInPandas(run, f"doc_id {kind}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
