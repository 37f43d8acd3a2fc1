"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of the squared lengths of its pieces). A piece goes to the open sequence that
has room in every dimension and whose remaining capacities, each as a share of
the whole and weighted, have the smallest norm afterwards.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import cut, in_slices
from platewise.llm.vocabulary import PRE_TOKENS, read_vocabulary

SEQUENCE_TOKENS = 1024
# Pieces that one task packs at a time; more waste a little less and take longer.
PIECES_PER_BLOCK = 16_384
# Weights of the token, document and attention shares in the norm.
WEIGHTS = (1.0, 1e-3, 1e-3)


@lru_cache(maxsize=2)
def _encoder(path: str):
    import tiktoken

    pieces, special = read_vocabulary(path)
    return tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=pieces, special_tokens=special)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids (uint32) of a text by the byte-level BPE vocabulary at ``path``, as its own tokenizer gives them."""
    return _encoder(path).encode_to_numpy(text or "", allowed_special="all", disallowed_special=())


def pieces(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's ids and ``end_id``, cut only if too long.

    Of a longer document, every piece but the first is as long as a sequence.
    Null and empty texts give one piece that holds only ``end_id``.
    """

    def run(batches):
        for part in in_slices(batches, "text", 2_000_000):
            rows = []
            for doc, text in zip(part["doc_id"], part["text"], strict=True):
                ids = np.append(token_ids(text, tokenizer), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % sequence_tokens + 1, len(ids) + 1, sequence_tokens)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), *([ids[a:b].astype("int32")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, longest pieces first."""
    whole = np.array(capacities, float)
    scaled = np.array(weights) / whole**2
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(float)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # Of each open sequence: what is left in each dimension, its norm, and its number.
    left, norm, number = np.empty((3, len(lengths))), np.empty(len(lengths)), np.empty(len(lengths), np.int64)
    shortest = lengths.min() if len(lengths) else 0
    used = opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[i]
        # The norm afterwards, less what is the same for all: the norm now less a weighted dot product.
        after = norm[:used] - (2 * scaled * need) @ left[:, :used]
        np.copyto(after, np.inf, where=(left[:, :used] < need[:, None]).any(axis=0))
        at = int(after.argmin()) if used else -1
        if at < 0 or after[at] == np.inf:
            at, used = used, used + 1
            left[:, at], number[at] = whole, opened
            opened += 1
        sequence[i], offset[i] = number[at], capacities[0] - left[0, at]
        left[:, at] -= need
        norm[at] = scaled @ left[:, at] ** 2
        if left[0, at] < shortest or left[1, at] < 1:
            used -= 1
            left[:, at], norm[at], number[at] = left[:, used], norm[used], number[used]
    return sequence, offset


def pack(cut_pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None, max_attention: int | None = None) -> DataFrame:
    """``cut_pieces`` with (sequence_id, offset): its place in a sequence, without gaps from 0.

    Pieces are dealt by hash into blocks of about ``PIECES_PER_BLOCK``, packed
    side by side; each block leaves at most a few sequences part empty. By
    default only the tokens limit a sequence. An empty table gives no rows.
    """
    capacities = (sequence_tokens, max_documents or sequence_tokens, max_attention or sequence_tokens**2)
    kept = cut(cut_pieces)
    blocks = max(1, math.ceil(kept.count() / PIECES_PER_BLOCK))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(block["length"].to_numpy(), capacities)
        return block.assign(sequence_id=block["block"] * 2 * PIECES_PER_BLOCK * 64 + sequence, offset=offset).drop(columns="block")

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(run, f"{fields}, sequence_id long, offset long")
