"""The highest-ranking documents for each query, by an index of length strata.

Documents of about one length have the same normaliser and form a stratum. An
index block holds documents of one stratum with its postings in order of term
and term frequency, so what a term adds to a score is computed once for each
frequency. The highest addition of each term bounds the scores in the block:
blocks with high bounds come first, and a query passes over those that can't
reach its best documents so far. All arithmetic on scores is in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.common import store

# Percent of the normaliser that depends on a document's length.
LENGTH_SHARE = 75
# Documents of one index block, and terms (repeats included) if it has more than one document.
BLOCK_DOCUMENTS, BLOCK_TERMS = 512, 200_000
# Bytes of index blocks that a task reads at once, about.
ROW_GROUP = 8 << 20
# Queries that are answered in one pass over the index.
BLOCK_QUERIES = 2000

_PLAIN = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_TERMS = bytes.maketrans(_PLAIN, b" " * len(_PLAIN))
_BLOCK = "m long, documents array<{id}>, terms binary, run_term array<int>, run_tf array<int>, run_size array<int>, places array<int>"


class Index(NamedTuple):
    """Blocks of documents, and how many documents have a term at all."""

    blocks: DataFrame
    n_documents: int


class Queries(NamedTuple):
    """A block of queries: ``term`` and ``times`` of query q stand at ``start[q]`` to ``start[q + 1]``."""

    number: dict[bytes, int]
    start: np.ndarray
    term: np.ndarray
    times: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, repeats included; only A-Z become lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_TERMS).split()


def _block(m: int, ids: pd.Series, texts: pd.Series) -> dict:
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    term: list[int] = []
    tf: list[int] = []
    sizes = []
    for text in texts:
        found = Counter(terms_of(text))
        term.extend(map(number.__getitem__, found))
        tf.extend(found.values())
        sizes.append(len(found))
    terms, tfs = np.array(term, np.int32), np.array(tf, np.int32)
    places = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    order = np.lexsort((tfs, terms))
    terms, tfs = terms[order], tfs[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])])
    return {
        "m": m, "documents": ids.to_numpy(), "terms": b" ".join(number), "run_term": terms[first], "run_tf": tfs[first],
        "run_size": np.diff(np.r_[first, len(terms)]).astype(np.int32), "places": places[order],
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """The index of all documents with an id and at least one term, written to the shared folder.

    Each task groups the documents that it reads into strata of its own, so texts
    are never shuffled and a length that many documents have is no burden.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["text"].map(lambda text: len(terms_of(text)))
            yield pd.DataFrame({"documents": [(n > 0).sum()], "terms": [n.sum()]})

    n_documents, n_terms = texts.select("text").mapInPandas(sizes, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["text"].map(lambda text: len(terms_of(text)))
            m = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_documents // max(n_terms, 1)
            for m, stratum in batch[n > 0].groupby(m):
                size = min(BLOCK_DOCUMENTS, max(1, BLOCK_TERMS // n[stratum.index].max()))
                for at in range(0, len(stratum), size):
                    part = stratum.iloc[at : at + size]
                    yield pd.DataFrame([_block(m, part["doc_id"], part["text"])])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return Index(store(texts.mapInPandas(run, _BLOCK.format(id=kind)), "strata", ROW_GROUP), n_documents or 0)


def _queries(texts: list[str | None]) -> Queries:
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    found = [Counter(terms_of(text)) for text in texts]
    term = np.array([number[t] for terms in found for t in terms], np.int64)
    times = np.array([n for terms in found for n in terms.values()], np.int64)
    return Queries(dict(number), np.cumsum([0, *map(len, found)]), term, times)


def _known(terms: bytes, number: dict[bytes, int]) -> np.ndarray:
    """The query's number of each term of a block, -1 for others."""
    found = bytes(terms).split()
    return np.fromiter(map(number.get, found, repeat(-1)), np.int64, len(found))


def _weights(index: Index, queries: Queries) -> np.ndarray:
    """Weight of each query term, from the number of documents that hold it."""
    number = queries.number

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(number), np.int64)
        for batch in batches:
            for terms, run_term, run_size in batch.itertuples(index=False):
                known = _known(terms, number)[run_term]
                np.add.at(held, known[known >= 0], run_size[known >= 0])
        some = np.flatnonzero(held)
        yield pd.DataFrame({"term": some, "df": held[some]})

    counted = index.blocks.select("terms", "run_term", "run_size").mapInPandas(run, "term long, df long")
    weights = np.zeros(len(number), np.int64)
    for term, df in counted.groupBy("term").agg(F.sum("df")).collect():
        weights[term] = math.floor(1000 * math.log((2 * index.n_documents + 2) / (2 * df + 1)))
    return weights


def _open(block, number: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """(term, addition, size, place of first posting) of the runs that queries need."""
    term = _known(block.terms, number)[block.run_term]
    size = block.run_size.astype(np.int64)
    first = np.cumsum(size) - size
    needed = np.flatnonzero(term >= 0)
    tf = block.run_tf[needed].astype(np.int64)
    return term[needed], 1_000_000_000 * tf // (1000 * tf + 8 * block.m), size[needed], first[needed]


def _search_blocks(batches: Iterator[pd.DataFrame], queries: Queries, weights: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """(query, doc_id, score) of each query's ``k`` best documents of a partition."""
    n_queries = len(queries.start) - 1
    value = queries.times * weights[queries.term]
    best: list[list[tuple]] = [[] for _ in range(n_queries)]
    enough = np.ones(n_queries, np.int64)  # scores from here on can still enter a query's best
    for batch in batches:
        bounds = []
        for block in batch.itertuples(index=False):
            term, addition, _, _ = _open(block, queries.number)
            highest = np.zeros(len(weights), np.int64)
            highest[term] = addition  # a term's runs ascend by frequency, so its last one adds most
            sums = np.r_[0, np.cumsum(value * highest[queries.term])]
            bounds.append(sums[queries.start[1:]] - sums[queries.start[:-1]])
        for place in sorted(range(len(batch)), key=lambda place: -bounds[place].sum()):
            open_queries = np.flatnonzero(bounds[place] >= enough)
            if not len(open_queries):
                continue
            block = next(batch.iloc[place : place + 1].itertuples(index=False))
            term, addition, size, first = _open(block, queries.number)
            present, row = np.unique(term, return_inverse=True)
            adds = np.zeros((len(present) + 1, len(block.documents)), np.int64)
            posting = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
            adds[np.repeat(row, size), block.places[posting]] = np.repeat(addition, size)
            at = np.full(len(weights), len(present))
            at[present] = np.arange(len(present))
            for q in open_queries:
                own = slice(queries.start[q], queries.start[q + 1])
                scores = value[own] @ adds[at[queries.term[own]]]
                found = np.flatnonzero(scores >= enough[q])
                if len(found):
                    new = zip((-scores[found]).tolist(), block.documents[found].tolist(), strict=True)
                    best[q] = heapq.nsmallest(k, [*best[q], *new])
                    if len(best[q]) == k:
                        enough[q] = -best[q][-1][0]
    rows = [(q, doc, -score) for q, found in enumerate(best) for score, doc in found]
    yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])


def search(index: Index, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0, or all if fewer.

    Equal scores rank by ascending ``doc_id``. Items are answered in blocks, each
    in one pass over the index. Items without a term find nothing; repeated rows
    count once, and two texts under one id are two queries. An empty index or no
    items give an empty result.
    """
    wanted = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    n_blocks = max(1, math.ceil(wanted.count() / BLOCK_QUERIES))
    id_type, doc_type = wanted.schema["item_id"].dataType, index.blocks.schema["documents"].dataType.elementType
    results = []
    for number in range(n_blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).collect()
        queries = _queries([row["text"] for row in block])
        weights = _weights(index, queries)
        found = index.blocks.mapInPandas(
            lambda batches, queries=queries, weights=weights: _search_blocks(batches, queries, weights, k),
            f"query long, doc_id {doc_type.simpleString()}, score long",
        )
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = items.sparkSession.createDataFrame([(n, row["item_id"]) for n, row in enumerate(block)], f"query long, item_id {id_type.simpleString()}")
        results.append(
            found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        )
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionByName(result)
    return whole
