"""Ranked search against plain scoring of every document, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
import urllib.parse
from collections import Counter

import pyarrow.parquet as pq

from platewise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " .,; ", "É é été ÉTÉ", "数字 数字 数字", "A a-a_a", "\x00nul\x00", "x" * 3000, "the " * 4000]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def every_score(docs: dict, items: dict, k: int) -> list[tuple]:
    found = {doc: Counter(TERM.findall(lowered(text))) for doc, text in docs.items()}
    sizes = {doc: sum(terms.values()) for doc, terms in found.items() if terms}
    n_docs, n_terms = len(sizes), sum(sizes.values())
    holding = Counter(term for terms in found.values() for term in terms)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, size in sizes.items():
            m = 25 + 75 * size * n_docs // n_terms
            score = 0
            for term in TERM.findall(lowered(text)):
                if tf := found[doc][term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


def documents(spark, texts: dict):
    return spark.createDataFrame([(d, t, 7) for d, t in texts.items()], "doc_id long, text string, score int").repartition(3)


def test_finds_the_best_documents_of_each_query(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{int(rng.expovariate(0.02))}" for _ in range(4000)]
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.choice([3, 8, 8, 8, 40, 400]))) for _ in range(400))]
    texts += texts[20:40]  # ties
    docs = dict(enumerate(texts))
    items = {n: " ".join(rng.choices(words, k=12)) for n in range(30)} | {30: None, 31: "", 32: "été ÉTÉ a A", 33: "unheard of", 34: "the the the"}
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 20)
    index = ranked_search.build_index(documents(spark, docs))
    queries = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    found = ranked_search.search(index, queries, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, 7)


def test_a_task_reads_few_blocks_at_once(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 1)
    monkeypatch.setattr(ranked_search, "ROW_GROUP", 100_000)
    docs = documents(spark, {n: " ".join(f"w{n}x{i}" for i in range(300)) for n in range(900)}).coalesce(1)
    [path] = ranked_search.build_index(docs).blocks.inputFiles()
    stored = pq.ParquetFile(urllib.parse.urlparse(path).path).metadata
    assert max(stored.row_group(k).num_rows for k in range(stored.num_row_groups)) <= 200


def test_long_documents_make_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 1000)
    docs = documents(spark, {n: "a b " * 200 for n in range(9)} | {9: "a b " * 3000}).coalesce(1)
    blocks = ranked_search.build_index(docs).blocks.selectExpr("size(documents)").collect()
    assert sorted(size for (size,) in blocks) == [1, 1, 2, 2, 2, 2]


def test_nothing_to_search_gives_nothing(spark):
    empty = documents(spark, {0: None, 1: "--"})
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(empty), items).count() == 0
    index = ranked_search.build_index(documents(spark, {0: "a b", 1: "c"}))
    assert ranked_search.search(index, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in ranked_search.search(index, items).collect()] == [0]
