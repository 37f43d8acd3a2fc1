"""The filter audit against applying every order of filters one after the other, on rows made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

from platewise.llm import filter_audit

ODD = [None, "", " \t\n", "A", " no break space", "É" * 60, "$", "a b " * 60]


def failed(doc, smaller_texts) -> set[str]:
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": text in smaller_texts,
    }
    return {name for name, fails in checks.items() if fails}


def every_order(docs: list[tuple], labels: dict) -> dict:
    fails, seen = {}, set()
    for doc in sorted(docs):
        fails[doc[0]] = failed(doc, seen)
        seen.add(doc[1] or "")
    rows, shapley = {}, {}
    for part in {doc[2] or "" for doc in docs}:
        for order in permutations("ABCDE"):
            left = own = {doc[0] for doc in docs if (doc[2] or "") == part}
            for step, name in enumerate(order, start=1):
                removed = {d for d in left if name in fails[d]}
                gone = own - left
                left = left - removed
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in fails[d] for d in gone), sum(fails[d] == {name} for d in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in removed), sum(labels.get(d, (0, 0))[1] == 1 for d in removed),
                ]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def test_counts_equal_those_of_every_order(spark):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choices(["one", "Two", "THREE", "4", "five5", *map(str, range(80))], k=rng.choice([10, 55, 90]))) for _ in range(60))]
    texts = [text and text + rng.choice(["", "", " #"]) for text in texts]
    docs = [(n, text, rng.choice(["a", "b", None, ""])) for n, text in enumerate(texts + texts[::2] + texts[::3])]
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for n in range(0, len(docs), 2)}
    table = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, source string, part string").repartition(3)
    marks = spark.createDataFrame([(n, *marks) for n, marks in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.filter_outcomes(table, marks), "ABCDE")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    assert got == every_order(docs, labels)
    assert filter_audit.audit_orders(filter_audit.filter_outcomes(table.limit(0), marks), "ABCDE").count() == 0
    assert filter_audit.filter_outcomes(table, marks.limit(0)).where("good + toxic > 0").count() == 0


def test_edges_count_all_orders():
    edges = filter_audit.lattice_edges(4)
    assert len(edges) == 4 * 8
    for bit in range(4):
        assert sum(orders for _, own, orders in edges if own == bit) == 24
