"""Links of embeddings against the cosine of every pair, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from platewise.llm import embedding_links

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 16, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 16, [2.0] * 16, [1e-300] * 16, [1e300] * 16, [1.0] * 15]


def every_pair(rows: list[tuple]) -> dict:
    def usable(vector, label):
        return label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)

    links = {row[0]: set() for row in rows}
    units = {}
    for node, vector, label in rows:
        if usable(vector, label):
            x = np.array(vector) / np.max(np.abs(vector))
            units.setdefault((label, len(x)), []).append((node, x / np.linalg.norm(x)))
    for group in units.values():
        matrix = np.stack([x for _, x in group])
        for i, j in np.argwhere(np.triu(matrix @ matrix.T >= embedding_links.MIN_COSINE, 1)):
            links[group[i][0]].add(group[j][0])
            links[group[j][0]].add(group[i][0])
    least = {node: node for node in links}
    changed = True
    while changed:
        changed = False
        for node, others in links.items():
            low = min([least[node], *(least[o] for o in others)])
            changed |= low < least[node]
            least[node] = low
    return {node: (len(others), least[node]) for node, others in links.items()}


@pytest.mark.parametrize(("cell", "side"), [(200, 1000), (5, 40)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, cell, side):
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", cell)
    monkeypatch.setattr(embedding_links, "SIDE_VECTORS", side)
    rng = np.random.default_rng(4)
    vectors = [(v, 1) for v in ODD] + [([1.0] * 16, None), ([1.0] * 16, 2)]
    for label in range(3):
        for size in [1] * 150 + [3] * 10 + [120 * (label == 0)]:
            centre = rng.standard_normal(16)
            vectors += [((centre + rng.standard_normal(16) * 0.09).tolist(), label) for _ in range(size)]
    vectors += vectors[30:60] + [vectors[-1]] * 40
    rows = [(n, vector, label) for n, (vector, label) in enumerate(vectors)]
    rng.shuffle(ids := np.arange(len(rows)))
    rows = [(int(ids[n]), vector, label) for n, vector, label in rows]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, n_links int").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.link_embeddings(table).collect()}
    want = every_pair(rows)
    assert len(got) == len(rows)
    assert sum(n for n, _ in want.values()) > 5_000
    # Far pairs may be missed with a small chance, none is made up.
    assert all(got[node][0] <= n for node, (n, _) in want.items())
    assert sum(n for n, _ in got.values()) >= 0.999 * sum(n for n, _ in want.values())
    assert sum(got[node] == want[node] for node in want) >= 0.99 * len(want)


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links.link_embeddings(empty).count() == 0


def test_more_vectors_need_more_lines_but_no_less_recall():
    few, many = embedding_links.calibrate(1_000), embedding_links.calibrate(10_000_000)
    assert few.lines < many.lines
    assert few.sets < many.sets
    assert few.collisions == many.collisions
