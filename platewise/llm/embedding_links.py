"""Links between embeddings of one label that are nearly alike, by counting collisions on random lines.

Near vectors are near on every line that they are projected on, so they fall
into one window on most of many lines; unrelated ones rarely do. The lines come
in two groups. Sets of a few lines, cut into cells, bring vectors together
without comparing all pairs of a label. Where vectors meet, each of the other
lines is sorted, a window around every vector counts whom it collides with, and
pairs with enough collisions are compared exactly. Both the number of sets and
the count follow from the recall wanted at the smallest cosine that links.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, store
from platewise.llm.components import connected_components

MIN_COSINE = 0.98
# Share of the links with exactly the least cosine that must be found, in each of the two steps.
RECALL = 0.9995
# Vectors of one label that a cell should hold about, and most that one side of a meeting has.
CELL_VECTORS = 200
SIDE_VECTORS = 1000
# Lines on which collisions are counted.
COUNTED_LINES = 16
# Width of a cell and half width of a window, in distances of the farthest linked vectors.
CELL_WIDTH = 6.0
WINDOW = 2.0
PAIRS_AT_ONCE = 100_000


class Plan(NamedTuple):
    """How vectors meet and how many collisions a pair needs."""

    distance: float
    lines: int
    sets: int
    collisions: int


def calibrate(largest: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> Plan:
    """The plan that finds ``recall`` of the farthest links, for labels of up to ``largest`` different vectors.

    On a random line the difference of two unit vectors is normal, with their
    distance as deviation; unrelated vectors are about the root of 2 apart.
    """
    distance = math.sqrt(2 - 2 * min_cosine)
    width = CELL_WIDTH * distance
    near = 1 - math.sqrt(2 / math.pi) / CELL_WIDTH
    apart = math.erf(width / 2) - (1 - math.exp(-width * width / 4)) * 2 / (math.sqrt(math.pi) * width)
    lines = max(1, math.ceil(math.log(max(largest, 1) / CELL_VECTORS) / -math.log(apart)))
    sets = math.ceil(math.log(1 - recall) / math.log(1 - near**lines))
    hit = math.erf(WINDOW / math.sqrt(2))
    tail, collisions = 0.0, COUNTED_LINES + 1
    while tail < recall and collisions:
        collisions -= 1
        tail += math.comb(COUNTED_LINES, collisions) * hit**collisions * (1 - hit) ** (COUNTED_LINES - collisions)
    return Plan(distance, lines, sets, collisions)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """The vectors (of one size, none zero) as rows of length 1."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lines(size: int, n: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, n))


def cell_keys(units: np.ndarray, plan: Plan) -> np.ndarray:
    """A key for each vector and set of lines; vectors in the same cells on all lines of a set have the same."""
    at = units @ _lines(units.shape[1], plan.sets * plan.lines, 1) / (CELL_WIDTH * plan.distance)
    cells = np.floor(at + np.random.default_rng(2).random(at.shape[1])).astype(np.int64).reshape(len(units), plan.sets, plan.lines)
    keys = np.zeros(cells.shape[:2], np.int64)
    for line in range(plan.lines):
        keys = (keys ^ cells[:, :, line]) * np.int64(0x5851F42D4C957F2D)
        keys ^= keys >> np.int64(29)
    return keys


def collisions(units: np.ndarray, plan: Plan) -> np.ndarray:
    """On how many lines each pair i < j (at i * n + j) is in a window around one of them."""
    n = len(units)
    counts = np.zeros(n * n, np.uint8)
    for at in (units @ _lines(units.shape[1], COUNTED_LINES, 3)).T:
        order = np.argsort(at)
        inside = np.searchsorted(at[order], at[order] + WINDOW * plan.distance, side="right") - np.arange(n) - 1
        one = np.repeat(np.arange(n), inside)
        other = order[one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(inside) - inside, inside)]
        one = order[one]
        counts[np.minimum(one, other) * n + np.maximum(one, other)] += 1
    return counts


def _least_reachable(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches over the links."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[one], root[other])
        np.minimum.at(root, one, least)
        np.minimum.at(root, other, least)
        root = root[root]
        if (root == before).all():
            return root


def _meet(rows: pd.DataFrame, plan: Plan, min_cosine: float) -> pd.DataFrame:
    """(node, n_links, root) of the vectors of one meeting that have links not seen in an earlier set."""
    rows = rows.sort_values("node", ignore_index=True)
    n, at_set = len(rows), rows["at_set"].iloc[0]
    units = unit_vectors(rows["vector"])
    one, other = np.divmod(np.flatnonzero(collisions(units, plan) >= plan.collisions), n)
    side = rows["side"].to_numpy()
    fresh = (side[one] != side[other]) | (rows["low"].iloc[0] == rows["high"].iloc[0])
    keys = np.stack(rows["keys"].to_numpy())
    for earlier in range(at_set):
        fresh &= keys[one, earlier] != keys[other, earlier]
    one, other = one[fresh], other[fresh]
    linked = np.zeros(len(one), bool)
    for at in range(0, len(one), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        linked[part] = np.einsum("ij,ij->i", units[one[part]], units[other[part]]) >= min_cosine
    one, other = one[linked], other[linked]
    copies, links = rows["copies"].to_numpy(), np.zeros(n, np.int64)
    np.add.at(links, one, copies[other])
    np.add.at(links, other, copies[one])
    some = np.flatnonzero(links)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node[some], "n_links": links[some], "root": node[_least_reachable(n, one, other)[some]]})


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _meetings(nodes: DataFrame) -> DataFrame:
    """The nodes once for each set in which they meet others; crowded cells are dealt out in pairs of sides."""
    place = ["label", "size", "at_set", "key"]
    placed = nodes.select("*", F.posexplode("keys").alias("at_set", "key"))
    crowds = placed.groupBy(*place).agg(F.ceil(F.count("*") / SIDE_VECTORS).cast("int").alias("sides"), F.count("*").alias("n"))
    crowds = broadcast_if_small(crowds.where("n > 1").drop("n"))
    dealt = placed.join(crowds, place).withColumn("side", F.pmod(F.xxhash64("node"), "sides").cast("int"))
    each = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("with"))
    return each.select("*", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high")).drop("with", "sides")


def link_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector.

    ``n_links`` counts the other vectors of the same label with a cosine of at
    least ``min_cosine``, ``component_id`` is the smallest id reachable over such
    links. Equal vectors are compared as one and counted as many. Rows without
    id or label, and vectors that are null, empty, zero or not finite throughout,
    link with nothing, nor do vectors of different sizes. A repeated row is
    another vector. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    classes = store(rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    sized = classes.withColumn("size", F.size("vector"))
    largest = sized.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    plan = calibrate(largest, min_cosine, recall)

    def with_keys(batches):
        for batch in batches:
            for _, part in batch.groupby("size"):
                yield part.assign(keys=list(cell_keys(unit_vectors(part["vector"]), plan)))

    types = {field.name: field.dataType.simpleString() for field in sized.schema}
    columns = ", ".join(f"{name} {kind}" for name, kind in types.items())
    nodes = store(sized.mapInPandas(with_keys, f"{columns}, keys array<long>"), "cells")
    found = store(
        _meetings(nodes).groupBy("label", "size", "at_set", "key", "low", "high")
        .applyInPandas(lambda part: _meet(part, plan, min_cosine), f"node {types['node']}, n_links long, root {types['node']}"),
        "links",
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "component_id")
    links = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    linked = classes.join(links, "node", "left").join(groups, "node", "left").where("copies > 1 or links is not null").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id")
    )
    return rows.join(linked, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
