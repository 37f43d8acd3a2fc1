"""What each of several document filters removes, in every order of applying them.

The sets of filters already applied form a lattice: an order is a path from the
empty set to the full one, and every step is an edge. What a filter removes
depends only on its edge, so documents are counted once per edge, not once per
order. The number of orders that reach an edge's start and go on from its end
weighs the edge's removals: their sum is the filter's share in all orders
together (its Shapley value, times the number of orders).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
# Place of the filter that only copies fail, after those that look at one text.
COPY = 4


def failed_filters(text: Column) -> dict[str, Column]:
    """Whether a text (never null) fails each quality filter that looks at one text.

    A: under 50 words. B: under 65 different words in 100. C: more than 5
    capitals (A-Z) in 100 characters. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    # Split once, then use the words twice.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": sizes["all"] < 50,
        "B": 100 * sizes["different"] < 65 * sizes["all"],
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each source by the set of filters that they fail.

    ``failed`` has bit i for the i-th of the filters A to E. E: a document with a
    smaller id has the same text, whichever source it is from. Of each text the
    document with the smallest id passes E and all others fail, so a group of
    copies is only counted, never brought together. Null texts and sources count
    as empty; of rows with equal ids and texts one passes E; documents without a
    label are neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"),
    )
    text = F.coalesce("text", F.lit(""))
    failed = sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(failed_filters(text).values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("content"))
    marked = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])

    kind = ["part", "failed", "good", "toxic"]
    firsts = marked.groupBy("content").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*").groupBy(*kind).count()
    # All documents but the first of each text are copies.
    copies = marked.groupBy(*kind).count().unionByName(firsts.withColumn("count", -F.col("count")))
    counts = firsts.unionByName(copies.withColumn("failed", F.col("failed") + (1 << COPY)))
    return counts.groupBy("part", "failed").agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.col("good")).alias("good"), F.sum(F.col("count") * F.col("toxic")).alias("toxic")
    )


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(applied, filter, orders) of each edge: the filters applied before as bits, the next one, and how many orders take it."""
    full = (1 << n_filters) - 1
    steps = [(state, bit) for state in range(full + 1) for bit in range(n_filters) if not state >> bit & 1]
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state, bit in steps:
        reaching[state | 1 << bit] += reaching[state]
    for state, bit in reversed(steps):
        leaving[state] += leaving[state | 1 << bit]
    return [(state, bit, reaching[state] * leaving[state | 1 << bit]) for state, bit in steps]


def audit_orders(outcomes: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters (one letter each) and step.

    ``outcomes``: as ``filter_outcomes`` gives them. Counts of the part's
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its
    filter but went earlier), ``unique_fails`` (fail only its filter),
    ``good_lost`` and ``toxic_lost`` by the step; ``shapley``: what the filter
    removes, summed over all orders. No documents give no rows.
    """
    edges = F.array(*(
        F.struct(F.lit(applied).alias("applied"), F.lit(bit).alias("filter"), F.lit(1 << bit).alias("own"), F.lit(orders).alias("orders"))
        for applied, bit, orders in lattice_edges(len(filters))
    ))
    per_edge = outcomes.select("*", F.inline(edges))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("applied")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    counted = per_edge.withColumns({"fails": fails, "gone": gone}).groupBy("part", "applied", "filter", "orders").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(F.col("fails") & ~F.col("gone")).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(F.col("fails") & ~F.col("gone"), "good").alias("good_lost"),
        total(F.col("fails") & ~F.col("gone"), "toxic").alias("toxic_lost"),
    )
    shares = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))

    rows = []
    for order in permutations(range(len(filters))):
        applied = 0
        for step, bit in enumerate(order, start=1):
            rows.append(("".join(filters[b] for b in order), step, applied, bit))
            applied |= 1 << bit
    steps = outcomes.sparkSession.createDataFrame(rows, "filter_order string, step int, applied int, filter int")
    return counted.join(shares, ["part", "filter"]).join(F.broadcast(steps), ["applied", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
