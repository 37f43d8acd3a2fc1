"""Documents that contain benchmark items.

Windows of as many words as an item has are fingerprinted by SimHash. Items of
that length within the chosen number of bits are found by an index over blocks
of the fingerprint, then compared exactly: by the weight of the runs of words
that both have.

Only windows that can match are cut. A window that is 0.8 alike lacks at most a
fifth of the item's runs by weight, so it has one of any runs that weigh more
than that. The item's rarest runs in the documents are taken for this, and stock
phrases lead to no windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, cut, store
from platewise.llm.term_votes import blocks, distance, fingerprint_terms

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
# Of 128 bits. Items altered up to a similarity of 0.8 were at most 35 bits apart, unrelated texts at least 44.
RADIUS = 37
# With one bit flipped in each block, half as many blocks do: of 37 differing bits in 19 blocks, one has at most one.
BLOCKS = RADIUS // 2 + 1
FLIPS = [0, *(1 << bit for bit in range(-(-128 // BLOCKS)))]


def _words(text: Column) -> Column:
    """The text's words in lower case; signs only separate words."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, size: int = RUN_WORDS) -> Column:
    """Hash of each run of ``size`` words; of all words if there are fewer."""

    def runs(found: Column) -> Column:
        def one(word: Column, i: Column) -> Column:
            return F.xxhash64(word, *(F.try_element_at(found, (i + k + 1).cast("int")) for k in range(1, size)))

        heads = F.slice(found, 1, F.greatest(F.size(found) - (size - 1), F.least(F.size(found), F.lit(1))))
        return F.transform(heads, one)

    return F.transform(F.array(words), runs)[0]


def _weighted_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, term, weight) of the runs of ``words``; a run weighs as much as its first word has letters, 16 at most."""
    letters = F.transform("words", lambda w: F.least(F.length(w), F.lit(16)).cast("long"))
    pairs = F.arrays_zip(_runs(F.col("words")).alias("term"), letters.alias("weight"))
    runs = rows.select(*keys, F.explode(pairs).alias("run")).where("run.term is not null")
    return runs.select(*keys, "run.term", "run.weight")


def _contents(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their words and length under one name, so that copies are searched and compared once."""
    return rows.withColumn(name, F.md5(F.concat_ws(" ", F.col("n_words").cast("string"), F.col("words"))))


def _shared_runs(texts: DataFrame, bench: DataFrame) -> DataFrame:
    """(doc_id, at, run) of the runs in ``texts`` that some item has; items under five words are one run."""
    short = bench.select("n_words").where(F.col("n_words") < RUN_WORDS).distinct().collect()
    wanted = broadcast_if_small(bench.select(F.explode(_runs(F.col("words"))).alias("run")).distinct())
    found = [
        texts.select("doc_id", F.posexplode(_runs(F.col("words"), size)).alias("at", "run")).join(wanted, "run")
        for size in (RUN_WORDS, *(row["n_words"] for row in short))
    ]
    return store(reduce(DataFrame.unionByName, found), "shared-runs")


def _rarest_runs(bench: DataFrame, hits: DataFrame, min_similarity: float) -> DataFrame:
    """(item, run): of each item, the rarest runs that no window ``min_similarity`` alike can lack altogether."""
    weights = _weighted_runs(bench, ["item"]).groupBy("item", F.col("term").alias("run")).agg(F.sum("weight").alias("weight"))
    counted = weights.join(hits.groupBy("run").agg(F.count("*").alias("n")), "run", "left").na.fill(0, ["n"])
    item = Window.partitionBy("item")
    rarer = F.sum("weight").over(item.orderBy("n", "run").rowsBetween(Window.unboundedPreceding, -1))
    # The small addend keeps rounding from losing a window that is just alike enough.
    missing = (1 - min_similarity + 1e-9) * F.sum("weight").over(item)
    return counted.select("item", "run", (F.coalesce(rarer, F.lit(0)) <= missing).alias("needed")).where("needed").drop("needed")


def _cut_windows(docs: DataFrame, bench: DataFrame, min_similarity: float) -> DataFrame:
    """(doc_id, first_word, n_words, words, window) of the windows that may be alike an item of their length."""
    hits = _shared_runs(docs.select("doc_id", _words(F.col("text")).alias("words")), bench)
    places = bench.select("item", "n_words", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
    starts = places.join(_rarest_runs(bench, hits, min_similarity), ["item", "run"]).select("run", "place", "n_words").distinct()
    aligned = hits.join(broadcast_if_small(starts), "run").select("doc_id", (F.col("at") - F.col("place")).alias("aligned"), "n_words")
    wanted = broadcast_if_small(aligned.distinct())
    # Only documents with a window are split into words again.
    texts = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("text_words"))
    # Words added or left out before the run move the window's start by no more than what may differ.
    shift = F.ceil((1 - min_similarity) * F.col("n_words")).cast("int")
    begin, end = (F.greatest(F.col("aligned") + by, F.lit(0)) for by in (-shift, shift))
    # The stretch around the starts is cut out first, so that a long text isn't copied for each of them.
    stretch = F.slice("text_words", begin + 1, F.col("n_words") + 2 * shift).alias("stretch")
    stretches = texts.join(wanted, "doc_id").select("doc_id", "n_words", begin.alias("begin"), end.alias("end"), stretch, F.size("text_words").alias("size"))
    placed = stretches.withColumn("first_word", F.explode(F.sequence("begin", "end")))
    whole = placed.where((F.col("first_word") == 0) | (F.col("first_word") + F.col("n_words") <= F.col("size")))
    window = F.expr("slice(stretch, first_word - begin + 1, n_words)").alias("words")
    return store(_contents(whole.select("doc_id", "first_word", "n_words", window), "window"), "windows")


def _near_items(windows: DataFrame, bench: DataFrame) -> DataFrame:
    """(window, item) of equal length whose fingerprints are within ``RADIUS`` bits."""

    def prints(rows: DataFrame, name: str) -> DataFrame:
        keys = [name, "n_words"]
        found = store(fingerprint_terms(_weighted_runs(rows, keys), keys), f"{name}-prints").withColumnRenamed("print", f"{name}_print")
        return found.withColumn("block", F.explode(blocks(F.col(f"{name}_print"), BLOCKS - 1))).select("*", "block.*").drop("block")

    flips = F.explode(F.array(*(F.lit(flip).cast("long") for flip in FLIPS)))
    index = prints(bench, "item").withColumn("flip", flips).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    found = prints(windows, "window").join(broadcast_if_small(index), ["n_words", "number", "value"])
    return store(found.where(distance(F.col("window_print"), F.col("item_print")) <= RADIUS).select("window", "item").distinct(), "near-items")


def _alike(near: DataFrame, windows: DataFrame, bench: DataFrame, min_similarity: float) -> DataFrame:
    """(window, item, similarity) of the pairs alike enough: weight in common by weight of all, repeated runs counted."""

    def weights(rows: DataFrame, key: str, name: str) -> DataFrame:
        return near.join(_weighted_runs(rows, [key]).groupBy(key, "term").agg(F.sum("weight").alias(name)), key)

    both = weights(windows, "window", "own").join(weights(bench, "item", "wanted"), ["window", "item", "term"], "full").na.fill(0, ["own", "wanted"])
    similarity = (F.sum(F.least("own", "wanted")) / F.sum(F.greatest("own", "wanted"))).alias("similarity")
    return both.groupBy("window", "item").agg(similarity).where(F.col("similarity") >= min_similarity)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): the best window of each item in each document that has it.

    ``items`` has (item_id, text). Case, signs and white space don't count. Null
    texts and items without a word match nothing; a document shorter than an
    item is compared whole; repeated items are reported under each id, repeated
    documents once. An item under five words is found wherever just these words
    follow each other, so leave out of ``items`` what is too common to tell a leak.
    """
    words = items.select("item_id", _words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    named = cut(_contents(words.where("n_words > 0"), "item").distinct())
    bench = named.select("item", "n_words", "words").distinct()
    windows = _cut_windows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), bench, min_similarity)
    different = windows.select("window", "n_words", "words").dropDuplicates(["window"])
    alike = _alike(_near_items(different, bench), different, bench, min_similarity)

    places = windows.select("doc_id", "first_word", "n_words", "window").join(alike, "window").join(named.select("item", "item_id"), "item")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    found = places.groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; all columns as they were. Rows with a null id stay."""
    leaks = find_leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)
