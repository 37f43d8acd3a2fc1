"""Dropping lines that recur across documents, by a log-template tree.

A line goes down a tree of fixed depth: its number of words, then its first
words. In the leaf it reaches, words that are rare at their place beside the
line's other words are variable fields. What stays is the line's template. A
template found in many different documents is boilerplate, such as a licence
note or a page footer, whatever stands in its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, store

LEADING_WORDS = 3
# Different documents that must have a template before it counts as boilerplate.
MIN_DOCUMENTS = 10
# A line of more words than this is a passage; two documents are enough for it if so much of it is fixed.
PASSAGE_WORDS = 50
PASSAGE_DOCUMENTS = 2
PASSAGE_FIXED = 0.9
# Least share of a template's words that must not be fields.
MIN_FIXED = 0.5
# Lines that differ in words, not only in digits, must share this part of the words
# after the leading ones, and so many of them: different sentences often open alike.
# A line with digits needs as many words without any before its digits count as fields.
MIN_SHARED = 0.6
MIN_SHARED_WORDS = 5
# Least part of the lines with the template's rarest fixed word that the template
# must cover. Common words that meet by chance cover far less, however many lines there are.
MIN_COVERED = 0.1
FIELD = "<*>"


def _with_fields(words: Column, line: Column) -> Column:
    """The line's words, those that hold a digit as fields. Without enough other words the line is a fact, not a template."""
    fixed = F.size(F.filter(words, lambda w: ~w.rlike("[0-9]")))
    fields = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    return F.when(line.rlike("[0-9]") & (fixed >= MIN_SHARED_WORDS), fields).otherwise(words)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, content, at, words, leaf) of every line that isn't blank; equal texts have equal ``content``."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    words = F.transform(F.array(F.split(F.trim("line"), " ")), lambda w: _with_fields(w, F.col("line")))
    leaf = F.transform(words, lambda w: F.struct(w.alias("words"), F.xxhash64(F.size(w), F.slice(w, 1, LEADING_WORDS)).alias("leaf")))
    return rows.where(F.trim("line") != "").select("doc_id", "content", "at", F.inline(leaf))


def _needed(n_words: Column, min_documents: int) -> Column:
    """Different documents that a line of so many words must be in."""
    return F.when(n_words > PASSAGE_WORDS, min(PASSAGE_DOCUMENTS, min_documents)).otherwise(min_documents)


def _candidates(kinds: DataFrame, min_documents: int) -> DataFrame:
    """(kind, n, template, key, rarest, needed): the templates that each different line may belong to.

    ``rarest`` is how many documents have the template's rarest fixed word,
    ``needed`` how many must have the template.

    Words are fixed from ``min_documents`` documents on (two in passages), then from twice as many,
    and so on; each step gives a template. All lines of a template in n documents
    agree on it at the last step up to n, where values that fewer than half of
    them have are fields, however large n is and whatever else the leaf holds.
    """
    places = store(kinds.select("leaf", "kind", "n", _needed(F.size("words"), min_documents).alias("least"), F.posexplode("words").alias("place", "word")), "places")
    support = places.groupBy("leaf", "place", "word").agg(F.sum("n").alias("support"))
    step = F.when(F.col("word") == FIELD, -1).otherwise(F.floor(F.log2(F.col("support") / F.col("least")))).alias("step")
    found = places.join(support, ["leaf", "place", "word"]).groupBy("leaf", "kind").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "word", step, "support"))).alias("words")
    )
    steps = found.select("kind", "n", "words", F.explode(F.array_distinct("words.step")).alias("step")).where("step >= 0")
    fixed = F.filter("words", lambda w: w["step"] >= F.col("step"))
    shared = F.size(F.filter(fixed, lambda w: w["place"] >= LEADING_WORDS))
    only_digits_differ = F.size(fixed) == F.size(F.filter("words", lambda w: w["word"] != FIELD))
    alike = (shared >= MIN_SHARED_WORDS) & (shared >= MIN_SHARED * (F.size("words") - LEADING_WORDS))
    template = F.transform("words", lambda w: F.when(w["step"] >= F.col("step"), w["word"]).otherwise(FIELD))
    needed = F.when(F.size(fixed) >= PASSAGE_FIXED * F.size("words"), _needed(F.size("words"), min_documents)).otherwise(min_documents)
    return (
        steps.where((F.size(fixed) >= MIN_FIXED * F.size("words")) & (only_digits_differ | alike))
        .select("kind", "n", template.alias("template"), F.when(~only_digits_differ, F.array_min(F.transform(fixed, lambda w: w["support"]))).otherwise(0).alias("rarest"), needed.alias("needed"))
        .withColumn("key", F.xxhash64("template"))
    )


def _recurring(docs: DataFrame, id_col: str, text_col: str, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, at, key, first_id) of the recurring lines, and (key, template) of at least their templates."""
    lines = _lines(docs, id_col, text_col)
    leaves = lines.groupBy("leaf").agg(F.countDistinct("content").alias("n"), F.first(F.size("words")).alias("size"))
    leaves = leaves.where(F.col("n") >= _needed(F.col("size"), min_documents)).select("leaf")
    common = store(lines.join(broadcast_if_small(leaves), "leaf").withColumn("kind", F.xxhash64("words")), "lines")

    # Each different line of a leaf counts once per document.
    kinds = common.groupBy("leaf", "kind").agg(F.countDistinct("content").alias("n"), F.first("words").alias("words"))
    candidates = store(_candidates(kinds, min_documents), "templates")
    # The sum counts a document once for each of its different lines, so it is never too small.
    frequent = candidates.groupBy("key", "needed").agg(F.sum("n").alias("most")).where(F.col("most") >= F.col("needed")).select("key")
    likely = store(candidates.join(broadcast_if_small(frequent), "key").select("kind", "key", "rarest", "needed"), "likely")
    counts = (
        common.select("content", "kind").join(broadcast_if_small(likely), "kind")
        .groupBy("key", "rarest", "needed").agg(F.countDistinct("content").alias("n"))
        .where((F.col("n") >= F.col("needed")) & (F.col("n") >= MIN_COVERED * F.col("rarest")))
    )
    # A line belongs to the template that most documents have.
    chosen = likely.join(counts.select("key", "n"), "key").groupBy("kind").agg(F.max(F.struct("n", "key"))["key"].alias("key"))
    found = common.select("doc_id", "at", "kind").join(broadcast_if_small(chosen), "kind").drop("kind")
    firsts = found.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    return found.join(broadcast_if_small(firsts), "key"), candidates.select("key", "template")


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, at, template, first_id): the lines whose template is in ``min_documents`` different texts or more, passages in two.

    ``first_id`` is the smallest id of a document with the template. Exact
    copies of a document count once, so copying alone makes no boilerplate.
    """
    found, templates = _recurring(docs, id_col, text_col, min_documents)
    return found.join(templates.dropDuplicates(["key"]), "key").select("doc_id", "at", F.array_join("template", " ").alias("template"), "first_id")


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, drop_emptied: bool = False
) -> DataFrame:
    """``docs`` without recurring lines, and with ``n_dropped``.

    The document with the smallest id keeps its lines, so that nothing is lost
    altogether. Null and empty texts and rows with a null id stay as they are.
    With ``drop_emptied``, documents that had nothing but recurring lines go. An
    ``n_dropped`` that was there before is replaced.
    """
    recurring = _recurring(docs, id_col, text_col, min_documents)[0].where("doc_id <> first_id")
    dropped = recurring.groupBy("doc_id").agg(F.collect_set("at").alias("__dropped")).withColumnRenamed("doc_id", "__id")
    joined = docs.join(dropped, docs[id_col] == F.col("__id"), "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("__dropped", at)), "\n")
    if drop_emptied:
        joined = joined.where(F.col("__dropped").isNull() | (F.trim(kept) != ""))
    columns = [F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(kept).alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).alias("n_dropped"))
