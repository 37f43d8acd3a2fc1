"""128-bit SimHash fingerprints of documents, and the search for near ones.

Terms are pairs of neighbouring words, which unrelated texts of one language
share less than single words; a pair weighs more the longer its words are, since
long words say more about a text. Everything runs on Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import hex64
from platewise.llm.term_votes import distance, fingerprint_terms

WORDS = 2
BITS = 64 * WORDS
MAX_WEIGHT = 16
# Texts that share four fifths of their five-word sequences differ in at most 17 bits, unrelated ones mostly in over 36.
RADIUS = 17


def term_hashes(text: Column) -> Column:
    """A (term, weight) for each word and the next one; a text of one word has one."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def term(found: Column) -> Column:
        def one(word: Column, i: Column) -> Column:
            following = F.coalesce(F.try_element_at(found, (i + 2).cast("int")), F.lit(""))
            weight = F.least(F.length(word) + F.length(following), F.lit(MAX_WEIGHT))
            return F.struct(F.xxhash64(word, following).alias("term"), weight.cast("long").alias("weight"))

        return F.transform(found, one)

    return F.transform(F.array(words), term)[0]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, carried columns, print) of every document, ``print`` being two longs.

    Equal texts have equal fingerprints. Null, empty and blank texts have
    fingerprint zero. Ids are taken to be unique; other columns are ignored.
    """
    terms = docs.select(F.col(id_col).alias("doc_id"), *carried, F.explode_outer(term_hashes(F.col(text_col))).alias("t"))
    return fingerprint_terms(terms.select("doc_id", *carried, "t.term", "t.weight"), ["doc_id", *carried], WORDS)


def as_hex(fingerprint: Column) -> Column:
    return F.concat(*(hex64(fingerprint[k]) for k in range(WORDS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b, WORDS) / F.lit(float(BITS))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _blocks(radius: int) -> list[range]:
    """The bits of each block: so many blocks that one of them differs in one bit at most."""
    n = radius // 2 + 1
    return [range(k, BITS, n) for k in range(n)]


def _words(bits: Iterable[int]) -> list[int]:
    """The two longs in which just these bits are set."""
    return [_signed(sum(1 << (bit % 64) for bit in bits if bit // 64 == word)) for word in range(WORDS)]


def count_near(prints: DataFrame, asked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, n_near, near) for the documents of ``asked``: how many of ``prints`` are within ``radius`` bits, and their fingerprints.

    The documents themselves are included. One table per block, keyed by the
    block's bits, is searched for the block as it is and with each of its bits
    flipped. That finds every fingerprint within ``radius`` bits, as one of the
    blocks then differs in one bit at most. Equal fingerprints are searched and
    found once, so copies cost one row.

    The search always shuffles: Spark judges the rows by what they are made
    from, which is far less, and would send them whole to every executor.
    """
    blocks = _blocks(radius)
    masks = [_words(bits) for bits in blocks]

    def key(k: int) -> Column:
        return F.xxhash64(F.lit(k), *(F.col(f"p{w}").bitwiseAND(F.lit(mask).cast("long")) for w, mask in enumerate(masks[k])))

    def longs(rows: DataFrame) -> DataFrame:
        return rows.select("*", *(F.col("print")[w].alias(f"p{w}") for w in range(WORDS))).drop("print")

    stored = longs(prints.groupBy("print").agg(F.count("*").alias("n")))
    stored = stored.select("n", F.col("p0").alias("o0"), F.col("p1").alias("o1"), F.explode(F.array(*(key(k) for k in range(len(masks))))).alias("key"))
    probes = F.array(*(
        F.struct(F.lit(k).alias("k"), *(F.lit(f).cast("long").alias(f"f{w}") for w, f in enumerate(_words(flip))), *(F.lit(m).cast("long").alias(f"m{w}") for w, m in enumerate(masks[k])))
        for k, bits in enumerate(blocks)
        for flip in ([], *([bit] for bit in bits))
    ))
    queries = longs(asked.select("print").distinct()).select("p0", "p1", F.explode(probes).alias("q"))
    tried = F.xxhash64("q.k", *(F.col(f"p{w}").bitwiseXOR(F.col(f"q.f{w}")).bitwiseAND(F.col(f"q.m{w}")) for w in range(WORDS)))
    queries = queries.select("p0", "p1", F.col("q.k").alias("k"), tried.alias("key"))

    apart = [F.col(f"p{w}").bitwiseXOR(F.col(f"o{w}")) for w in range(WORDS)]
    differing = lambda mask: F.bit_count(apart[0].bitwiseAND(F.lit(mask[0]).cast("long"))) + F.bit_count(apart[1].bitwiseAND(F.lit(mask[1]).cast("long")))
    # A pair that several blocks find counts in the first of them.
    first = F.coalesce(*(F.when(differing(mask) <= 1, k) for k, mask in enumerate(masks)))
    pairs = queries.hint("merge").join(stored, "key").where((differing([-1, -1]) <= radius) & (first == F.col("k")))
    found = pairs.groupBy("p0", "p1").agg(F.sum("n").alias("n_near"), F.sort_array(F.collect_list(F.array("o0", "o1"))).alias("near"))
    return asked.select("doc_id", "print").join(found.withColumn("print", F.array("p0", "p1")), "print").select("doc_id", "n_near", "near")
