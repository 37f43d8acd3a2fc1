"""Language of each stretch of a text.

Words are runs of letters. A word's script, by code point ranges, narrows the
languages that it can be in; three-letter sequences give its score in each of
them. The best path through the words' scores, with a penalty for each switch
of language, labels the spans of a text; the label with the most words is the
text's language.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import in_slices

# First code point of each range of scripts; ranges with one name are one script.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"), (0x323B0, "other"),
)
GRAM_BITS = 16
# Most documents that the model is learned from, chosen by a hash of their ids.
MAX_LEARNED = 20_000
# A language needs this share of its words in a script to be a candidate for words in it.
LEAST_SCRIPT_SHARE = 0.001
SWITCH_PENALTY = 12.0
UNKNOWN = "und"


class Languages(NamedTuple):
    names: list[str]
    grams: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: itself in lower case if it is a letter, else 0; and the number of its script."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    names = sorted({name for _, name in SCRIPTS})
    starts = [start for start, _ in SCRIPTS]
    numbers = np.array([names.index(name) for _, name in SCRIPTS], np.uint8)
    return lower, np.repeat(numbers, np.diff([*starts, 0x110000]))


def words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """All words of the texts: (text, start, end, script, gram, word of each gram).

    Start and end count code points in the word's text. A word's grams are its
    three-letter sequences, with its start and end marked, hashed.
    """
    lower, scripts = _letters()
    sizes = np.array([len(text) + 1 for text in texts])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    small = lower[codes]
    letter = small > 0
    edges = np.flatnonzero(np.diff(np.r_[False, letter, False].astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum(sizes), start, side="right")
    # The sequence that ends at each letter and at the sign after each word.
    at = np.flatnonzero(letter | np.r_[False, letter[:-1]])
    one = np.r_[np.uint32(0), small[:-1]]
    two = np.where(one > 0, np.r_[np.zeros(2, np.uint32), small[:-2]], 0)[: len(small)].astype(np.uint32)
    mixed = (small[at] * np.uint32(0x9E3779B1)) ^ (one[at] * np.uint32(0x85EBCA77) + two[at] * np.uint32(0xC2B2AE3D))
    gram = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)
    offset = (np.cumsum(sizes) - sizes)[text]
    word = np.repeat(np.arange(len(start)), end - start + 1)
    return text, start - offset, end - offset, scripts[codes[start]], gram, word


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_LEARNED) -> Languages:
    """The model of the languages in ``lang_col``, from at most about ``max_docs`` documents; null languages and texts don't count.

    What reaches the driver is a table of counts whose size depends on the
    number of languages, not on the documents.
    """

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                found = counts.setdefault(lang, np.zeros((1 << GRAM_BITS) + 256, np.int64))
                for piece in in_slices([part], "text", 2_000_000):
                    _, _, _, script, gram, _ = words(piece["text"].tolist())
                    found += np.r_[np.bincount(gram, minlength=1 << GRAM_BITS), np.bincount(script, minlength=256)]
        for lang, found in counts.items():
            seen = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "place": seen, "n": found[seen]})

    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    share = min(1.0, max_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("lang", "text")
    table = chosen.mapInPandas(run, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["lang"].unique())
    counts = np.zeros(((1 << GRAM_BITS) + 256, len(names)))
    counts[table["place"], table["lang"].map({name: i for i, name in enumerate(names)}).astype(int)] = table["n"]
    grams, scripts = counts[: 1 << GRAM_BITS] + 0.1, counts[1 << GRAM_BITS :]
    candidate = scripts >= np.maximum(1, LEAST_SCRIPT_SHARE * scripts.sum(axis=0))
    return Languages(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), candidate)


def best_path(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each word: the path of each text with the greatest sum of scores less ``penalty`` per switch.

    Text i has the words from ``first[i]`` on, ``lengths[i]`` (one at least) of them. All texts advance together, word by word.
    """
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    best = scores[first]
    before, stayed = np.zeros(len(scores), np.int16), np.ones(scores.shape, bool)
    for step in range(1, longest):
        n = active[step]
        at, now = first[:n] + step, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        before[at], stayed[at] = top, now >= switched
        best[:n] = np.maximum(now, switched) + scores[at]
    labels, current = np.zeros(len(scores), np.int16), best.argmax(axis=1) if len(lengths) else None
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at, now = first[:n] + step, current[:n]
        labels[at] = now
        current[:n] = np.where(stayed[at, now], now, before[at])
    return labels


def _label(texts: list[str], model: Languages, penalty: float) -> tuple[list, list, list]:
    """(language, score, spans) of each text."""
    text, start, end, script, gram, word = words(texts)
    langs, scores, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not len(text) or not model.names:
        return langs, scores, spans
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    value = np.stack([np.add.reduceat(column[gram], firsts) for column in model.grams.T], axis=1)
    allowed = model.scripts[script]
    value[~allowed & allowed.any(axis=1)[:, None]] = -1e6
    value -= value.max(axis=1)[:, None]
    value[~allowed.any(axis=1)] = 0
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff([*first, len(text)])
    labels = best_path(value, first, count, penalty)
    totals = np.zeros((len(texts), len(model.names)))
    np.add.at(totals, (text, labels), 1)
    change = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.r_[change[1:] - 1, len(text) - 1]
    for i, a, b, label in zip(text[change].tolist(), start[change].tolist(), end[last].tolist(), labels[change].tolist(), strict=True):
        spans[i].append((a, b, model.names[label]))
    for i in text[first].tolist():
        langs[i], scores[i] = model.names[totals[i].argmax()], float(totals[i].max() / totals[i].sum())
    return langs, scores, spans


def label_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document, from its text alone.

    ``spans`` lists (start, end, lang) in code points, in order; ``score`` is
    the share of words in ``lang_pred``. Null texts and texts without a letter
    are ``und`` with score 0 and no spans. Words in a script that no learned
    language uses take the language of their neighbours.
    """

    def run(batches):
        for part in in_slices(batches, "text", 4_000_000):
            langs, scores, spans = _label([text or "" for text in part["text"]], model, penalty)
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": langs, "score": scores, "spans": spans})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
