"""The corpus operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from platewise.llm import (
    benchmark_leaks,
    chat_format,
    document_fingerprints,
    language_spans,
    line_templates,
    near_duplicates,
    quality_ranking,
    repeated_spans,
    sequence_packing,
    suffix_order,
    token_counts,
)
from platewise.llm.components import connected_components

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " \n\t ", "one", "été 数字 <|endoftext|> 1234", "same text here", "same text here", "x" * 5000, "\x00a\x00 b"]


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def table(spark, texts: list[str | None]):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, text, "x", 1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_dropped int, component string").repartition(3)


def test_components_are_the_smallest_node_reachable(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    least = list(range(400))
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: part for node, part in enumerate(least) if node != part}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_find_every_link(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(30):
        words = sentence(rng, 150).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    least = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", least[i]) for i in range(len(texts))}
    docs = table(spark, texts)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(least)


def test_golay_keys_meet_within_the_distance():
    tables = near_duplicates.golay_tables()
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for flips in range(5):
        other = values.copy()
        for i in range(len(other)):
            for bit in rng.choice(64, flips, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(bit)
        sides = []
        for side, v in enumerate((values, other)):
            row, key, on = near_duplicates._keys(v.view(np.int64), tables)
            sides.append({(r, k) for r, k, s in zip(row.tolist(), key.tolist(), on.tolist(), strict=True) if s == side})
        assert {r for r, _ in sides[0] & sides[1]} == set(range(300))


@pytest.mark.parametrize("max_group", [2, 4000])
def test_repeated_spans_equal_brute_force(spark, max_group):
    rng = random.Random(4)
    shared = [sentence(rng, 60) for _ in range(4)]
    texts = ODD + [" ".join([sentence(rng, rng.randrange(40)), rng.choice(shared), sentence(rng, 20)]) for _ in range(25)] + ["na " * 200]
    data = [(text or "").encode() for text in texts]
    count: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - 199):
            count[text[i : i + 200]] = count.get(text[i : i + 200], 0) + 1
    want = {(k, i) for k, text in enumerate(data) for i in range(len(text) - 199) if count[text[i : i + 200]] > 1}
    docs = table(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    found = repeated_spans.repeated_starts(docs, max_group=max_group).collect()
    assert {(r["doc_id"], i) for r in found for i in range(r["first"], r["last"] + 1)} == want
    for row in repeated_spans.remove_repeats(table(spark, texts)).collect():
        covered = {j for k, i in want if k == row["doc_id"] for j in range(i, i + 200)}
        assert bytes(row["kept"]) == bytes(b for j, b in enumerate(data[row["doc_id"]]) if j not in covered)


def test_suffix_order_is_sorted():
    rng = random.Random(5)
    for _ in range(100):
        data = bytes(rng.randrange(1, rng.choice([2, 3, 250])) for _ in range(rng.randrange(1, 200)))
        order = suffix_order.suffix_order(np.frombuffer(data, np.uint8), 9)
        assert [data[i : i + 9] for i in order] == sorted(data[i : i + 9] for i in range(len(data)))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    texts = ODD + [sentence(rng, rng.randrange(900)) for _ in range(40)]
    own = Tokenizer.from_file(VOCABULARY)
    ids = {i: own.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}
    rows = sequence_packing.pack(sequence_packing.pieces(table(spark, texts), VOCABULARY, 2, with_ids=True)).collect()
    got: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(got.setdefault(r["doc_id"], [])) and (r["piece"] == 0 or r["length"] == 1024)
        got[r["doc_id"]] += r["ids"]
    assert got == ids
    full: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == full.get(r["sequence_id"], 0)
        full[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(full.values()) <= 1024 and len(full) <= sum(map(len, ids.values())) / 1024 + 2


def test_packing_keeps_every_capacity():
    lengths = np.random.default_rng(7).integers(1, 300, 500)
    sequence, _ = sequence_packing.best_fit(lengths, (1024, 4, 200_000))
    for s in set(sequence):
        inside = lengths[sequence == s]
        assert inside.sum() <= 1024 and len(inside) <= 4 and (inside**2).sum() <= 200_000


def test_token_counts_are_the_best_cut(spark):
    scores = token_counts.piece_scores(VOCABULARY)

    def cut(word: bytes) -> float:
        best = [0.0] + [token_counts.NEVER] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + scores.get(word[start:end], token_counts.NEVER) for start in range(end))
        return best[-1]

    trie = token_counts.PrefixTrie(scores)
    for word in (b" thinking", b"therefore", "été".encode(), b"zzzzzzzz", b" 1234567"):
        trie.pieces(word)
        node = 0
        for byte in word:
            node = trie.below[node << 8 | byte]
        assert trie.best[node] == pytest.approx(cut(word))
    rows = {r["doc_id"]: r for r in token_counts.token_counts(table(spark, ODD), VOCABULARY).collect()}
    assert len(rows) == len(ODD) and rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0 and rows[5]["n_tokens"] == rows[6]["n_tokens"] == 3


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    texts = ["hi", None, "<|im_end|>", r"<\|im_sep|> <\\|", "<", "|>", "", "a\nb"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(12) for t, role in enumerate(["system", "user", "user", "assistant", "assistant", None][: c % 7])]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4))
    read = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.trained_text(F.col("segments")).alias("trained"))
    for r in read.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["trained"] == "".join(text for role, text in turns if role == "assistant")


def test_recurring_templates_are_dropped_but_once(spark):
    rng = random.Random(8)
    footers = [f"Page {i} printed by user{i} on 2024-01-{i:02} for reading" for i in range(1, 21)]
    texts = [f"{sentence(rng, 12)}\n{footer}\n{sentence(rng, 9)}" for footer in footers]
    copies = ["A copied page.\nIts second line stays too."] * 15
    docs = table(spark, texts + copies + ODD)
    cleaned = line_templates.drop_recurring_lines(docs)
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert set(cleaned.columns) == set(docs.columns)
    assert rows[0]["text"] == texts[0] and all(rows[i]["text"] == "\n".join(texts[i].split("\n")[::2]) for i in range(1, 20))
    assert [rows[i]["text"] for i in range(20, len(rows))] == copies + ODD


@pytest.mark.parametrize("n", [200, 5000])
def test_templates_with_words_in_their_fields_are_found_at_any_size(spark, n):
    rng = random.Random(13)
    value = lambda kind, most: f"{kind}{'abcdefghij'[rng.randrange(10)]}{'abcd'[rng.randrange(most)]}"
    footers = [f"This page was written by {value('name', 4)} from {value('place', 4)} for the {value('title', 3)} archive" for _ in range(n)]
    texts = [f"{sentence(rng, 5)}\n{footer}" for footer in footers]
    cleaned = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert cleaned == {i: text if i == 0 else text.split("\n")[0] for i, text in enumerate(texts)}
    assert {r["template"] for r in line_templates.recurring_lines(table(spark, texts)).collect()} == {"This page was written by <*> from <*> for the <*> archive"}


def test_different_sentences_with_one_opening_stay(spark):
    rng = random.Random(14)
    common = [f"c{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    texts = [" ".join(["In the end", *rng.choices(common, k=rng.choice([3, 5, 8]))]) for _ in range(3000)]
    texts = list(dict.fromkeys(texts))
    cleaned = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert cleaned == dict(enumerate(texts))


def test_long_passages_need_only_two_documents(spark):
    rng = random.Random(16)
    letters = str.maketrans("0123456789", "abcdefghij")
    passage, short = sentence(rng, 60).translate(letters), sentence(rng, 20).translate(letters)
    texts = [f"{sentence(rng, 5)}\n{passage}\n{short}" for _ in range(2)]
    cleaned = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert cleaned == {0: texts[0], 1: texts[1].replace(f"{passage}\n", "")}


def test_leaks_are_found_at_their_place(spark):
    rng = random.Random(9)
    items = [sentence(rng, n, 5000) for n in (3, 12, 40, 60)] + [None, ""]
    edited = items[3].split()
    edited[30] = "changed"
    texts = ODD + [f"{sentence(rng, 30)} {items[2].upper()}! {sentence(rng, 5)}", " ".join(edited), items[1], sentence(rng, 80), " ".join(items[3].split()[:30])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    found = {(r["doc_id"] - len(ODD), r["item_id"]): r for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert set(found) == {(0, 2), (1, 3), (2, 1)}
    assert found[0, 2]["similarity"] == 1 and found[0, 2]["first_word"] == 30 and 0.8 <= found[1, 3]["similarity"] < 1
    assert benchmark_leaks.drop_leaks(docs, bench).count() == len(texts) - 3


def alike(a: list[str], b: list[str]) -> float:
    """Similarity by weighted runs of five words, computed plainly."""
    runs = [Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) for words in (a, b)]
    weigh = lambda counts: sum(n * min(len(run[0]), 16) for run, n in counts.items())
    return weigh(runs[0] & runs[1]) / weigh(runs[0] | runs[1])


def test_leaks_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(19)
    items = [sentence(rng, n, 3000).split() for n in (2, 4, 5, 9, 15, 25, 40, 40, 59)]
    texts = [sentence(rng, 60, 3000).split() for _ in range(5)]
    for item in items * 12:
        # Made-up edits: cut at an end, one word changed, added or left out.
        copy, i = list(item), rng.randrange(len(item))
        copy[i : i + rng.randrange(2)] = [["new"], [], copy[i : i + 1]][rng.randrange(3)]
        copy = copy[rng.randrange(1 + len(item) // 12) :]
        texts.append([*sentence(rng, rng.randrange(30), 3000).split(), *copy, *sentence(rng, rng.randrange(30), 3000).split()])
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            score = max(alike(text[at : at + len(item)], item) for at in range(max(len(text) - len(item), 0) + 1)) if text else 0
            if score >= 0.8:
                expected[d, i] = score
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_leaks.find_leaks(docs.union(docs.limit(20)), bench).collect()}
    assert len(expected) > 50 and found == pytest.approx(expected)


def test_stock_phrases_lead_to_no_windows(spark):
    rng = random.Random(20)
    phrase = "all rights reserved by the owner"
    items = [(i, f"{sentence(rng, 20, 5000)} {phrase}") for i in range(40)]
    texts = [f"{sentence(rng, 40, 5000)} {phrase}" for _ in range(40)] + [items[7][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = benchmark_leaks._contents(
        spark.createDataFrame(items, "item_id long, text string").select(F.split("text", " ").alias("words")).withColumn("n_words", F.size("words")), "item"
    )
    assert {r["doc_id"] for r in benchmark_leaks._cut_windows(docs, bench, 0.8).collect()} == {40}


def test_short_items_are_found_inside_documents(spark):
    docs = table(spark, ["The capital of France is Paris today", "The capital is in France", "Capital of France", None])
    bench = spark.createDataFrame([(1, "capital of France"), (2, "capital of france!")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert found == {(0, 1, 1), (0, 2, 1), (2, 1, 0), (2, 2, 0)}


def test_fingerprints_and_their_neighbours(spark):
    rng = random.Random(10)
    long = sentence(rng, 3000)
    texts = ODD + [long, long + " end", sentence(rng, 3000)]
    prints = document_fingerprints.fingerprints(table(spark, texts))
    rows = {r["doc_id"]: r["print"] for r in prints.collect()}
    assert len(rows) == len(texts) and rows[0] == rows[1] == [0, 0] and rows[5] == rows[6]
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))
    got = {r["doc_id"]: r["n_near"] for r in document_fingerprints.count_near(prints, prints, radius=5).collect()}
    assert got == {i: sum(bits(a, b) <= 5 for b in rows.values()) for i, a in rows.items()}


def test_edited_copies_are_found_by_fingerprint(spark):
    rng = random.Random(15)
    texts = []
    for _ in range(40):
        words = sentence(rng, 300, 5000).split()
        edited = [f"new{i}" if i in (100, 200) else word for i, word in enumerate(words)]
        texts += [" ".join(words), " ".join(edited)]
    prints = document_fingerprints.fingerprints(table(spark, texts))
    rows = {r["doc_id"]: list(r["print"]) for r in prints.collect()}
    found = {r["doc_id"]: r for r in document_fingerprints.count_near(prints, prints).collect()}
    assert all(r["n_near"] == 2 and r["near"] == sorted([rows[i], rows[i ^ 1]]) for i, r in found.items()) and len(found) == 80


@pytest.mark.parametrize("radius", [0, 1, 4, 17])
def test_every_fingerprint_within_the_radius_is_found(spark, radius):
    rng = random.Random(radius)
    signed = lambda word: word - 2**64 if word >> 63 else word
    rows = []
    for i in range(0, 900, 3):
        a = rng.getrandbits(128)
        for j, n in enumerate((0, radius, radius + 1)):
            b = a ^ sum(1 << bit for bit in rng.sample(range(128), n))
            rows.append((i + j, [signed(b % 2**64), signed(b >> 64)]))
    prints = spark.createDataFrame(rows, "doc_id long, print array<long>")
    found = document_fingerprints.count_near(prints, prints.where("doc_id % 3 = 0"), radius).collect()
    assert {r["doc_id"]: r["n_near"] for r in found} == {i: 2 for i in range(0, 900, 3)}


def test_the_fingerprint_search_is_not_broadcast(spark, capsys):
    near = document_fingerprints.count_near(*[spark.range(50).selectExpr("id AS doc_id", "array(xxhash64(id), id) AS print")] * 2)
    near.collect()
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(11)
    good = [sentence(rng, 80) + "." for _ in range(60)]
    bad = ["spam $$$ " * rng.randrange(20, 60) for _ in range(30)]
    model = quality_ranking.fit(quality_ranking.measure_all(good[:40] + bad[:20]), np.array([True] * 40 + [False] * 20))
    rows = {r["doc_id"]: r for r in quality_ranking.score_quality(table(spark, good[40:] + bad[20:] + ODD), model).collect()}
    assert [rows[i]["predicted"] for i in range(30)] == [1] * 20 + [0] * 10
    assert len(rows) == 30 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows.values())

    english, german, greek = "the thing is with that weather ", "der die und nicht schön gegeben ", "και το είναι με την "
    known = [(i, text and text * 5, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de"), (greek, "el"), (None, "en"), (english, None)] * 5)]
    learned = language_spans.learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [german * 2, english * 10 + german * 6, "123 !", None, "με", ""]
    rows = {r["doc_id"]: r for r in language_spans.label_languages(table(spark, texts), learned).collect()}
    assert [rows[i]["lang_pred"] for i in range(6)] == ["de", "en", "und", "und", "el", "und"]
    assert [tuple(s)[2] for s in rows[1]["spans"]] == ["en", "de"] and rows[1]["spans"][1]["start"] == len(english) * 10


def test_best_path_is_the_best_of_all():
    from itertools import product

    rng = np.random.default_rng(12)
    lengths = np.array([1, 6, 4])
    first = np.cumsum(lengths) - lengths
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    value = lambda path, own: sum(own[i, s] for i, s in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:], strict=False))
    labels = language_spans.best_path(scores, first, lengths, 0.7)
    for a, n in zip(first, lengths, strict=True):
        own = scores[a : a + n]
        assert value(labels[a : a + n], own) == pytest.approx(max(value(p, own) for p in product(range(3), repeat=n)), abs=1e-5)


def test_empty_tables(spark):
    docs = table(spark, ["a"]).where("false")
    bench = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    results = [
        near_duplicates.near_duplicate_groups(docs), repeated_spans.remove_repeats(docs), token_counts.token_counts(docs, VOCABULARY),
        line_templates.drop_recurring_lines(docs), benchmark_leaks.find_leaks(docs, bench), document_fingerprints.fingerprints(docs),
        sequence_packing.pack(sequence_packing.pieces(docs, VOCABULARY, 2)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_short_facts_stay_unless_they_recur_word_for_word(spark):
    facts = [f"Town {n} notes\nPopulation {1000 + n}\nArea 77" for n in range(40)]
    kept = [r["text"] for r in line_templates.drop_recurring_lines(table(spark, facts)).orderBy("doc_id").collect()]
    assert kept == [facts[0], *(fact.removesuffix("\nArea 77") for fact in facts[1:])]
