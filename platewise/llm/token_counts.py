"""Token counts under a unigram model, scored over a trie of pre-tokens.

The model's pieces are those of a public byte-level vocabulary. Its ids follow
the order in which pieces were merged, most frequent first, so a piece's
probability is taken from its rank by Zipf's law. A pre-token is cut into the
pieces with the highest total score.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import in_slices
from platewise.llm.vocabulary import PRE_TOKENS, read_vocabulary

# A task starts a new trie beyond so many nodes, which bounds its memory and changes no count.
MAX_NODES = 1_000_000
NEVER = -math.inf


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[bytes, float]:
    """Log-probability of each piece of the vocabulary at ``path``; every single byte is a piece.

    Strings that only end a longer piece have ``NEVER``: one that isn't in the
    table at all ends no piece, nor does any longer string that ends with it.
    """
    ids, _ = read_vocabulary(path)
    norm = math.log(sum(1 / (i + 1) for i in range(len(ids))))
    ends = {piece[start:]: NEVER for piece in ids for start in range(1, len(piece))}
    return ends | {piece: -math.log(i + 1) - norm for piece, i in ids.items()}


class PrefixTrie:
    """Forward scores of all prefixes seen: each is computed once, from those of its own prefixes."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        # Number of the node below each (node, byte), as one integer.
        self.below: dict[int, int] = {}
        self.best = [0.0]
        self.count = [0]

    def pieces(self, word: bytes) -> int:
        """Number of pieces of the best cut of ``word``; of equal scores, the one with the longest last piece."""
        below, best, count, score_of = self.below, self.best, self.count, self.scores.get
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            step = node << 8 | byte
            node = below.get(step)
            if node is None:
                top, pieces = NEVER, 0
                for start in range(end - 1, -1, -1):
                    score = score_of(word[start:end])
                    if score is None:
                        break
                    score += best[path[start]]
                    if score >= top:
                        top, pieces = score, count[path[start]] + 1
                node = below[step] = len(best)
                best.append(top)
                count.append(pieces)
            path.append(node)
        return count[node]


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_pretokens, n_tokens) of every document.

    Runs without a shuffle: each task counts its distinct pre-tokens once and
    adds them up per document. Null and empty texts have no tokens; other
    columns are ignored.
    """

    def run(batches):
        cut_at = regex.compile(PRE_TOKENS)
        trie = PrefixTrie(piece_scores(tokenizer))
        for part in in_slices(batches, "text", 2_000_000):
            texts = [text or "" for text in part["text"]]
            words = [cut_at.findall(text) for text in texts]
            if len(trie.best) > MAX_NODES:
                trie = PrefixTrie(trie.scores)
            counts = {word: trie.pieces(word.encode()) for word in set().union(*words)}
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"],
                    "n_bytes": [len(text.encode()) for text in texts],
                    "n_pretokens": [len(w) for w in words],
                    "n_tokens": [sum(map(counts.__getitem__, w)) for w in words],
                }
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_pretokens long, n_tokens long")
