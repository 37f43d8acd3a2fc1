"""Conversations as training text, with the parts that a model is trained on.

    <|im_start|>user<|im_sep|>text<|im_end|><|im_start|>assistant<|im_sep|>text<|im_end|>

Neighbouring turns of one role share a block, separated by ``<|im_sep|>``. A
``<``, any number of backslashes and a ``|`` inside a role or text get one more
backslash, so no text can look like a control string, and reading the output
back gives the turns exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) from rows of (conv_id, turn, role, text).

    ``segments`` lists (text, trained) in order; joined, they are ``formatted``,
    and ``trained`` marks the texts of the assistant, without control strings.
    Turns are ordered by ``turn``, then role and text; null roles and texts
    count as empty, null turns come first, repeated rows stay. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(found: Column) -> Column:
        """Each turn's control strings and text; the first turn of a block opens it, closing the one before."""

        def one(x: Column, i: Column) -> Column:
            same = F.coalesce(F.try_element_at(found, F.when(i > 0, i.cast("int")))["role"] == x["role"], F.lit(False))
            opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), escape(x["role"]), F.lit(SEPARATOR))
            return F.array(
                F.struct(F.when(same, SEPARATOR).otherwise(opening).alias("text"), F.lit(False).alias("trained")),
                F.struct(escape(x["text"]).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained")),
            )

        return F.transform(found, one)

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))
    segments = F.transform(F.array("turns"), lambda found: F.concat(F.flatten(pieces(found)), closing))[0]
    return sorted_turns.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>")
        return F.transform(
            F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
            lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text that a model is trained on, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
