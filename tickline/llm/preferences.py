"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; training covers the text and the end mark of assistant turns.
OPENING, END = "<|{role}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _content(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(_opening(t), _content(t))))


def _trained(turns: Column) -> Column:
    """Start and end of the stretches of the rendered ``turns`` that the loss covers."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_opening(turn))
        end = start + F.length(_content(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with their conversations rendered: a common prompt and two completions.

    Both columns are arrays of turns, structs with ``role`` and ``text``.  The
    longest run of turns that both begin with is rendered once, as ``prompt``;
    ``prompt_turns`` counts it.  The turns after it become ``chosen`` and
    ``rejected``, with ``chosen_mask`` and ``rejected_mask``: the stretches (start
    and end, in characters) that training covers, which are the assistant's words.
    Every row stays.  A null conversation counts as empty, null roles and texts as
    empty text, and two equal conversations leave empty completions.
    """
    turns = lambda c: F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType))
    pairs = pairs.withColumns({"_chosen": turns(chosen), "_rejected": turns(rejected)})
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))
    same = F.zip_with(F.slice("_chosen", 1, shorter), F.slice("_rejected", 1, shorter), lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    pairs = pairs.withColumn("prompt", _rendered(F.slice("_chosen", 1, F.col("prompt_turns")))).withColumns({"_chosen": rest("_chosen"), "_rejected": rest("_rejected")})
    completions = {
        "chosen": _rendered(F.col("_chosen")),
        "chosen_mask": _trained(F.col("_chosen")),
        "rejected": _rendered(F.col("_rejected")),
        "rejected_mask": _trained(F.col("_rejected")),
    }
    return pairs.drop(*({chosen, rejected} - completions.keys())).withColumns(completions).drop("_chosen", "_rejected")
