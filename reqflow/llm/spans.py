"""Matches of a pattern with their positions, and counts of chosen words, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.session import bounded_broadcast

SPAN = "array<struct<start:int,end:int,value:string>>"
NOT_LETTERS = r"[^\p{L}]+"


def match_spans(text: Column, matches: Column, pattern: Column) -> Column:
    """Positions of ``matches``, the whole matches of ``pattern`` in ``text``: ``start``, ``end`` (exclusive), ``value``.

    Positions count code points from 0.  The text between the matches gives
    the distance from one match to the next.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def text_key(text: str = "text") -> Column:
    """A hash that stands for a text: what holds for one text holds for all its copies."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def texts_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Which texts hold which of ``words`` (one column ``word``, distinct, lower case): rows of ``text_key`` and ``word``.

    A text has one row for each word and each of its copies.
    """
    own = docs.select(text_key().alias("text_key"), F.explode(F.array_distinct(
        F.split(F.lower("text"), NOT_LETTERS))).alias("word"))
    return own.join(bounded_broadcast(words), "word", "left_semi")
