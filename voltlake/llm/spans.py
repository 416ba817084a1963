"""Where patterns match in whole texts, with DataFrame functions only.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``found``.
Positions count code points from 0, ``end`` is exclusive. ``rank`` orders
kinds that start together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # matches that are placed together
SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"


def whole_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All leftmost non-overlapping matches of a Java pattern that never
    matches an empty string. The text between the matches tells where they are.

    Matches are placed in blocks: appending to an array copies it, so one array
    for all matches of a text would take a time that grows with their square.
    """
    none = F.array().cast(f"array<{SPAN}>")
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)),
                       lambda found, gap: F.struct(gap.alias("gap"), found.alias("found")))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def place(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda size, pair: size + pair["gap"] + F.length(pair["found"])))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, size: F.array_append(
            at, F.element_at(at, -1) + size))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), none.alias("spans")), add, lambda state: state["spans"])))

    def cut(all_pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(all_pairs), F.lit(BLOCK)),
                           lambda at: F.slice(all_pairs, at, BLOCK))

    # One-element arrays, so that pairs and blocks are computed once.
    blocks = F.transform(F.array(pairs), cut)
    return F.when(text.rlike(pattern), F.transform(blocks, place)[0]).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in order, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _meeting_none(spans: Column, others: Column, meets: Callable[[Column, Column], Column]) -> Column:
    """The spans that meet none of the others. Spans can only meet if they overlap,
    so blocks of others that lie elsewhere are passed over."""
    def block(part: Column) -> Column:
        return F.struct(part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda o: o["end"])).alias("end"),
                        part.alias("spans"))

    def choose(both: Column) -> Column:
        return F.filter(both["spans"], lambda s: ~F.exists(both["blocks"], lambda b: (
            b["start"] < s["end"]) & (s["start"] < b["end"]) & F.exists(b["spans"], lambda o: meets(s, o))))

    def cut(ordered: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(ordered), F.lit(BLOCK)),
                           lambda at: block(F.slice(ordered, at, BLOCK)))

    # One-element arrays, so that blocks and spans are computed once.
    blocks = F.transform(F.array(F.array_sort(others)), cut)[0]
    chosen = F.transform(F.array(F.struct(spans.alias("spans"), blocks.alias("blocks"))), choose)[0]
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), chosen).otherwise(spans)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return _meeting_none(spans, others, lambda s, o: (o["start"] < s["end"]) & (s["start"] < o["end"]))


def outermost(spans: Column) -> Column:
    """The spans that lie in no other, each once."""
    spans = F.array_distinct(spans)
    return _meeting_none(spans, spans, lambda s, o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (
        o["end"] - o["start"] > s["end"] - s["start"]))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] < state["at"], state["out"]).otherwise(
            F.concat(state["out"], before, F.lit(mask)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        F.array_sort(spans), start, step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))
