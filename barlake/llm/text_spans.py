"""Finding and rewriting spans of text with DataFrame functions.

An array function that grows its result element by element copies it each time, and a
place far into a text is counted from its start.  So long arrays are worked on in about as
many blocks as a block has elements: the work grows little faster than the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(values: Column) -> Column:
    """An array cut into about as many arrays as each has elements."""
    width = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), width)
    return F.transform(starts, lambda start: F.slice(values, start, width))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    step = lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x)))
    return F.aggregate(F.slice(values, F.lit(2), F.size(values)), F.slice(values, F.lit(1), F.lit(1)), step)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, the merge of all elements up to it; ``merge`` must be associative."""

    def joined(blocks: Column) -> Column:
        last = lambda block: F.get(block, F.size(block) - 1)
        before = F.concat(F.array(F.lit(None)), _running(F.transform(blocks, last), merge))
        add = lambda block, past: F.transform(block, lambda x: F.when(past.isNull(), x).otherwise(merge(past, x)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), add))

    return let(F.transform(in_blocks(values), lambda block: _running(block, merge)), joined)


def find_spans(text: Column, pattern: str | Column, value_group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of struct(start, end, value), in code points.

    The pattern is read together with the text before it, so the matches' lengths add up
    to their places; the last part runs to the end of the text.  ``value_group`` is a
    group of ``pattern`` whose text becomes the value; by default it is the whole match.
    """
    whole = F.concat(F.lit("(?s).*?(?:("), pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(")|\\z)"))
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    sizes = F.transform(part(0), lambda x: F.length(x))
    parts = F.arrays_zip(sizes.alias("size"), part(1).alias("match"), part(value_group + 1).alias("value"))

    def placed(parts: Column) -> Column:
        ends = running(parts["size"], lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda x, end: F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), x["value"].alias("value")))
        return F.filter(spans, lambda x: x["start"] < x["end"])

    return let(parts, placed)


def rewrite_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span (start, end, replacement; ordered by start) replaced.

    A span that begins inside the one before it only removes what is left of it.
    """
    length = F.length(text)
    ends = running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    # What stays from the end of one span to the start of the next, and what follows it.
    nexts = F.concat(
        F.transform(spans, lambda x: F.struct(x["start"].alias("upto"), x["replacement"].alias("new"))), F.array(F.struct(length.alias("upto"), F.lit("").alias("new")))
    )
    kept = F.zip_with(F.concat(F.array(F.lit(0)), ends), nexts, lambda at, x: F.struct(
        at.alias("at"), F.greatest(at, x["upto"]).alias("upto"), F.when(x["upto"] >= at, x["new"]).otherwise("").alias("new")
    ))

    def written(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["at"], F.element_at(block, -1)["upto"]
        whole = F.struct(first.alias("first"), F.substring(text, first + 1, last - first).alias("text"))
        return let(whole, lambda part: F.array_join(F.transform(
            block, lambda x: F.concat(F.substring(part["text"], x["at"] - part["first"] + 1, x["upto"] - x["at"]), x["new"])
        ), ""))

    return F.array_join(F.transform(let(kept, in_blocks), written), "")
